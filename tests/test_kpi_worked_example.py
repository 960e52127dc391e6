"""KPI tables on a small worked example whose expected rows are computed by hand.

Countries AAA, BBB, CCC, DDD, XXX and YYY are made up for the test; each name
equals its code. The year is 2023 unless a row says otherwise.
"""

import pytest

from exilio.operators.relational import align_all
from exilio.operators.standardize import standardise
from exilio.sources.datasets import by_table

STAMP = "2026011509"


def silver(spark, table, rows):
    """Silver table of ``rows`` (dicts of the columns that matter) through the real standardise step."""
    ds = by_table(table)
    full = [tuple(r.get(c) for c in ds.column_names) for r in rows]
    snapshot = spark.createDataFrame(full, ds.schema)
    return standardise(snapshot, ds, STAMP)


def flow(origin, asylum, year=2023, **measures):
    return {"year": year, "country_of_origin": origin, "country_of_origin_iso": origin,
            "country_of_asylum": asylum, "country_of_asylum_iso": asylum, **measures}


def resettle(origin, asylum, resettlement, year=2023, **measures):
    row = flow(origin, asylum, year, **measures)
    row.update(country_of_resettlement=resettlement, country_of_resettlement_iso=resettlement)
    return row


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_align_all_matches_join_fold_with_null_keys(spark):
    # made-up country rows: one code under two spellings, and NULL keys in two inputs
    a = spark.createDataFrame([(2023, "AAA", "Aa", 1), (2023, "AAA", "AA", 2), (2023, None, "Bb", 3),
                               (None, "CCC", "Cc", 4)], "year int, country_iso string, country string, x long")
    b = spark.createDataFrame([(2023, "AAA", "Aa", 10), (2023, None, "Bb", 30), (None, "CCC", "Cc", 40),
                               (2024, "DDD", "Dd", 50)], "year int, country_iso string, country string, y long")
    keys = ["year", "country_iso", "country"]
    fast = align_all({"a": a, "b": b}, keys, ["x", "y"])
    fold = a.join(b, keys, "full").select(*keys, "x", "y")
    assert rows(fast, *keys, "x", "y") == rows(fold, *keys, "x", "y")
    assert fast.count() == 7
