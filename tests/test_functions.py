import datetime as dt

import pytest
from hypothesis import given
from hypothesis import strategies as st

from exilio.functions import (
    any_equals,
    columns,
    compact_key,
    per_100k,
    positive_ratio,
    ratio,
    slot_key,
    snake_case,
    stamp_to_date,
)


@pytest.mark.parametrize("header, expected", [
    ("Country of Asylum ISO", "country_of_asylum_iso"),
    ("intakeDate", "intake_date"),
    ("Female 0 - 4", "female_0_4"),
    ("Female 0-4", "female_0_4"),
    ("Male 60+", "male_60+"),
    ("Female 60+", "female_60+"),
    ("App_pc", "app_pc"),
    ("dec other", "dec_other"),
    ("Dec recognized", "dec_recognized"),
    ("2015 [YR2015]", "2015_[yr2015]"),
    ("  Series.Name  ", "series_name"),
])
def test_snake_case(header, expected):
    assert snake_case(header) == expected
    assert snake_case(expected) == expected


def test_keys_keep_or_skip_null_slots(spark):
    df = spark.createDataFrame([(2023, None, "AAA"), (None, "AAA", None)], "y int, a string, b string")
    rows = df.select(slot_key("y", "a", "b").alias("slot"), compact_key("y", "a", "b").alias("compact"),
                     slot_key("y", "a").alias("pair")).collect()
    assert [tuple(r) for r in rows] == [("2023__AAA", "2023_AAA", "2023_"), ("_AAA_", "AAA", "_AAA")]


def test_stamps():
    assert stamp_to_date("2025070113") == dt.date(2025, 7, 1)
    assert stamp_to_date(2026011509) == dt.date(2026, 1, 15)
    assert stamp_to_date("2025-07-01") == dt.date(2025, 7, 1)
    for bad in ("2025130113", "20250701", "yesterday"):
        with pytest.raises(ValueError):
            stamp_to_date(bad)


def test_ratios(spark):
    df = spark.createDataFrame([(1, 0), (1, -2), (201, 400), (None, 5), (5, None)], "n long, d long")
    rows = df.select(ratio("n", "d"), positive_ratio("n", "d"), per_100k("n", "d")).collect()
    assert [tuple(r)[:2] for r in rows] == [
        (None, None), (-0.5, None), (0.5025, 0.503), (None, None), (None, None)]
    # the rate divides first, then multiplies, exactly as n / d * 100000 in doubles
    assert [r[2] for r in rows] == [None, 1 / -2 * 100000.0, 201 / 400 * 100000.0, None, None]


def test_any_equals_is_never_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "P"), (2, "C"), (3, "c")], "k int, u string")
    out = dict(df.groupBy("k").agg(any_equals("u", "C").alias("f")).collect())
    assert out == {1: False, 2: True, 3: False}


def test_round_half_up_matches_integer_rule(spark):
    pairs = [(n, d) for d in range(1, 120) for n in range(0, 3 * d)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.r for r in df.select("n", "d", positive_ratio("n", "d").alias("r")).collect()}
    for (n, d), r in got.items():
        assert r == ((2000 * n + d) // (2 * d)) / 1000.0


def test_year_headers_and_unpivot(spark):
    from exilio.operators.standardize import unpivot_years, year_headers
    # made-up wide row with raw provider headers
    df = spark.createDataFrame([("AAA", 1, None, 3)],
                               "code string, `1990 [YR1990]` long, `2000 [YR2000]` long, yr2015 long")
    renamed = year_headers(df)
    assert renamed.columns == ["code", "yr1990", "yr2000", "yr2015"]
    long = unpivot_years(renamed, ["code"], [2000, 2015]).collect()
    assert [tuple(r) for r in long] == [("AAA", 2000, None), ("AAA", 2015, 3)]


def test_standardise_accepts_a_day_stamp(spark):
    from exilio.operators.standardize import standardise
    from exilio.sources.datasets import by_entity
    ds = by_entity("idpidmc")
    # made-up row
    snap = spark.createDataFrame([(2023, "A", "AAA", 1)], ds.schema)
    row = standardise(snap, ds, "2025-07-01").collect()[0]
    assert row.by_date == dt.date(2025, 7, 1) and row.intake_date is None
    assert row.id_idpidmc == "2023_AAA"
    with pytest.raises(ValueError):
        standardise(snap, ds, "20250701")


HEADER_CHARS = st.sampled_from(list("abcXYZ019 .-_+[]()éÉ"))


@given(st.text(HEADER_CHARS, max_size=30))
def test_snake_case_is_idempotent(header):
    once = snake_case(header)
    assert snake_case(once) == once
    assert once == once.lower()
    assert "__" not in once and " " not in once


def test_each_row_gets_the_day_of_its_own_stamp(spark):
    stamps = [2024022923, 2025123100, 2026011509, None]
    rows = spark.createDataFrame([(s,) for s in stamps], "`intake_date` int").select(columns.stamp_day("intake_date").alias("day"))
    assert [r.day for r in rows.collect()] == [s and columns.stamp_to_date(s) for s in stamps]
    # parsing a text for every row takes most of the time of a large history
    assert "gettimestamp" not in rows._jdf.queryExecution().optimizedPlan().toString().lower()
