"""Running totals over landing files, stopped and resumed from the checkpoint."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from exilio.sources.datasets import by_table
from exilio.streaming import totals

ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}


def land(spark, folder, name, rows):
    """Land one Parquet file with the applications schema."""
    ds = by_table("asylum_applications")
    schema = pa.schema([(c, ARROW_TYPES[t]) for c, t in ds.columns])
    table = pa.Table.from_pylist([{c: r.get(c) for c in ds.column_names} for r in rows], schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_totals_resume_without_double_counting(spark, scratch):
    # made-up application rows; the second wave holds a late row for 2020
    source, checkpoint, sink = (os.path.join(scratch, p) for p in ("landing", "checkpoint", "sink"))
    os.makedirs(source)
    wave1 = [{"year": 2020, "country_of_asylum_iso": "AAA", "applied": 5},
             {"year": 2021, "country_of_asylum_iso": "AAA", "applied": 7},
             {"year": None, "country_of_asylum_iso": None, "applied": None}]
    wave2 = [{"year": 2020, "country_of_asylum_iso": "AAA", "applied": 1},
             {"year": 2021, "country_of_asylum_iso": "BBB", "applied": None}]
    land(spark, source, "part-1", wave1[:2])
    land(spark, source, "part-2", wave1[2:])
    totals.application_totals_stream(spark, source, checkpoint, sink).awaitTermination()
    first = {(r.year, r.country_of_asylum_iso): (r.applied, r.rows)
             for r in totals.read_totals(spark, sink).collect()}
    assert first == {(2020, "AAA"): (5, 1), (2021, "AAA"): (7, 1), (None, None): (None, 1)}

    land(spark, source, "part-3", wave2)
    totals.application_totals_stream(spark, source, checkpoint, sink).awaitTermination()
    final = {(r.year, r.country_of_asylum_iso): (r.applied, r.rows)
             for r in totals.read_totals(spark, sink).collect()}
    assert final == {(2020, "AAA"): (6, 2), (2021, "AAA"): (7, 1), (None, None): (None, 1),
                     (2021, "BBB"): (None, 1)}
