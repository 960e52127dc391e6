"""Round trips through the landed-file readers, the bronze history and the database sink.

All rows and country names here are made up for the tests.
"""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from exilio.sources.datasets import by_entity
from exilio.sources.landed import bind_records, read_csv, read_zipped_records

HEADER = ("Year,Country of Origin,Country of Origin ISO,Total\n")


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_quoting_and_permissive_numbers(spark, scratch):
    write(f"{scratch}/UNHCR_idpidmc.csv", HEADER
          + '2023,"Name, with comma\nand a ""quoted"" line",AAA,..\n'
          + "2023,Plain,BBB,12.0\n"
          + "2023,Big,CCC,8000000000\n"
          + "2024,Short\n")
    df = read_csv(spark, f"{scratch}/UNHCR_idpidmc.csv", by_entity("idpidmc"))
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted([
        (2023, 'Name, with comma\nand a "quoted" line', "AAA", None),
        (2023, "Plain", "BBB", None),
        (2023, "Big", "CCC", 8000000000),
        (2024, "Short", None, None),
    ], key=repr)


def _zip(path, members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_zip_members_are_all_read_except_footnotes(spark, scratch):
    _zip(f"{scratch}/UNHCR_idpidmc.zip", {
        "a.csv": HEADER + "2023,A,AAA, 5\n",
        "b.csv": HEADER + '2024,"B, b",BBB,7\n2024,C,CCC,x\n',
        "Footnotes.csv": "Note\nmade-up footnote\n",
        "notes.txt": "made-up notes\n",
    })
    records = read_zipped_records(spark, f"{scratch}/UNHCR_idpidmc.zip")
    assert sorted(r.member for r in records.select("member").distinct().collect()) == ["a.csv", "b.csv"]
    rows = bind_records(records.where(F.col("line") > 0), by_entity("idpidmc")).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == sorted(
        [(2023, "A", "AAA", 5), (2024, "B, b", "BBB", 7), (2024, "C", "CCC", None)], key=repr)


def test_workbook_archive_fails_clearly(spark, scratch):
    _zip(f"{scratch}/UNHCR_idpidmc.zip", {"[Content_Types].xml": "<x/>", "a.csv": HEADER})
    with pytest.raises(Exception, match="workbook archive"):
        read_zipped_records(spark, f"{scratch}/UNHCR_idpidmc.zip").collect()


def test_split_read_only_when_no_field_spans_lines(spark, scratch):
    from exilio.sources.landed import spans_lines
    write(f"{scratch}/UNHCR_idpidmc.csv", HEADER + '2023,"A ""quoted"" name",AAA,1\n2023,B,BBB,2\n')
    write(f"{scratch}/UNHCR_idpreturnees.csv", HEADER + '2023,"two\nlines",AAA,1\n')
    assert not spans_lines(spark, f"{scratch}/UNHCR_idpidmc.csv")
    assert spans_lines(spark, f"{scratch}/UNHCR_idpreturnees.csv")
    rows = read_csv(spark, f"{scratch}/UNHCR_idpidmc.csv", by_entity("idpidmc")).collect()
    assert sorted(tuple(r) for r in rows) == [(2023, 'A "quoted" name', "AAA", 1), (2023, "B", "BBB", 2)]
    rows = read_csv(spark, f"{scratch}/UNHCR_idpreturnees.csv", by_entity("idpreturnees")).collect()
    assert [tuple(r) for r in rows] == [(2023, "two\nlines", "AAA", 1)]
