"""What happens when inputs are empty or odd, and when iterations run out of steps."""

import datetime
import os
import zipfile

import pytest

from exilio.plans import jobs, network
from exilio.sources import landed, lake
from exilio.sources.datasets import by_table


def test_empty_rerun_replaces_the_stamp_only(spark, scratch):
    ds = by_table("idp_stocks")
    rows = spark.createDataFrame([(2024, "Aland", "AAA", 5), (2024, "Bland", "BBB", 6)], ds.schema)
    path = f"{scratch}/history"
    for stamp in (2026011501, 2026011502):
        lake.write_snapshot(rows, path, stamp)
    lake.write_snapshot(rows.where("false"), path, 2026011501)
    assert lake.read_snapshot(spark, path, 2026011501).count() == 0
    assert lake.read_snapshot(spark, path, 2026011502).count() == 2


def test_unsettled_graphs_raise(spark):
    chain = [(f"{i:02}", f"{i + 1:02}") for i in range(12)]
    edges = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src string, dst string")
    with pytest.raises(RuntimeError):
        network.connected_components(edges, max_steps=4)
    assert network.connected_components(edges).select("component").distinct().count() == 1
    weighted = spark.createDataFrame([(a, b, 1) for a, b in chain], "src string, dst string, w long")
    with pytest.raises(RuntimeError):
        network.attraction_scores(weighted, steps_per_check=1, max_steps=2)


@pytest.mark.parametrize(("line", "inside", "open_after"), [
    ('a,O"Neil,b', False, False), ('a,"b', False, True), ('c",d', True, False), ('"a ""b"" c', False, True),
    ('"a","b"', False, False), ('plain', True, True), ('"",""', False, False), ('a""', True, True)])
def test_quotes_open_fields_only_at_their_start(line, inside, open_after):
    assert landed.quote_stays_open(line, inside) is open_after


def test_zip_intake_with_stray_quotes_blank_lines_and_two_archives(spark, scratch):
    folder = f"{scratch}/with space"
    os.mkdir(folder)
    header = "Year,Country of Origin,Country of Origin ISO,Total\n"
    for name in ("one", "two"):
        with zipfile.ZipFile(f"{folder}/{name}.zip", "w") as archive:
            archive.writestr("data.csv", header + '2024,O"Neil land,AAA,5\n2024,"Two\nlines",BBB,6\n2024,C,CCC,7\n\n')
    records = landed.read_zipped_records(spark, landed.list_files(spark, folder, "*.zip"))
    assert {(r.archive[-7:], r["count"]) for r in records.where("line > 0").groupBy("archive").count().collect()} == {
        ("one.zip", 3), ("two.zip", 3)}


def test_day_stamp(spark, data_dir):
    out = jobs.standardise_extract(spark, f"{data_dir}/sf0.001", "idp_stocks", "2026-01-15")
    assert out.first().by_date == datetime.date(2026, 1, 15)


@pytest.mark.parametrize(("block", "plain"), [
    (b"1,a\n2,b\n", True),
    (b'1,"a, b"\r\n2,"the ""c"""\r\n3,""\r\n', True),
    (b'1,"a\nb"\n', False),
    (b'1,5" pipe\n2,7" pipe\n', False),
    (b"1,a\n\n2,b\n", False),
    (b"1,a\r2,b\n", False),
])
def test_blocks_of_one_record_a_line_are_found_by_their_quotes(block, plain):
    assert landed.line_is_record(block) is plain


def test_blocks_of_zip_members_give_the_same_records(spark, tmp_path):
    text = 'a,b\n1,x\n2,"y\nz"\n\n3,"the ""c"""\n4,é\n5,5" pipe\n6,end'
    with zipfile.ZipFile(tmp_path / "UNHCR_idpidmc.zip", "w") as archive:
        archive.writestr("a.csv", text)
    for size in (1, 9, 1 << 20):
        records = landed.read_zipped_records(spark, f"{tmp_path}/UNHCR_idpidmc.zip", block_bytes=size)
        assert sorted((r.line, r.record) for r in records.collect() if r.line) == [
            (1, "1,x"), (2, '2,"y\nz"'), (3, '3,"the ""c"""'), (4, "4,é"), (5, '5,5" pipe'), (6, "6,end")]
