"""Validated intake of made-up extracts with unreadable figures, and archives without data."""

import os
import zipfile
from exilio.sources.datasets import by_table
from exilio.sources.landed import list_files, read_csv

STOCKS = by_table("idp_stocks")
HEADER = "Year,Country of Origin,Country of Origin ISO,Total\n"


def test_only_files_with_a_field_over_several_lines_are_read_whole(spark, scratch):
    folder = f"{scratch}/with space"
    os.makedirs(folder)
    for name, place in (("one", "A"), ("two", '"B\nland"'), ("three", "C")):
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(f"{HEADER}2024,{place},AAA,5\n")
    rows = read_csv(spark, list_files(spark, folder, "*.csv"), STOCKS)
    assert sorted(r.country_of_origin for r in rows.collect()) == ["A", "B\nland", "C"]
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = {scans.apply(i).relation().options().apply("multiLine"): scans.apply(i).relation().location().inputFiles() for i in range(scans.size())}
    assert {whole: len(files) for whole, files in sizes.items()} == {"true": 1, "false": 2}
