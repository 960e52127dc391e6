"""Indicator and data-quality reports on small hand-computed cases.

Country codes and names are made up for the tests.
"""

import pytest

from exilio.plans import analytics, quality
from exilio.sources.datasets import by_table


def frame(spark, table, rows):
    ds = by_table(table)
    return spark.createDataFrame([tuple(r.get(c) for c in ds.column_names) for r in rows], ds.schema)


def app(year, host, origin="OOO", applied=1, unit="P"):
    return {"year": year, "country_of_asylum_iso": host, "country_of_origin_iso": origin,
            "applied": applied, "app_pc": unit}


def indicators(spark, rows):
    return frame(spark, "country_indicators", [
        {"country_code": code, "country_name": code, **{f"yr{y}": v for y, v in values.items()}}
        for code, values in rows])


def test_host_totals_use_an_unambiguous_population(spark):
    apps = frame(spark, "asylum_applications", [app(2023, "AAA", applied=50), app(2023, "AAA", applied=50),
                                                 app(2023, "BBB", applied=10), app(2023, "CCC", applied=None),
                                                 app(2025, "AAA", applied=5)])
    ind = indicators(spark, [("AAA", {2023: 1_000_000}), ("BBB", {2023: 100}), ("BBB", {2023: 200}),
                             ("CCC", {2023: 0})])
    got = {(r.year, r.country_of_asylum_iso): (r.applied, r.population, r.applied_per_100k)
           for r in analytics.host_application_totals(apps, ind).collect()}
    assert got == {(2023, "AAA"): (100, 1_000_000, 10.0), (2023, "BBB"): (10, None, None),
                   (2023, "CCC"): (None, 0, None), (2025, "AAA"): (5, None, None)}


def test_top_hosts_break_ties_by_code(spark):
    rows = [app(2023, h, applied=v) for h, v in (("BBB", 5), ("AAA", 5), ("CCC", 9), ("DDD", None))]
    rows.append(app(None, "EEE", applied=100))
    got = [(r.rank, r.country_of_asylum_iso) for r in
           analytics.top_hosts_by_applications(frame(spark, "asylum_applications", rows), k=2)
           .orderBy("rank").collect()]
    assert got == [(1, "CCC"), (2, "AAA")]


def test_growth_and_rolling_average_skip_missing_years(spark):
    rows = [app(y, "AAA", applied=v) for y, v in ((2020, 10), (2021, 0), (2023, 30), (2024, None))]
    apps = frame(spark, "asylum_applications", rows)
    growth = {r.year: (r.previous_applied, r.change) for r in analytics.application_growth_by_host(apps).collect()}
    assert growth == {2020: (None, None), 2021: (10, -1.0), 2023: (0, None), 2024: (30, None)}
    rolling = {r.year: (r.avg_3y, r.years_used) for r in analytics.applications_rolling_average(apps).collect()}
    assert rolling == {2020: (10.0, 1), 2021: (5.0, 2), 2023: (15.0, 2), 2024: (30.0, 1)}


def test_backlog_matches_null_keys(spark):
    apps = frame(spark, "asylum_applications", [app(2023, None, None, 7), app(2023, "AAA", "OOO", None)])
    decs = frame(spark, "asylum_decisions", [
        {"year": 2023, "country_of_asylum_iso": None, "country_of_origin_iso": None, "dec_total": 3},
        {"year": 2024, "country_of_asylum_iso": "AAA", "country_of_origin_iso": "OOO", "dec_total": 4}])
    got = {(r.year, r.country_of_asylum_iso): (r.applied, r.decided, r.backlog)
           for r in analytics.decision_backlog(apps, decs).collect()}
    assert got == {(2023, None): (7, 3, 4), (2023, "AAA"): (0, 0, 0), (2024, "AAA"): (0, 4, -4)}


def test_concentration_and_coverage(spark):
    disp = frame(spark, "displaced_population", [
        {"year": 2023, "country_of_origin_iso": "OOO", "country_of_asylum_iso": h, "total": t}
        for h, t in (("AAA", 30), ("BBB", 10), ("CCC", 0), ("DDD", None))])
    row = analytics.origin_host_concentration(disp).collect()[0]
    assert (row.people, row.hosts) == (40, 2)
    assert row.hhi == pytest.approx((30 / 40) ** 2 + (10 / 40) ** 2)
    needs = frame(spark, "resettlement_needs", [{"year": 2023, "country_of_origin_iso": "OOO", "total": 400},
                                                {"year": 2023, "country_of_origin_iso": "PPP", "total": 0}])
    deps = frame(spark, "resettlement_departures", [{"year": 2023, "country_of_origin_iso": "OOO", "total": 201},
                                                    {"year": 2024, "country_of_origin_iso": "OOO", "total": 5}])
    got = {(r.year, r.country_of_origin_iso): (r.needs, r.departed, r.gap, r.coverage)
           for r in analytics.resettlement_coverage_by_origin(needs, deps).collect()}
    assert got == {(2023, "OOO"): (400, 201, 199, 0.503), (2023, "PPP"): (0, 0, 0, None),
                   (2024, "OOO"): (0, 5, -5, None)}


def test_code_format_and_name_conflicts(spark):
    apps = frame(spark, "asylum_applications", [
        {"country_of_asylum_iso": "AAA", "country_of_asylum": "Aland", "country_of_origin_iso": "aaa",
         "country_of_origin": "Aland"},
        {"country_of_asylum_iso": "AAA ", "country_of_asylum": "Aland ", "country_of_origin_iso": None,
         "country_of_origin": "Stateless"},
        {"country_of_asylum_iso": "AAA", "country_of_asylum": "ALAND", "country_of_origin_iso": "BB1",
         "country_of_origin": "Bee"}])
    bad = {(r.column_name, r.value): r.rows
           for r in quality.code_format_check({"asylum_applications": apps}).collect()}
    assert bad == {("country_of_origin_iso", "aaa"): 1, ("country_of_asylum_iso", "AAA "): 1,
                   ("country_of_origin_iso", "BB1"): 1}
    conflicts = {r.country_iso: (r.names, r.name_count)
                 for r in quality.country_name_conflicts({"asylum_applications": apps}).collect()}
    assert conflicts == {"AAA": (["ALAND", "Aland"], 2)}


def test_duplicates_and_missing_values(spark):
    rows = [(1, None), (1, None), (2, "x"), (2, "")]
    df = spark.createDataFrame(rows, "a int, b string")
    dup = quality.extract_duplicate_rows({"t": df}).collect()[0]
    assert (dup.rows, dup.distinct_rows, dup.repeated) == (4, 3, 1)
    missing = {r.column_name: (r.rows, r.nulls) for r in quality.missing_value_report({"t": df}).collect()}
    assert missing == {"a": (4, 0), "b": (4, 2)}


def test_repeated_rows_are_counted_exactly_on_packed_rows(spark):
    # made-up texts that imitate how packed cells are marked off
    rows = [("a", "b", 1, None), ("a", "b", 1, None), ("a1:b", "", 1, None), ("a", None, 1, None), ("a", "", 1, None),
            (None, "a", 1, None), ("-", "a", 1, None), ("a", "b", None, 1), ("a ", "b", 1, None), ("A", "b", 1, None),
            (None, None, None, None), (None, None, None, None)]
    table = spark.createDataFrame(rows, "`a.b` string, c string, d int, e long")
    packed = table.select(*quality.packed_cells(table))
    assert len(packed.columns) == 1 and packed.distinct().count() == len(set(rows)) == 10
    assert quality.duplicate_rows("made up", table).collect() == [("made up", 12, 10, 2)]
    # 0.0 and -0.0 are equal numbers, but different texts
    other = spark.createDataFrame([(1, 0.0), (1, -0.0), (2, 0.0)], "a int, b double")
    assert quality.duplicate_rows("made up", other).collect() == [("made up", 3, 2, 1)]
    assert quality.duplicate_rows("made up", table.limit(0)).collect() == [("made up", 0, 0, 0)]
