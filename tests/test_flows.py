"""Queues, balances and monthly figures on small made-up extracts."""

import random
from collections import Counter, deque

import pytest

from exilio.operators.queueing import first_in_first_out
from exilio.plans import flows
from exilio.sources.datasets import by_table


def frame(spark, table, rows):
    ds = by_table(table)
    return spark.createDataFrame([tuple(r.get(c) for c in ds.column_names) for r in rows], ds.schema)


def queue(entries, exits):
    """Person by person: ``{(key, entered, left): people}``."""
    out = Counter()
    for key in {k for k, *_ in entries + exits}:
        waiting = deque()
        for time in range(12):
            waiting.extend(t for k, t, n in entries if k == key and t == time for _ in range(n))
            for _ in range(sum(n for k, t, n in exits if k == key and t == time)):
                out[key, waiting.popleft() if waiting else None, time] += 1
        for t in waiting:
            out[key, t, None] += 1
    return dict(out)


@pytest.mark.parametrize("seed", range(3))
def test_ranges_match_a_queue_of_persons(spark, seed):
    rng = random.Random(seed)
    def some(n):
        return [(rng.choice(["a", "b", None, "c"]), rng.randrange(12), rng.randint(1, 6)) for _ in range(n)]
    entries, exits = some(30), some(30) + [("left only", 3, 2)]
    schema = "key string, time long, people long"
    found = first_in_first_out(spark.createDataFrame(entries, schema), spark.createDataFrame(exits, schema), ["key"])
    assert {(r.key, r.entered, r.left): r.people for r in found.collect()} == queue(entries, exits)


def test_months_from_submission_to_departure(spark):
    def row(year, month, total, code="RRR", origin="OOO"):
        return {"year": year, "month": month, "total": total, "country_of_resettlement_iso": code, "country_of_origin_iso": origin}
    submitted = frame(spark, "resettlement_submissions", [
        row(2023, "November", 3), row(2024, "January", 2), row(2024, None, 9), row(None, "May", 9), row(2024, "may", 9),
        row(2024, "May", 4, None, None), row(2024, "May", 0)])
    departed = frame(spark, "resettlement_departure_months", [
        row(2023, "October", 5), row(2024, "January", 4), row(2024, "June", 7, None, None), row(2024, "July", None)])
    found = {r.country_of_resettlement_iso: tuple(r)[1:] for r in flows.departures_lag(submitted, departed).collect()}
    assert found == {"RRR": (5, 9, 4, 1.5), None: (4, 7, 4, 1.0)}
    lags = {tuple(r) for r in flows.resettlement_departure_lag(submitted, departed).collect()}
    assert lags == {("RRR", 2, 3), ("RRR", 0, 1), ("RRR", None, 5), (None, 1, 4), (None, None, 3)}


def test_waits_and_pending_claims(spark):
    def row(year, n):
        return {"year": year, "country_of_asylum_iso": "AAA", "country_of_origin_iso": "OOO", "applied": n, "dec_total": n}
    found = flows.asylum_waiting_times(frame(spark, "asylum_applications", [row(2020, 4), row(2022, 2), row(None, 9), row(2021, 0)]),
                                       frame(spark, "asylum_decisions", [row(2022, 5), row(2019, 1)]))
    assert sorted(map(tuple, found.collect())) == [
        (2019, "AAA", 1, 0, None, 0, None), (2020, "AAA", 0, 0, None, 4, 0.0), (2021, "AAA", 0, 0, None, 4, 1.0),
        (2022, "AAA", 5, 5, 1.6, 1, 0.0)]


def test_a_host_that_stops_reporting_shows_no_drop(spark):
    def row(month, host, origin, refugees, seekers=0, source="Partner"):
        return {"year": 2025, "month": month, "country_of_asylum_iso": host, "country_of_origin_iso": origin,
                "refugees": refugees, "asylum_seekers": seekers, "source": source}
    nowcasts = frame(spark, "nowcasting", [
        row("January", "AAA", "OOO", 10), row("January", "AAA", "OOO", 10), row("January", "AAA", "OOO", 5, 1, "Government"),
        row("February", "AAA", "OOO", None, 3), row("January", "AAA", None, 7), row("March", "BBB", "OOO", 4), row(None, "AAA", "OOO", 99)])
    displaced = frame(spark, "displaced_population", [
        {"year": 2024, "country_of_asylum_iso": "AAA", "total": 20}, {"year": 2024, "country_of_asylum_iso": "AAA", "total": 20}])
    found = {(r.country_of_asylum_iso, r.month): tuple(r)[3:] for r in flows.monthly_hosted_population(nowcasts, displaced).collect()}
    assert found == {("AAA", 1): (22, 1, 0, 20, 0.15), ("AAA", 2): (15, 3, 0, 20, -0.1), ("AAA", 3): (15, 3, 1, 20, -0.1),
                     ("BBB", 1): (0, 0, 0, None, None), ("BBB", 2): (0, 0, 0, None, None), ("BBB", 3): (4, 0, 0, None, None)}


def test_stock_balance_over_missing_years(spark):
    def row(year, host, **counts):
        return {"year": year, "country_of_asylum_iso": host, "country_of_origin_iso": "OOO", **counts}
    found = flows.refugee_stock_balance(
        frame(spark, "displaced_population", [row(2021, "AAA", total=100), row(2022, "AAA", total=70), row(2022, "AAA", total=50),
                                              row(2024, None, total=None), row(None, "AAA", total=9)]),
        frame(spark, "asylum_decisions", [row(2022, "AAA", dec_recognized=30, dec_other=99)]),
        frame(spark, "refugee_returns", [row(2022, "AAA", total=4), row(2022, "AAA", total=None)]),
        frame(spark, "naturalisations", [row(2022, "AAA", total=1)]),
        frame(spark, "resettlement_departures", [row(2022, "AAA", total=2), row(2020, None, total=3)]))
    assert {(r.year, r.country_of_asylum_iso): tuple(r)[3:] for r in found.collect()} == {
        (2021, "AAA"): (None, 0, 0, 0, 0, 100, None), (2022, "AAA"): (100, 30, 4, 1, 2, 120, -3),
        (2023, "AAA"): (120, 0, 0, 0, 0, None, None), (2024, None): (None, 0, 0, 0, 0, None, None),
        (2025, None): (None, 0, 0, 0, 0, None, None), (2020, None): (None, 0, 0, 0, 3, None, None)}


def test_people_of_concern_under_both_mandates(spark):
    host, origin = "country_of_asylum_iso", "country_of_origin_iso"
    found = flows.people_of_concern_by_country(
        frame(spark, "displaced_population", [{"year": 2023, host: "AAA", "total": 5}, {"year": 2023, host: None, "total": None}]),
        frame(spark, "palestine_refugees", [{"year": 2023, host: "AAA", "total": 7}] * 2),
        frame(spark, "idp_stocks", [{"year": None, origin: "AAA", "total": 1}]),
        frame(spark, "refugee_returns", [{"year": 2023, host: "BBB", origin: "AAA", "total": 3}]),
        frame(spark, "idp_returns", []))
    assert {tuple(r) for r in found.collect()} == {(2023, "AAA", 5, 14, None, 3, None, 22), (2023, None, None, None, None, None, None, None),
                                                   (None, "AAA", None, None, 1, None, None, 1)}
