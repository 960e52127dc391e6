"""Estimates checked against brute force and held-out accuracy on made-up rows."""

import numpy as np
import pytest

from exilio.plans import models
from exilio.sources.datasets import by_table


def frame(spark, table, rows):
    ds = by_table(table)
    return spark.createDataFrame([tuple(r.get(c) for c in ds.column_names) for r in rows], ds.schema)


def test_forecast_matches_least_squares(spark):
    # made-up national totals for two hosts; 2025 is only partly reported
    series = {"AAA": {2020: 100, 2021: 130, 2022: 150, 2023: 200, 2024: 210, 2025: 20},
              "BBB": {2022: 500, 2023: 400, 2024: 350, 2025: 10}}
    rows = [{"year": y, "country_of_asylum_iso": h, "applied": v // 2} for h, s in series.items()
            for y, v in s.items() for _ in range(2)]
    got = {r.country_of_asylum_iso: r for r in
           models.applications_forecast(frame(spark, "asylum_applications", rows)).collect()}
    for host, s in series.items():
        years = [y for y in s if y < 2025]
        slope, intercept = np.polyfit(years, [s[y] // 2 * 2 for y in years], 1)
        assert got[host].forecast_year == 2025
        assert got[host].years_used == len(years)
        assert got[host].forecast == pytest.approx(max(0.0, intercept + slope * 2025), rel=1e-9)


def test_forecast_keeps_years_after_a_dip(spark):
    # made-up totals: 2020 is far below the years around it
    rows = [{"year": y, "country_of_asylum_iso": "AAA", "applied": v}
            for y, v in {2018: 100, 2019: 110, 2020: 20, 2021: 120, 2022: 130, 2023: 140}.items()]
    [got] = models.applications_forecast(frame(spark, "asylum_applications", rows), 2024).collect()
    assert (got.years_used, got.first_year, got.last_year, got.forecast_year) == (6, 2018, 2023, 2024)


def test_forecast_uses_a_complete_last_year(spark, scratch):
    rows = [dict(year=y, country_of_asylum_iso="AAA", applied=n) for y, n in ((2022, 10), (2023, 20), (2024, 30))]
    frame(spark, "asylum_applications", rows).write.parquet(f"{scratch}/asylum_applications.parquet")
    [got] = models.run_applications_forecast(spark, scratch, "2026011509").collect()
    assert (got.last_year, got.last_applied, got.forecast_year, round(got.forecast, 6)) == (2024, 30, 2025, 40)


def test_nowcast_covers_every_pair(spark):
    # made-up displaced totals, applications and decisions
    pair = {"country_of_asylum_iso": "AAA", "country_of_origin_iso": "BBB"}
    displaced = frame(spark, "displaced_population", [
        {"year": 2023, **pair, "total": 90}, {"year": 2024, **pair, "total": 100}, {"year": 2024, **pair, "total": 5},
        {"year": 2024, "country_of_asylum_iso": "CCC", "country_of_origin_iso": None, "total": 7}])
    applications = frame(spark, "asylum_applications", [
        {"year": 2025, **pair, "applied": 30}, {"year": 2024, **pair, "applied": 1000},
        {"year": 2025, "country_of_asylum_iso": "DDD", "country_of_origin_iso": "BBB", "applied": 4}])
    decisions = frame(spark, "asylum_decisions", [
        {"year": 2025, **pair, "dec_recognized": 3, "dec_rejected": 8, "dec_closed": 2},
        {"year": 2025, "country_of_asylum_iso": "EEE", "country_of_origin_iso": "BBB", "dec_rejected": 6}])
    got = {(r.country_of_asylum_iso, r.country_of_origin_iso): (r.year, r.published_total, r.nowcast_total)
           for r in models.displaced_population_nowcast(displaced, applications, decisions).collect()}
    assert got == {("AAA", "BBB"): (2025, 105, 125), ("CCC", None): (2025, 7, 7),
                   ("DDD", "BBB"): (2025, None, 4), ("EEE", "BBB"): (2025, None, 0)}


def test_recognition_model_beats_base_rate_on_held_out_year(spark):
    # made-up decisions: host AAA recognises most claims, host BBB few
    rng = np.random.default_rng(7)
    rows = []
    for year in (2021, 2022, 2023, 2024):
        for host, rate in (("AAA", 0.8), ("BBB", 0.2)):
            for origin in ("XXX", "YYY", "ZZZ"):
                n = 200
                rec = int(rng.binomial(n, rate))
                rows.append({"year": year, "country_of_asylum_iso": host, "country_of_origin_iso": origin,
                             "procedure_type": "G", "dec_recognized": rec, "dec_rejected": n - rec,
                             "dec_total": n})
    out = models.recognition_outcome_model(frame(spark, "asylum_decisions", rows)).toPandas()
    held = out[out.held_out]
    assert set(held.year) == {2024}
    base = out[~out.held_out].recognized.sum() / out[~out.held_out].decided.sum()
    model_err = np.average(abs(held.predicted_rate - held.observed_rate), weights=held.decided)
    base_err = np.average(abs(base - held.observed_rate), weights=held.decided)
    assert model_err < 0.5 * base_err


def test_model_scores_after_observed_jobs(spark):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    obs = Observation("rows")
    spark.range(5).observe(obs, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert obs.get["n"] == 5
    # made-up decisions over three years
    rows = [{"year": y, "country_of_asylum_iso": h, "country_of_origin_iso": "XXX", "procedure_type": "G",
             "dec_recognized": r, "dec_rejected": 10 - r} for y in (2022, 2023, 2024) for h, r in (("AAA", 8), ("BBB", 2))]
    out = models.recognition_outcome_model(frame(spark, "asylum_decisions", rows)).collect()
    assert len(out) == 6 and all(0.0 < r.predicted_rate < 1.0 for r in out)


def test_recognition_model_on_one_year_and_on_nothing(spark):
    # made-up decisions of a single year
    rows = [{"year": 2024, "country_of_asylum_iso": h, "country_of_origin_iso": "XXX", "procedure_type": "G",
             "dec_recognized": r, "dec_rejected": 10 - r} for h, r in (("AAA", 8), ("BBB", 2))]
    one = models.recognition_outcome_model(frame(spark, "asylum_decisions", rows))
    assert [r.held_out for r in one.collect()] == [False, False]
    none = models.recognition_outcome_model(frame(spark, "asylum_decisions", []))
    assert none.collect() == [] and none.dtypes == one.dtypes
