"""Indicator reports over the landed extracts.

Every report aggregates before it joins, so joins and windows only ever see one
row per group (country and year), however many fact rows a hot host holds.
Lookups against the population table are size-checked before broadcast. Names
are ignored unless stated; codes compare exactly as stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exilio.functions.columns import per_100k, positive_ratio, ratio, relative_change
from exilio.operators.relational import bounded_broadcast, wide_population_lookup
from exilio.plans import kpi
from exilio.sources.datasets import ASYLUM_ISO, ORIGIN_ISO, RESETTLEMENT_ISO, by_table
from exilio.sources.landed import read_landed_table

BANDS = ("0_4", "5_11", "12_17", "18_59", "60_plus")
CHILD_BANDS = ("0_4", "5_11", "12_17")


def _lookup_population(facts: DataFrame, indicators: DataFrame, code_col: str,
                       out: str = "population") -> DataFrame:
    pop = wide_population_lookup(indicators).select(
        F.col("country_code").alias("_p_code"), F.col("year").alias("_p_year"),
        F.col("population").alias(out))
    pop = bounded_broadcast(pop)
    cond = (facts["year"] == pop["_p_year"]) & (facts[code_col] == pop["_p_code"])
    return facts.join(pop, cond, "left").drop("_p_code", "_p_year")


def _stack(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that share their key columns and carry different measures.

    A later grouped aggregate over the union replaces a full outer join in
    which NULL keys would match each other: one shuffle, with map-side partial
    aggregation.
    """
    frames = list(parts.values())
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def host_totals(applications: DataFrame) -> DataFrame:
    """National applications per (year, host code); names ignored, NULL keys kept."""
    return applications.groupBy("year", ASYLUM_ISO).agg(F.sum("applied").alias("applied"))


def host_application_totals(applications: DataFrame, indicators: DataFrame) -> DataFrame:
    joined = _lookup_population(host_totals(applications), indicators, ASYLUM_ISO)
    return joined.select("year", ASYLUM_ISO, "applied", "population",
                         per_100k("applied", "population").alias("applied_per_100k"))


def origin_application_totals(applications: DataFrame) -> DataFrame:
    return applications.groupBy("year", ORIGIN_ISO).agg(
        F.sum("applied").alias("applied"),
        F.count_distinct(F.when(F.col("applied") > 0, F.col(ASYLUM_ISO))).cast("long").alias("hosts"),
    )


def _recognition(decisions: DataFrame, code: str) -> DataFrame:
    g = decisions.groupBy("year", code).agg(F.sum("dec_recognized").alias("recognized"),
                                            F.sum("dec_total").alias("decided"))
    return g.withColumn("recognition_rate", ratio("recognized", "decided"))


def national_recognition_rates(decisions: DataFrame) -> DataFrame:
    return _recognition(decisions, ASYLUM_ISO)


def recognition_rate_by_origin(decisions: DataFrame) -> DataFrame:
    return _recognition(decisions, ORIGIN_ISO)


def recognition_rate_by_procedure(decisions: DataFrame) -> DataFrame:
    """Decision-weighted recognition rate per (year, host code, procedure type)."""
    g = decisions.groupBy("year", ASYLUM_ISO, "procedure_type").agg(
        F.sum("dec_recognized").alias("recognized"), F.sum("dec_total").alias("decided"))
    return g.withColumn("recognition_rate", ratio("recognized", "decided"))


OUTCOMES = ("dec_recognized", "dec_other", "dec_rejected", "dec_closed")


def decision_outcome_mix(decisions: DataFrame) -> DataFrame:
    """Share of each outcome among the four outcomes per (year, host code).

    Shares divide by the sum of the four outcome sums (NULL cells count 0), not
    by the reported total, so they add up to 1 wherever outcomes exist.
    """
    g = decisions.groupBy("year", ASYLUM_ISO).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in OUTCOMES])
    outcomes = sum((F.col(c) for c in OUTCOMES), F.lit(0))
    return g.select("year", ASYLUM_ISO, outcomes.alias("outcomes"),
                    *[ratio(c, outcomes).alias(c.replace("dec_", "") + "_share") for c in OUTCOMES])


def naturalisation_rate_by_host(naturalisations: DataFrame, displaced: DataFrame) -> DataFrame:
    """Naturalisations per 1,000 displaced people hosted, per (year, host code).

    Both sides are summed per key first (NULL keys are group values and match
    here); a key found in either table appears once.
    """
    keys = ["year", ASYLUM_ISO]
    both = _stack({"naturalised": naturalisations.select(*keys, F.col("total").alias("naturalised")),
                   "hosted": displaced.select(*keys, F.col("total").alias("hosted"))})
    g = both.groupBy(*keys).agg(F.sum("naturalised").alias("naturalised"), F.sum("hosted").alias("hosted"))
    return g.withColumn("per_1000_hosted", ratio("naturalised", "hosted") * F.lit(1000.0))


def top_hosts_by_applications(applications: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest hosts per year; ties by code ascending, ranks without gaps."""
    totals = (applications.where(F.col("year").isNotNull() & F.col(ASYLUM_ISO).isNotNull())
              .transform(host_totals).where(F.col("applied").isNotNull()))
    w = Window.partitionBy("year").orderBy(F.col("applied").desc(), F.col(ASYLUM_ISO).asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", "rank", ASYLUM_ISO, "applied"))


def top_origins_by_displacement_rate(idp_stocks: DataFrame, indicators: DataFrame,
                                     k: int = 10) -> DataFrame:
    totals = (idp_stocks.where(F.col("year").isNotNull() & F.col(ORIGIN_ISO).isNotNull())
              .groupBy("year", ORIGIN_ISO).agg(F.sum("total").alias("total")))
    rated = (_lookup_population(totals, indicators, ORIGIN_ISO)
             .withColumn("rate_per_100k", per_100k("total", "population"))
             .where(F.col("rate_per_100k").isNotNull()))
    w = Window.partitionBy("year").orderBy(F.col("rate_per_100k").desc(), F.col(ORIGIN_ISO).asc())
    return (rated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", "rank", ORIGIN_ISO, "total", "rate_per_100k"))


def _host_series(applications: DataFrame) -> DataFrame:
    return (applications.where(F.col("year").isNotNull() & F.col(ASYLUM_ISO).isNotNull())
            .transform(host_totals))


def application_growth_by_host(applications: DataFrame) -> DataFrame:
    """Relative change against the host's previous reported year (gaps not filled)."""
    w = Window.partitionBy(ASYLUM_ISO).orderBy("year")
    series = _host_series(applications).withColumn("previous_applied", F.lag("applied").over(w))
    return series.select(
        ASYLUM_ISO, "year", "applied", "previous_applied",
        relative_change("applied", "previous_applied").alias("change"))


def applications_rolling_average(applications: DataFrame, years: int = 3) -> DataFrame:
    """Trailing mean over the host's groups within ``years`` calendar years."""
    w = Window.partitionBy(ASYLUM_ISO).orderBy("year").rangeBetween(-(years - 1), 0)
    series = _host_series(applications)
    return series.select(ASYLUM_ISO, "year", "applied",
                         F.avg("applied").over(w).alias("avg_3y"),
                         F.count("applied").over(w).cast("int").alias("years_used"))


def decision_backlog(applications: DataFrame, decisions: DataFrame) -> DataFrame:
    """Applications minus decisions per (year, host, origin); NULL key parts match here."""
    keys = ["year", ASYLUM_ISO, ORIGIN_ISO]
    both = _stack({
        "applied": applications.select(*keys, F.coalesce("applied", F.lit(0)).alias("applied")),
        "decided": decisions.select(*keys, F.coalesce("dec_total", F.lit(0)).alias("decided")),
    })
    g = both.groupBy(*keys).agg(F.coalesce(F.sum("applied"), F.lit(0)).alias("applied"),
                                F.coalesce(F.sum("decided"), F.lit(0)).alias("decided"))
    return g.withColumn("backlog", F.col("applied") - F.col("decided"))


def cumulative_naturalisations(naturalisations: DataFrame) -> DataFrame:
    pair = [ASYLUM_ISO, ORIGIN_ISO]
    g = (naturalisations.where(F.col("year").isNotNull())
         .groupBy(*pair, "year").agg(F.sum(F.coalesce("total", F.lit(0))).alias("total")))
    w = Window.partitionBy(*pair).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("cumulative", F.sum("total").over(w))


def origin_host_concentration(displaced: DataFrame) -> DataFrame:
    """Herfindahl index of each origin's displaced people across hosts."""
    rows = displaced.where(F.col("year").isNotNull() & F.col(ORIGIN_ISO).isNotNull()
                           & F.col(ASYLUM_ISO).isNotNull() & F.col("total").isNotNull())
    per_host = rows.groupBy("year", ORIGIN_ISO, ASYLUM_ISO).agg(F.sum("total").alias("host_total"))
    g = per_host.groupBy("year", ORIGIN_ISO).agg(
        F.sum("host_total").alias("people"),
        F.count(F.when(F.col("host_total") > 0, True)).alias("hosts"),
        F.sum(F.col("host_total").cast("double") * F.col("host_total").cast("double")).alias("_sq"),
    )
    people = F.col("people").cast("double")
    return g.select("year", ORIGIN_ISO, "people", "hosts",
                    F.try_divide(F.col("_sq"), people * people).alias("hhi"))


def total_displacement_by_origin(idp_stocks: DataFrame, displaced: DataFrame) -> DataFrame:
    keys = ["year", ORIGIN_ISO]
    both = _stack({"internal": idp_stocks.select(*keys, F.col("total").alias("internal")),
                   "abroad": displaced.select(*keys, F.col("total").alias("abroad"))})
    g = both.groupBy(*keys).agg(F.sum("internal").alias("internal"), F.sum("abroad").alias("abroad"))
    total = F.when(F.col("internal").isNull() & F.col("abroad").isNull(), None).otherwise(
        F.coalesce("internal", F.lit(0)) + F.coalesce("abroad", F.lit(0)))
    return g.withColumn("total", total)


def child_share_by_host(displaced: DataFrame) -> DataFrame:
    bands = [f"{s}_{b}" for s in ("female", "male") for b in BANDS]
    full = displaced
    for c in bands:
        full = full.where(F.col(c).isNotNull())
    children = sum((F.col(f"{s}_{b}") for s in ("female", "male") for b in CHILD_BANDS), F.lit(0))
    counted = sum((F.col(c) for c in bands), F.lit(0)) + F.coalesce("female_other", F.lit(0)) \
        + F.coalesce("male_other", F.lit(0))
    g = full.groupBy("year", ASYLUM_ISO).agg(F.sum(children).alias("children"),
                                             F.sum(counted).alias("counted"),
                                             F.count(F.lit(1)).alias("rows_used"))
    return g.select("year", ASYLUM_ISO, "children", "counted",
                    ratio("children", "counted").alias("child_share"), "rows_used")


def sex_ratio_by_origin(displaced: DataFrame) -> DataFrame:
    rows = displaced.where(F.col("female_total").isNotNull() & F.col("male_total").isNotNull())
    g = rows.groupBy("year", ORIGIN_ISO).agg(F.sum("female_total").alias("female"),
                                             F.sum("male_total").alias("male"))
    return g.withColumn("ratio", ratio("female", "male"))


def resettlement_funnel_by_country(requests: DataFrame, submissions: DataFrame,
                                   departures: DataFrame) -> DataFrame:
    """Each stage summed on its own per (year, resettlement code), so nothing multiplies."""
    keys = ["year", RESETTLEMENT_ISO]
    both = _stack({"requested": requests.select(*keys, F.col("persons").alias("requested")),
                   "submitted": submissions.select(*keys, F.col("total").alias("submitted")),
                   "departed": departures.select(*keys, F.col("total").alias("departed"))})
    g = both.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                  for c in ("requested", "submitted", "departed")])
    return g.withColumn("realization", ratio("departed", "submitted"))


def resettlement_months(requests: DataFrame, submissions: DataFrame) -> DataFrame:
    """Requested cases and persons and submitted persons per (year, month, resettlement code).

    Each table is summed on its own (NULL keys are group values and match
    here; a sum over no rows or only NULLs is NULL), so months show when in the
    year cases move without one table's rows repeating the other's.
    """
    keys = ["year", "month", RESETTLEMENT_ISO]
    both = _stack({"requests": requests.select(*keys, "cases", "persons"),
                   "submissions": submissions.select(*keys, F.col("total").alias("submitted"))})
    return both.groupBy(*keys).agg(F.sum("cases").alias("requested_cases"),
                                   F.sum("persons").alias("requested_persons"),
                                   F.sum("submitted").alias("submitted_persons"))


def resettlement_coverage_by_origin(needs: DataFrame, departures: DataFrame) -> DataFrame:
    keys = ["year", ORIGIN_ISO]
    both = _stack({"needs": needs.select(*keys, F.col("total").alias("needs")),
                   "departed": departures.select(*keys, F.col("total").alias("departed"))})
    g = both.groupBy(*keys).agg(F.coalesce(F.sum("needs"), F.lit(0)).alias("needs"),
                                F.coalesce(F.sum("departed"), F.lit(0)).alias("departed"))
    return g.select(*keys, "needs", "departed",
                    (F.col("needs") - F.col("departed")).alias("gap"),
                    positive_ratio("departed", "needs").alias("coverage"))


def idp_return_rate(idp_stocks: DataFrame, idp_returns: DataFrame) -> DataFrame:
    keys = ["year", ORIGIN_ISO]
    both = _stack({"stock": idp_stocks.select(*keys, F.col("total").alias("stock")),
                   "returned": idp_returns.select(*keys, F.col("total").alias("returned"))})
    g = both.groupBy(*keys).agg(F.sum("stock").alias("stock"), F.sum("returned").alias("returned"))
    return g.withColumn("return_rate", ratio("returned", "stock"))


def host_burden_per_100k(displaced: DataFrame, indicators: DataFrame) -> DataFrame:
    g = displaced.groupBy("year", ASYLUM_ISO).agg(F.sum("total").alias("hosted"))
    joined = _lookup_population(g, indicators, ASYLUM_ISO)
    return joined.select("year", ASYLUM_ISO, "hosted", "population",
                         per_100k("hosted", "population").alias("per_100k"))


def population_match_report(applications: DataFrame, idp_stocks: DataFrame,
                            displaced: DataFrame, indicators: DataFrame) -> DataFrame:
    """Fact rows per table and year whose country has no population figure that year."""
    years = sorted(int(c[2:]) for c in indicators.columns if c.startswith("yr") and c[2:].isdigit())
    cells = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"yr{y}").alias("v")) for y in years])
    known = (indicators.select("country_code", F.inline(cells))
             .where(F.col("country_code").isNotNull() & F.col("v").isNotNull())
             .select(F.col("country_code").alias("_code"), F.col("year").alias("_year"),
                     F.lit(True).alias("_known"))
             .distinct())
    known = bounded_broadcast(known)
    parts = []
    for name, df, code in (("asylum_applications", applications, ASYLUM_ISO),
                           ("idp_stocks", idp_stocks, ORIGIN_ISO),
                           ("displaced_population", displaced, ASYLUM_ISO)):
        counted = df.groupBy("year", F.col(code).alias("code")).agg(F.count(F.lit(1)).alias("n"))
        flagged = counted.join(known, (counted["year"] == known["_year"])
                               & (counted["code"] == known["_code"]), "left")
        parts.append(flagged.groupBy("year").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).alias("unmatched"),
        ).select(F.lit(name).alias("table_name"), "year", "rows", "unmatched"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def applications_by_unit(applications: DataFrame) -> DataFrame:
    return applications.groupBy("year", ASYLUM_ISO, "app_pc").agg(
        F.sum("applied").alias("applied"), F.count(F.lit(1)).alias("rows"))


DEMOGRAPHIC_BANDS = (("0_4", "0-4"), ("5_11", "5-11"), ("12_17", "12-17"),
                     ("18_59", "18-59"), ("60_plus", "60+"), ("other", "other"))


def demographic_profile_by_origin(displaced: DataFrame) -> DataFrame:
    """Long (sex, band) profile; summed per origin and year before it is reshaped."""
    cols = [(s, label, f"{s}_{b}") for s in ("female", "male") for b, label in DEMOGRAPHIC_BANDS]
    wide = displaced.groupBy("year", ORIGIN_ISO).agg(*[F.sum(c).alias(c) for _, _, c in cols])
    cells = F.array(*[F.struct(F.lit(s).alias("sex"), F.lit(label).alias("band"),
                               F.col(c).alias("people")) for s, label, c in cols])
    return wide.select("year", ORIGIN_ISO, F.inline(cells))


def kpi_conservation_check(applications: DataFrame, decisions: DataFrame,
                           requests_kpi: DataFrame, decisions_kpi: DataFrame,
                           requests: DataFrame, departures: DataFrame, needs: DataFrame,
                           submissions: DataFrame, resettlement_kpi: DataFrame) -> DataFrame:
    """Source totals against KPI totals; ratios above 1 show where alignment repeats rows.

    Each table is read once and gives one row of sums (NULL counts as 0), however
    many measures it has; only these rows are put together.
    """
    def sums(df: DataFrame, side: str, measures: Mapping[str, str]) -> DataFrame:
        totals = df.agg(*[F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(name) for name, column in measures.items()])
        return totals.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("measure"), F.lit(side).alias("side"), F.col(name).alias("total")) for name in measures])))

    parts = [sums(applications, "source", {"applied": "applied"}), sums(decisions, "source", {"dec_total": "dec_total"}),
             sums(requests, "source", {"persons": "persons"}), sums(departures, "source", {"departures": "total"}),
             sums(needs, "source", {"needs": "total"}), sums(submissions, "source", {"submissions": "total"}),
             sums(requests_kpi, "kpi", {"applied": "applied"}), sums(decisions_kpi, "kpi", {"dec_total": "dec_total"}),
             sums(resettlement_kpi, "kpi", {"persons": "persons", "departures": "departures_total", "needs": "total_needs",
                                            "submissions": "submissions_total"})]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    g = union.groupBy("measure").agg(*[F.sum(F.when(F.col("side") == side, F.col("total"))).alias(f"{side}_total")
                                       for side in ("source", "kpi")])
    return g.withColumn("ratio", ratio("kpi_total", "source_total"))


def naturalisation_series_gaps(naturalisations: DataFrame) -> DataFrame:
    pair = [ASYLUM_ISO, ORIGIN_ISO]
    g = (naturalisations.where(F.col("year").isNotNull()).groupBy(*pair)
         .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
              F.count_distinct("year").cast("int").alias("years_present")))
    g = g.withColumn("missing_years",
                     (F.col("last_year") - F.col("first_year") + 1 - F.col("years_present")).cast("int"))
    return g.where((F.col("years_present") >= 2) & (F.col("missing_years") > 0))


def approx_distinct_origins_per_host(applications: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct origin codes per host and year; ``rows`` is exact."""
    return applications.groupBy("year", ASYLUM_ISO).agg(
        F.approx_count_distinct(ORIGIN_ISO, rsd).alias("origins"),
        F.count(F.lit(1)).alias("rows"))


def approx_rate_quantiles(requests_kpi: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of pair rates per year (rank error at most 1/accuracy)."""
    rates = requests_kpi.where(F.col("applied_per_100k").isNotNull() & F.col("year").isNotNull())
    q = F.percentile_approx("applied_per_100k", [0.5, 0.9, 0.99], accuracy)
    g = rates.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


# --- runnable reports over a folder of landed extracts -----------------------

def _t(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_landed_table(spark, folder, by_table(table))


def run_host_application_totals(spark: SparkSession, folder: str) -> DataFrame:
    return host_application_totals(_t(spark, folder, "asylum_applications"),
                                   _t(spark, folder, "country_indicators"))


def run_origin_application_totals(spark: SparkSession, folder: str) -> DataFrame:
    return origin_application_totals(_t(spark, folder, "asylum_applications"))


def run_national_recognition_rates(spark: SparkSession, folder: str) -> DataFrame:
    return national_recognition_rates(_t(spark, folder, "asylum_decisions"))


def run_recognition_rate_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return recognition_rate_by_origin(_t(spark, folder, "asylum_decisions"))


def run_recognition_rate_by_procedure(spark: SparkSession, folder: str) -> DataFrame:
    return recognition_rate_by_procedure(_t(spark, folder, "asylum_decisions"))


def run_decision_outcome_mix(spark: SparkSession, folder: str) -> DataFrame:
    return decision_outcome_mix(_t(spark, folder, "asylum_decisions"))


def run_naturalisation_rate_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return naturalisation_rate_by_host(_t(spark, folder, "naturalisations"),
                                       _t(spark, folder, "displaced_population"))


def run_top_hosts_by_applications(spark: SparkSession, folder: str) -> DataFrame:
    return top_hosts_by_applications(_t(spark, folder, "asylum_applications"))


def run_top_origins_by_displacement_rate(spark: SparkSession, folder: str) -> DataFrame:
    return top_origins_by_displacement_rate(_t(spark, folder, "idp_stocks"),
                                            _t(spark, folder, "country_indicators"))


def run_application_growth_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return application_growth_by_host(_t(spark, folder, "asylum_applications"))


def run_applications_rolling_average(spark: SparkSession, folder: str) -> DataFrame:
    return applications_rolling_average(_t(spark, folder, "asylum_applications"))


def run_decision_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return decision_backlog(_t(spark, folder, "asylum_applications"),
                            _t(spark, folder, "asylum_decisions"))


def run_cumulative_naturalisations(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_naturalisations(_t(spark, folder, "naturalisations"))


def run_origin_host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return origin_host_concentration(_t(spark, folder, "displaced_population"))


def run_total_displacement_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return total_displacement_by_origin(_t(spark, folder, "idp_stocks"),
                                        _t(spark, folder, "displaced_population"))


def run_child_share_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return child_share_by_host(_t(spark, folder, "displaced_population"))


def run_sex_ratio_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return sex_ratio_by_origin(_t(spark, folder, "displaced_population"))


def run_resettlement_funnel_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return resettlement_funnel_by_country(_t(spark, folder, "resettlement_requests"),
                                          _t(spark, folder, "resettlement_submissions"),
                                          _t(spark, folder, "resettlement_departures"))


def run_resettlement_months(spark: SparkSession, folder: str) -> DataFrame:
    return resettlement_months(_t(spark, folder, "resettlement_requests"),
                               _t(spark, folder, "resettlement_submissions"))


def run_resettlement_coverage_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return resettlement_coverage_by_origin(_t(spark, folder, "resettlement_needs"),
                                           _t(spark, folder, "resettlement_departures"))


def run_idp_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return idp_return_rate(_t(spark, folder, "idp_stocks"), _t(spark, folder, "idp_returns"))


def run_host_burden_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    return host_burden_per_100k(_t(spark, folder, "displaced_population"),
                                _t(spark, folder, "country_indicators"))


def run_population_match_report(spark: SparkSession, folder: str) -> DataFrame:
    return population_match_report(_t(spark, folder, "asylum_applications"),
                                   _t(spark, folder, "idp_stocks"),
                                   _t(spark, folder, "displaced_population"),
                                   _t(spark, folder, "country_indicators"))


def run_applications_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    return applications_by_unit(_t(spark, folder, "asylum_applications"))


def run_demographic_profile_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return demographic_profile_by_origin(_t(spark, folder, "displaced_population"))


def run_kpi_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    from exilio.plans.jobs import landed_silver

    def silver(t: str) -> DataFrame:
        return landed_silver(spark, folder, t)

    requests_kpi = kpi.asylum_requests_kpi(silver("asylum_applications"), silver("country_indicators"))
    decisions_kpi = kpi.asylum_decisions_kpi(silver("asylum_decisions"))
    resettlement = kpi.resettlements_summary_kpi(
        silver("resettlement_requests"), silver("resettlement_departures"),
        silver("resettlement_needs"), silver("resettlement_submissions"))
    return kpi_conservation_check(
        _t(spark, folder, "asylum_applications"), _t(spark, folder, "asylum_decisions"),
        requests_kpi, decisions_kpi,
        _t(spark, folder, "resettlement_requests"), _t(spark, folder, "resettlement_departures"),
        _t(spark, folder, "resettlement_needs"), _t(spark, folder, "resettlement_submissions"),
        resettlement)


def run_naturalisation_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return naturalisation_series_gaps(_t(spark, folder, "naturalisations"))


def run_approx_distinct_origins_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_origins_per_host(_t(spark, folder, "asylum_applications"))


def run_approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from exilio.plans.jobs import landed_silver
    requests_kpi = kpi.asylum_requests_kpi(landed_silver(spark, folder, "asylum_applications"),
                                           landed_silver(spark, folder, "country_indicators"))
    return approx_rate_quantiles(requests_kpi)
