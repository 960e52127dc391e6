"""Reports that follow people over time: waits, stocks that carry on, and monthly figures with missing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exilio.functions.columns import month_number, relative_change
from exilio.operators.queueing import first_in_first_out
from exilio.sources.datasets import ASYLUM_ISO, ORIGIN_ISO, RESETTLEMENT_ISO, by_table
from exilio.sources.landed import read_landed_table


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(value * weight).cast("double"), F.sum(F.when(value.isNotNull(), weight)).cast("double"))


# --- resettlement: from submission to departure ------------------------------

def resettlement_waits(submissions: DataFrame, departures: DataFrame) -> DataFrame:
    """Persons by resettlement country, origin, month of submission and month of departure, first in, first out.

    Both extracts are by month; rows without a year, an English month name or
    persons are left out. A month counts as ``12 * year + month``.
    """
    keys = [RESETTLEMENT_ISO, ORIGIN_ISO]

    def by_month(rows: DataFrame) -> DataFrame:
        time = (12 * F.col("year") + month_number("month")).cast("long")
        return rows.select(*keys, time.alias("time"), F.col("total").alias("people")).where("time IS NOT NULL AND people > 0")

    return first_in_first_out(by_month(submissions), by_month(departures), keys)


def departures_lag(submissions: DataFrame, departures: DataFrame) -> DataFrame:
    """Persons submitted and departed per resettlement country, and the mean months between the two."""
    waits = resettlement_waits(submissions, departures)
    both = F.col("entered").isNotNull() & F.col("left").isNotNull()
    people = F.col("people")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, people)), F.lit(0))

    return waits.groupBy(RESETTLEMENT_ISO).agg(
        total(F.col("entered").isNotNull()).alias("submitted"), total(F.col("left").isNotNull()).alias("departed"),
        total(both).alias("matched"), _weighted_mean(F.col("left") - F.col("entered"), people).alias("mean_lag"))


def resettlement_departure_lag(submissions: DataFrame, departures: DataFrame) -> DataFrame:
    """Departed persons per resettlement country and months since their submission; NULL months for those without one."""
    left = resettlement_waits(submissions, departures).where("left IS NOT NULL")
    lag = (F.col("left") - F.col("entered")).cast("int").alias("lag_months")
    return left.groupBy(RESETTLEMENT_ISO, lag).agg(F.sum("people").alias("persons"))


# --- asylum: from application to decision -------------------------------------

def asylum_waiting_times(applications: DataFrame, decisions: DataFrame) -> DataFrame:
    """Decided and pending claims per host and year, with the mean years they have waited.

    Claims are matched first in, first out for each host and origin. A host has
    a row for every year from its first used one to its last.
    """
    keys = [ASYLUM_ISO, ORIGIN_ISO]

    def by_year(rows: DataFrame, count: str) -> DataFrame:
        return rows.where(F.col("year").isNotNull() & (F.col(count) > 0)).select(
            *keys, F.col("year").cast("long").alias("time"), F.col(count).alias("people"))

    claims = (first_in_first_out(by_year(applications, "applied"), by_year(decisions, "dec_total"), keys)
              .groupBy(ASYLUM_ISO, "entered", "left").agg(F.sum("people").alias("people")))
    span = claims.groupBy(ASYLUM_ISO).agg(
        F.min(F.least("entered", "left")).alias("_first"), F.max(F.greatest("entered", "left")).alias("_last"))
    years = span.select(ASYLUM_ISO, "_last", F.explode(F.sequence("_first", "_last")).alias("year"))
    decided = claims.where("left IS NOT NULL").select(
        ASYLUM_ISO, F.col("left").alias("year"), F.col("people").alias("decided"),
        (F.col("left") - F.col("entered")).alias("wait"), F.lit(None).cast("long").alias("pending"), F.lit(None).cast("long").alias("age"))
    # a claim is pending at the end of each year from its application to the year before its decision
    waiting = (claims.where("entered IS NOT NULL").join(span.withColumnRenamed(ASYLUM_ISO, "_host"), F.col("_host").eqNullSafe(F.col(ASYLUM_ISO)))
               .withColumn("until", F.coalesce(F.col("left") - 1, "_last")).where("entered <= until")
               .select(ASYLUM_ISO, "entered", "people", F.explode(F.sequence("entered", "until")).alias("year")))
    pending = waiting.select(ASYLUM_ISO, "year", F.lit(None).cast("long").alias("decided"), F.lit(None).cast("long").alias("wait"),
                             F.col("people").alias("pending"), (F.col("year") - F.col("entered")).alias("age"))
    empty = years.select(ASYLUM_ISO, "year", *[F.lit(None).cast("long").alias(c) for c in ("decided", "wait", "pending", "age")])
    matched = F.when(F.col("wait").isNotNull(), F.col("decided"))
    return (decided.unionByName(pending).unionByName(empty).groupBy(F.col("year").cast("int").alias("year"), ASYLUM_ISO).agg(
        F.coalesce(F.sum("decided"), F.lit(0)).alias("decided"), F.coalesce(F.sum(matched), F.lit(0)).alias("matched"),
        _weighted_mean(F.col("wait"), F.col("decided")).alias("mean_wait"),
        F.coalesce(F.sum("pending"), F.lit(0)).alias("pending"),
        _weighted_mean(F.col("age"), F.col("pending")).alias("mean_pending_age")))


# --- hosted people month by month ----------------------------------------------

def monthly_hosted_population(nowcasts: DataFrame, displaced: DataFrame) -> DataFrame:
    """Refugees and asylum seekers per host and month, against the last annual figures.

    A host and origin that haven't reported a month are carried on with their
    last figures of the year, so that a late report is no drop; ``stale_pairs``
    counts them. Pairs without both codes can't be followed and are not carried
    on. Equal rows of an extract count once.
    """
    pair, figures = ["year", ASYLUM_ISO, ORIGIN_ISO], ["refugees", "asylum_seekers"]
    reports = (nowcasts.distinct().select(*pair, month_number("month").alias("month"), *figures)
               .where("year IS NOT NULL AND month IS NOT NULL")
               .groupBy(*pair, "month").agg(*[F.sum(c).alias(c) for c in figures]))
    last = reports.groupBy("year").agg(F.max("month").alias("_last"))
    reports = reports.join(last, "year")

    order = Window.partitionBy(*pair).orderBy("month")
    known = F.col(ASYLUM_ISO).isNotNull() & F.col(ORIGIN_ISO).isNotNull()
    filled = {c: F.when(known, F.last(c, ignorenulls=True).over(order)).otherwise(F.col(c)) for c in figures}
    following = F.coalesce(F.lead("month").over(order), F.col("_last") + 1)
    carried = (reports.withColumns({**filled, "_until": F.when(known, following - 1).otherwise(F.col("month"))})
               .select("year", ASYLUM_ISO, F.col("month").alias("_reported"), *figures,
                       F.explode(F.sequence("month", "_until")).alias("month")))
    # months before a host's first report have no figures, but a row
    every = (reports.select("year", ASYLUM_ISO, "_last").distinct()
             .select("year", ASYLUM_ISO, F.explode(F.sequence(F.lit(1), "_last")).alias("month")))
    hosted = (carried.unionByName(every, allowMissingColumns=True).groupBy("year", ASYLUM_ISO, "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures],
        F.count(F.when(F.col("_reported") < F.col("month"), True)).alias("stale_pairs")))

    annual = displaced.distinct().where("year IS NOT NULL").groupBy(
        (F.col("year") + 1).alias("_year"), F.col(ASYLUM_ISO).alias("_host")).agg(F.sum("total").alias("published"))
    now = F.col("refugees") + F.col("asylum_seekers")
    return (hosted.join(annual, (F.col("year") == F.col("_year")) & F.col(ASYLUM_ISO).eqNullSafe(F.col("_host")), "left")
            .select("year", ASYLUM_ISO, "month", *figures, "stale_pairs", "published",
                    relative_change(now, "published").alias("change")))


# --- yearly balance of refugee stocks ------------------------------------------

def refugee_stock_balance(displaced: DataFrame, decisions: DataFrame, returns: DataFrame, naturalisations: DataFrame,
                          departures: DataFrame) -> DataFrame:
    """Each host's refugees per origin: last year's stock, what is known to have changed it, and this year's.

    ``unexplained`` is what the known changes leave open. Every stock counts
    twice, as its own year's closing and the next one's opening figure, so all
    five extracts are added up in one grouped pass.
    """
    keys, flows = ["year", ASYLUM_ISO, ORIGIN_ISO], ["recognised", "returned", "naturalised", "resettled"]
    stock = displaced.select(ASYLUM_ISO, ORIGIN_ISO, F.inline(F.array(
        F.struct(F.col("year"), F.col("total").alias("closing"), F.lit(None).cast("long").alias("opening")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("long").alias("closing"), F.col("total").alias("opening")))))
    rows = stock
    for name, table, count in zip(flows, (decisions, returns, naturalisations, departures),
                                  ("dec_recognized", "total", "total", "total"), strict=True):
        rows = rows.unionByName(table.select(*keys, F.col(count).alias(name)), allowMissingColumns=True)
    sums = rows.where("year IS NOT NULL").groupBy(*keys).agg(
        F.sum("opening").alias("opening"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in flows], F.sum("closing").alias("closing"))
    expected = F.col("opening") + F.col("recognised") - F.col("returned") - F.col("naturalised") - F.col("resettled")
    return sums.select(*keys, "opening", *flows, "closing", (F.col("closing") - expected).alias("unexplained"))


def people_of_concern_by_country(displaced: DataFrame, separate_mandate: DataFrame, idp_stocks: DataFrame,
                                 refugee_returns: DataFrame, idp_returns: DataFrame) -> DataFrame:
    """Everyone in a country who is displaced or has just returned, per year; NULL keys are values."""
    parts = {"hosted": (displaced, ASYLUM_ISO), "separate_mandate": (separate_mandate, ASYLUM_ISO),
             "internally_displaced": (idp_stocks, ORIGIN_ISO), "returned_refugees": (refugee_returns, ORIGIN_ISO),
             "returned_idps": (idp_returns, ORIGIN_ISO)}
    rows = None
    for name, (table, code) in parts.items():
        part = table.select("year", F.col(code).alias("country_iso"), F.col("total").alias(name))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    sums = rows.groupBy("year", "country_iso").agg(*[F.sum(c).alias(c) for c in parts])
    people = sum((F.coalesce(c, F.lit(0)) for c in parts), F.lit(0))
    return sums.withColumn("people", F.when(F.coalesce(*parts).isNotNull(), people).cast("long"))


# --- runnable reports over a folder of landed Parquet extracts ------------------

def _t(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_landed_table(spark, folder, by_table(table))


def run_departures_lag(spark: SparkSession, folder: str) -> DataFrame:
    return departures_lag(_t(spark, folder, "resettlement_submissions"), _t(spark, folder, "resettlement_departure_months"))


def run_resettlement_departure_lag(spark: SparkSession, folder: str) -> DataFrame:
    return resettlement_departure_lag(_t(spark, folder, "resettlement_submissions"),
                                      _t(spark, folder, "resettlement_departure_months"))


def run_asylum_waiting_times(spark: SparkSession, folder: str) -> DataFrame:
    return asylum_waiting_times(_t(spark, folder, "asylum_applications"), _t(spark, folder, "asylum_decisions"))


def run_monthly_hosted_population(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_hosted_population(_t(spark, folder, "nowcasting"), _t(spark, folder, "displaced_population"))


def run_refugee_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    return refugee_stock_balance(*[_t(spark, folder, t) for t in (
        "displaced_population", "asylum_decisions", "refugee_returns", "naturalisations", "resettlement_departures")])


def run_people_of_concern_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return people_of_concern_by_country(*[_t(spark, folder, t) for t in (
        "displaced_population", "palestine_refugees", "idp_stocks", "refugee_returns", "idp_returns")])
