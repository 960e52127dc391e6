"""Records about people and countries: a nested profile per country, and estimates of sex and age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exilio.sources import lake
from exilio.sources.datasets import ASYLUM, ASYLUM_ISO, ORIGIN, ORIGIN_ISO, by_table
from exilio.sources.landed import read_landed_table

# --- one nested record per country ----------------------------------------------

#: Yearly figures of a profile, in output order.
FIGURES = ("hosted", "abroad", "displaced_inside", "applied")


def country_profiles(displaced: DataFrame, idp_stocks: DataFrame, applications: DataFrame) -> DataFrame:
    """One record per country code: its name, yearly figures, whom it hosts and where its own people are.

    ``name`` is the most frequent one, ties to the smallest. ``origins`` and
    ``hosts`` are of the last year in which the displaced population has the
    country in that role, most people first; an unknown partner is one element.
    Rows without a year are left out.

    Rows are first added up by country, partner, name and year. That small
    table is stored, and the parts of the record are taken from it.
    """
    def seen(rows: DataFrame, country: str, figure: str, count: str, partner: Column | None = None) -> DataFrame:
        return rows.where("year IS NOT NULL").select(
            F.col(f"{country}_iso").alias("country_iso"), F.col(country).alias("name"), "year", F.lit(figure).alias("figure"),
            (F.lit(None) if partner is None else partner).cast("string").alias("partner"), F.col(count).alias("people"))

    rows = (seen(displaced, ASYLUM, "hosted", "total", F.col(ORIGIN_ISO))
            .unionByName(seen(displaced, ORIGIN, "abroad", "total", F.col(ASYLUM_ISO)))
            .unionByName(seen(idp_stocks, ORIGIN, "displaced_inside", "total"))
            .unionByName(seen(applications, ASYLUM, "applied", "applied")))
    sums = lake.materialize(rows.where("country_iso IS NOT NULL")
                            .groupBy("country_iso", "name", "year", "figure", "partner")
                            .agg(F.sum("people").alias("people"), F.count(F.lit(1)).alias("rows")))

    names = (sums.groupBy("country_iso", "name").agg(F.sum("rows").alias("rows")).groupBy("country_iso")
             .agg(F.min_by("name", F.when(F.col("name").isNotNull(), F.struct(-F.col("rows"), F.col("name")))).alias("name")))
    years = (sums.groupBy("country_iso", "year")
             .agg(*[F.sum(F.when(F.col("figure") == f, F.col("people"))).alias(f) for f in FIGURES])
             .groupBy("country_iso").agg(F.sort_array(F.collect_list(F.struct("year", *FIGURES))).alias("years")))

    # a list has at most one element per country code
    people = F.coalesce(F.sum("people"), F.lit(0))
    partners = (sums.where(F.col("figure").isin("hosted", "abroad"))
                .groupBy("country_iso", "figure", "year", "partner").agg(people.alias("people"))
                .groupBy("country_iso", "figure", "year")
                .agg(F.sort_array(F.collect_list(F.struct((-F.col("people")).alias("order"), "partner", "people"))).alias("partners")))

    def latest(figure: str) -> Column:
        return F.max_by("partners", F.when(F.col("figure") == figure, F.col("year")))

    def listed(name: str) -> Column:
        elements = F.transform(name, lambda p: F.struct(p["partner"].alias("country_iso"), p["people"].alias("people")))
        return F.coalesce(elements, F.array().cast("array<struct<country_iso:string,people:bigint>>")).alias(name)

    linked = partners.groupBy("country_iso").agg(latest("hosted").alias("origins"), latest("abroad").alias("hosts"))
    return (names.join(years, "country_iso").join(linked, "country_iso", "left")
            .select("country_iso", "name", "years", listed("origins"), listed("hosts")))


def write_country_profiles(spark: SparkSession, profiles: DataFrame, root: str) -> DataFrame:
    """Replace the stored profiles that the API reads; returns them as stored."""
    path = lake.gold_path(root, "country_profiles")
    lake.replace_table(profiles, path)
    return lake.read_table(spark, path)


# --- sex and age where only totals are reported ----------------------------------

SEXES = ("female", "male")
AGES = ("0_4", "5_11", "12_17", "18_59", "60_plus")


def estimate_age_and_sex(displaced: DataFrame) -> DataFrame:
    """Reported and estimated people by sex and age, per year, host and origin.

    Missing and negative counts are 0, and a total below its parts is raised to
    their sum. People of known sex but unknown age are spread over the age
    groups of that sex, people of unknown sex over all groups: as reported for
    the same year and origin, else for the same year, else equally. Estimates
    of a key add up to its (raised) totals.

    Shares depend on year and origin alone, so rows are added up by key first
    and only those sums meet the shares.
    """
    groups = {sex: [f"{sex}_{age}" for age in AGES] for sex in SEXES}
    every = [g for names in groups.values() for g in names]
    unknown = [*[f"{sex}_unaged" for sex in SEXES], "unsexed"]

    def count(name: str) -> Column:
        return F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("long")

    def total(columns: list[str]) -> Column:
        return sum((F.col(c) for c in columns[1:]), F.col(columns[0]))

    keys = ["year", ASYLUM_ISO, ORIGIN_ISO]
    rows = displaced.select(*keys, *[count(c).alias(c) for c in (*every, *[f"{s}_total" for s in SEXES], "total")])
    rows = rows.withColumns({f"{s}_total": F.greatest(f"{s}_total", total(groups[s])) for s in SEXES})
    both = total([f"{s}_total" for s in SEXES])
    rows = rows.withColumns({**{f"{s}_unaged": F.col(f"{s}_total") - total(groups[s]) for s in SEXES},
                             "unsexed": F.greatest("total", both) - both})
    sums = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in (*every, *unknown)])

    def reported(by: list[str], prefix: str) -> DataFrame:
        return sums.groupBy(*[F.col(c).alias(f"{prefix}{c}") for c in by]).agg(*[F.sum(c).alias(f"{prefix}{c}") for c in every])

    of_origin, of_year = reported(["year", ORIGIN_ISO], "origin_"), reported(["year"], "year_")
    known = (sums.join(of_origin, F.col("year").eqNullSafe(F.col("origin_year"))
                       & F.col(ORIGIN_ISO).eqNullSafe(F.col(f"origin_{ORIGIN_ISO}")))
             .join(of_year, F.col("year").eqNullSafe(F.col("year_year"))))

    def share(group: str, among: list[str]) -> Column:
        return F.coalesce(*[F.try_divide(F.col(f"{p}{group}"), total([f"{p}{g}" for g in among])) for p in ("origin_", "year_")],
                          F.lit(1.0 / len(among)))

    return known.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(sex).alias("sex"), F.lit(age).alias("age_group"), F.col(group).alias("reported"),
                 (F.col(group) + F.col(f"{sex}_unaged") * share(group, groups[sex])
                  + F.col("unsexed") * share(group, every)).alias("estimated"))
        for sex in SEXES for age, group in zip(AGES, groups[sex], strict=True)])))


# --- runnable jobs over a folder of landed Parquet extracts ------------------------

def run_country_profiles(spark: SparkSession, folder: str) -> DataFrame:
    profiles = country_profiles(*[read_landed_table(spark, folder, by_table(t)) for t in (
        "displaced_population", "idp_stocks", "asylum_applications")])
    return write_country_profiles(spark, profiles, f"{lake.new_run_folder(spark, 'profiles')}/gold")


def run_estimate_age_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    return estimate_age_and_sex(read_landed_table(spark, folder, by_table("displaced_population")))
