"""Joins and aggregations shared by the KPI tables.

All joins are equi-joins in which a NULL key never matches. Full outer
alignments are split into inner and anti joins so a hot key can be spread
over several tasks. Lookups against the
country population table are broadcast only after their size is checked; past
the bound they fall back to a shuffle join planned by Spark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup (rows) broadcast to every task: about 10 MB of country-year rows.
BROADCAST_ROW_LIMIT = 250_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``lookup`` if it holds at most ``max_rows`` rows, else return it as is.

    The size check reads at most ``max_rows + 1`` rows of the lookup; a larger
    side is left to Spark's shuffle join, so no executor receives an unbounded
    table.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def with_population(facts: DataFrame, population: DataFrame, code_col: str,
                    year_col: str = "year", out: str = "population",
                    max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left lookup of a country's population on (year, code).

    ``population`` is the long lookup (``country_code``, ``year``,
    ``population``). Facts without a match keep a NULL population; a fact that
    matches several lookup rows appears once per match.
    """
    pop = population.select(F.col("country_code").alias("_p_code"),
                            F.col("year").alias("_p_year"),
                            F.col("population").cast("long").alias(out))
    pop = bounded_broadcast(pop, max_rows)
    cond = (facts[year_col] == pop["_p_year"]) & (facts[code_col] == pop["_p_code"])
    return facts.join(pop, cond, "left").drop("_p_code", "_p_year")


def wide_population_lookup(indicators: DataFrame) -> DataFrame:
    """Unambiguous population per (code, year) from the wide indicator extract.

    One row per ``(country_code, year)`` over every ``yrYYYY`` column; the value
    is the cell when all rows with that code agree on a non-NULL value, else NULL.
    """
    years = sorted(
        int(c[2:]) for c in indicators.columns if c.startswith("yr") and c[2:].isdigit()
    )
    cells = F.array(*[
        F.struct(F.lit(y).cast("int").alias("year"), F.col(f"yr{y}").cast("long").alias("v"))
        for y in years
    ])
    long = indicators.where(F.col("country_code").isNotNull()).select("country_code", F.inline(cells))
    return (long.groupBy("country_code", "year")
            .agg(F.when((F.count(F.lit(1)) == F.count("v")) & (F.min("v") == F.max("v")),
                        F.min("v")).alias("population")))


def full_outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join on ``keys`` in which a NULL key never matches.

    Same rows and columns as ``left.join(right, keys, "full")`` (keys first,
    taken from whichever side has them), written as a left outer join plus the
    right side's unmatched rows. Adaptive execution can split a hot key in both
    joins, which it cannot do inside a full outer sort-merge join; the price is
    that each side is shuffled up to twice.
    """
    keys = list(keys)
    with_left = left.join(right, keys, "left")
    right_only = right.join(left.select(*keys).distinct(), keys, "left_anti")
    return with_left.unionByName(right_only, allowMissingColumns=True)


def by_country(kpi: DataFrame, role: str, sums: Mapping[str, str],
               means: Sequence[str]) -> DataFrame:
    """Re-key a KPI table to (year, country_iso, country) of one role, then sum and average.

    Means are unweighted over non-NULL row values and keep their column name.
    """
    iso, name = f"country_of_{role}_iso", f"country_of_{role}"
    return (kpi.groupBy(F.col("year"), F.col(iso).alias("country_iso"), F.col(name).alias("country"))
            .agg(*[F.sum(src).alias(out) for out, src in sums.items()],
                 *[F.avg(m).alias(m) for m in means]))


def align_all(parts: Mapping[str, DataFrame], keys: Sequence[str],
              measures: Sequence[str]) -> DataFrame:
    """Full outer alignment of several grouped tables on ``keys`` in one shuffle.

    Equivalent to folding ``join(..., "full")`` over the parts when each part is
    unique on ``keys``: rows are unioned and grouped once. Because grouping
    would merge NULL keys that a join never matches, a row with a NULL key part
    is tagged with its part's name, which keeps it apart.
    """
    tagged = []
    for name, df in parts.items():
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        tagged.append(df.withColumn("_part", F.when(null_key, F.lit(name))))
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df, allowMissingColumns=True)
    return (union.groupBy(*keys, "_part")
            .agg(*[F.max(m).alias(m) for m in measures])
            .drop("_part"))
