"""What a new intake changes in the dashboard, before it replaces the published figures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exilio.plans import jobs, kpi

KEYS = ["year", "country_iso", "country"]
#: Changes of naturalisations depend on the order of tied rows, so they can't be compared.
COMPARED = [m for m in kpi.DASHBOARD_MEASURES if m != "naturalization_change"]


def changed_figures(old: DataFrame, new: DataFrame, measures: Sequence[str] = COMPARED, tolerance: float = 1e-9) -> DataFrame:
    """``(measure, *KEYS, old_value, new_value, difference)`` for every figure that two dashboards disagree on.

    NULL keys are values. Two figures agree if both are NULL, or if they are at
    most ``tolerance`` apart, relative to the larger one. Both dashboards are
    grouped together once, whatever the number of measures.
    """
    sides = [df.select(*KEYS, *[F.col(m).cast("double").alias(f"{m}_{side}") for m in measures])
             for side, df in (("old", old), ("new", new))]
    columns = [f"{m}_{side}" for side in ("old", "new") for m in measures]
    both = (sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*KEYS)
            .agg(*[F.max(c).alias(c) for c in columns]))
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_old").alias("old_value"), F.col(f"{m}_new").alias("new_value"))
                        for m in measures])
    difference = F.col("new_value") - F.col("old_value")
    apart = F.abs(difference) > tolerance * F.greatest(F.abs("old_value"), F.abs("new_value"))
    one_missing = F.col("old_value").isNull() != F.col("new_value").isNull()
    return (both.select(*KEYS, F.inline(figures)).where(one_missing | apart)
            .select("measure", *KEYS, "old_value", "new_value", difference.alias("difference")))


def kpi_revision_report(spark: SparkSession, old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Compute the dashboard from two sets of silver tables and compare them.

    Both sets of KPI tables are written under ``root``, apart from each other
    and from the published ones, which stay as they are.
    """
    dashboards = [jobs.refresh_gold(spark, silver, f"{root}/{side}", names=("dashboard_summary_kpi",))["dashboard_summary_kpi"]
                  for side, silver in (("old", old), ("new", new))]
    return changed_figures(*dashboards)
