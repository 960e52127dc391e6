"""One name and one code per country across all extracts.

Extracts spell countries differently and leave codes out. Names are part of the
KPI tables' keys, and rows without a code drop out of joins, so both faults
distort every figure built on them. The jobs here decide once over all extracts
and rewrite every standardised table with the result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exilio.functions.columns import stamp_to_int
from exilio.operators.relational import bounded_broadcast
from exilio.operators.standardize import standardise
from exilio.plans import jobs
from exilio.sources import lake
from exilio.sources.datasets import EXTRACTS, by_table
from exilio.sources.landed import read_landed_table

#: Columns with a country's code, and the name beside it.
ROLES = {
    "country_of_asylum_iso": "country_of_asylum",
    "country_of_origin_iso": "country_of_origin",
    "country_of_resettlement_iso": "country_of_resettlement",
    "country_code": "country_name",
}


def _roles(df: DataFrame) -> dict[str, str]:
    return {code: name for code, name in ROLES.items() if code in df.columns and name in df.columns}


def code_name_pairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(code, name, cells)``: how often each pair stands in any table and role; NULL is a value."""
    pairs = None
    for df in tables.values():
        cells = F.array(*[F.struct(F.col(code).alias("code"), F.col(name).alias("name")) for code, name in _roles(df).items()])
        pairs = df.select(F.inline(cells)) if pairs is None else pairs.unionByName(df.select(F.inline(cells)))
    return pairs.groupBy("code", "name").agg(F.count(F.lit(1)).alias("cells"))


def _write_silver(spark: SparkSession, snapshots: Mapping[str, DataFrame], silver_root: str, stamp: str | int,
                  change: jobs.Hook) -> None:
    jobs.run_concurrently({table: (lambda table=table, df=df: jobs.write_silver(
        spark, standardise(df, by_table(table), stamp, hook=change), silver_root, by_table(table)))
        for table, df in snapshots.items()})


def _cleaned(snapshots: Mapping[str, DataFrame], cleaning: Mapping[str, jobs.Hook] | None) -> dict[str, DataFrame]:
    return {table: df.transform((cleaning or {}).get(table, lambda x: x)) for table, df in snapshots.items()}


# --- names ---------------------------------------------------------------------

def chosen_names(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(country_iso, name, spellings, cells_changed)``: each code's most frequent name over all tables.

    Repeated rows count; ties go to the smallest name. ``cells_changed`` is how
    many cells beside the code hold another name or none.
    """
    votes = F.when(F.col("name").isNotNull(), F.struct((-F.col("cells")).alias("votes"), "name"))
    return (code_name_pairs(tables).where("code IS NOT NULL").groupBy(F.col("code").alias("country_iso"))
            .agg(F.min(votes).alias("best"), F.count("name").alias("spellings"), F.sum("cells").alias("cells"))
            .where("best IS NOT NULL")
            .select("country_iso", "best.name", "spellings", (F.col("cells") + F.col("best.votes")).alias("cells_changed")))


def with_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """``df`` with the chosen name beside every code that has one; rows and other columns stay as they are."""
    out = df
    for code, name in _roles(df).items():
        lookup = names.select(F.col("country_iso").alias("_code"), F.col("name").alias("_name"))
        out = (out.join(bounded_broadcast(lookup), F.col(code) == F.col("_code"), "left")
               .withColumn(name, F.coalesce("_name", name)).drop("_code", "_name"))
    return out


def harmonise_country_names(spark: SparkSession, snapshots: Mapping[str, DataFrame], silver_root: str, stamp: str | int,
                            cleaning: Mapping[str, jobs.Hook] | None = None) -> DataFrame:
    """Write every standardised table with one name per country code; returns :func:`chosen_names`.

    ``snapshots`` are extracts by landed table name. ``cleaning`` has a caller's
    own steps by table name; they come first, so names are chosen from what
    they return. Run again on its own result, the job changes no cell.
    """
    snapshots = _cleaned(snapshots, cleaning)
    names = lake.materialize(chosen_names(snapshots))
    _write_silver(spark, snapshots, silver_root, stamp, lambda df: with_names(df, names))
    return names


# --- codes ---------------------------------------------------------------------

def same_name(name: Column) -> Column:
    """The form in which two spellings count as one name: composed, without outer white space, in lower case.

    For tables of distinct names only, since it runs in Python.
    """
    @F.pandas_udf("string")
    def form(names: pd.Series) -> pd.Series:
        return names.map(lambda x: unicodedata.normalize("NFC", x).strip().lower(), na_action="ignore")

    return form(name)


def recovered_codes(pairs: DataFrame) -> DataFrame:
    """``(name, cells, codes, country_iso)`` for each name that stands beside a missing code somewhere.

    ``pairs`` are those of :func:`code_name_pairs`, with ``form``. The code is
    recovered only where the name has exactly one in all extracts.
    """
    found = pairs.where("form != ''").groupBy(F.col("form").alias("name")).agg(
        F.coalesce(F.sum(F.when(F.col("code").isNull(), F.col("cells"))), F.lit(0)).alias("cells"),
        F.count_distinct("code").alias("codes"), F.min("code").alias("country_iso"))
    return found.where("cells > 0").withColumn("country_iso", F.when(F.col("codes") == 1, F.col("country_iso")))


def with_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """``df`` with missing codes filled from ``codes(spelling, country_iso)``; everything else stays as it is."""
    out = df
    for code, name in _roles(df).items():
        lookup = codes.select(F.col("spelling").alias("_name"), F.col("country_iso").alias("_code"))
        out = (out.join(bounded_broadcast(lookup), F.col(code).isNull() & (F.col(name) == F.col("_name")), "left")
               .withColumn(code, F.coalesce(code, "_code")).drop("_code", "_name"))
    return out


def fill_missing_country_codes(spark: SparkSession, snapshots: Mapping[str, DataFrame], silver_root: str, stamp: str | int,
                               cleaning: Mapping[str, jobs.Hook] | None = None) -> DataFrame:
    """Write every standardised table with missing country codes recovered from the names beside them.

    The tables' composite keys are built from the recovered codes. Returns
    :func:`recovered_codes`; names with several codes, or none, keep their gaps.
    """
    snapshots = _cleaned(snapshots, cleaning)
    pairs = lake.materialize(code_name_pairs(snapshots).withColumn("form", same_name(F.col("name"))))
    found = lake.materialize(recovered_codes(pairs))
    spellings = pairs.select(F.col("name").alias("spelling"), "form").distinct()
    codes = lake.materialize(spellings.join(found.where("country_iso IS NOT NULL"), F.col("form") == F.col("name"))
                             .select("spelling", "country_iso"))
    _write_silver(spark, snapshots, silver_root, stamp, lambda df: with_codes(df, codes))
    return found


# --- runnable jobs over a folder of landed Parquet extracts -----------------------

def _snapshots(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {ds.table: lake.stamp_rows(read_landed_table(spark, folder, ds), stamp_to_int(jobs.DEFAULT_STAMP)) for ds in EXTRACTS}


def run_harmonise_country_names(spark: SparkSession, folder: str) -> DataFrame:
    root = lake.new_run_folder(spark, "country-names")
    return harmonise_country_names(spark, _snapshots(spark, folder), f"{root}/silver", jobs.DEFAULT_STAMP)


def run_fill_missing_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    root = lake.new_run_folder(spark, "country-codes")
    return fill_missing_country_codes(spark, _snapshots(spark, folder), f"{root}/silver", jobs.DEFAULT_STAMP)
