"""Data-quality reports over the landed extracts.

They measure the dirt the KPI tables must live with (repeated rows, keys that
are not unique, country codes under several spellings, malformed codes,
outcome totals that do not add up) without changing any table. Each report is
one Spark plan: per-table aggregates are unioned, never collected in a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from exilio.functions.columns import slot_key
from exilio.functions.names import snake_case
from exilio.plans.countries import code_name_pairs
from exilio.sources.datasets import (
    ASYLUM_ISO,
    LANDED,
    ORIGIN_ISO,
    Dataset,
    by_table,
)
from exilio.sources.landed import read_landed_table

FACT_TABLES = tuple(d.table for d in LANDED)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def packed_cells(df: DataFrame) -> list[Column]:
    """Columns that are equal (NULLs too) for equal rows only, and take less room than the rows.

    Texts and whole numbers are written into one text: a number ends with a
    comma, and a text's size in bytes stands before it. Any other column stays as it is.
    """
    cells, others = [], []
    for name, kind in df.dtypes:
        cell = F.col(f"`{name}`")
        if kind == "string":
            cells.append(F.coalesce(F.concat(F.octet_length(cell).cast("string"), F.lit(":"), cell), F.lit("-")))
        elif kind in ("tinyint", "smallint", "int", "bigint"):
            cells += [F.coalesce(cell.cast("string"), F.lit("")), F.lit(",")]
        else:
            others.append(cell)
    return [F.concat(F.lit(""), *cells).alias("_cells"), *others]


def duplicate_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and repeats of one table, as one row."""
    groups = df.groupBy(*packed_cells(df)).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


def extract_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_rows(name, df) for name, df in tables.items()])


def key_repeats(table_name: str, df: DataFrame, dataset: Dataset) -> DataFrame:
    """How far a table's silver key is from unique, as one row."""
    key = slot_key(*[snake_case(p) for p in dataset.key_parts])
    per_key = df.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("_n") >= 2, True)).alias("repeated_keys"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("max_rows_per_key"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_keys",
             "repeated_keys", "max_rows_per_key")


def silver_key_repeats(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([key_repeats(name, df, by_table(name)) for name, df in tables.items()])


def country_name_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Codes seen under two or more exact spellings, with the spellings sorted."""
    distinct = code_name_pairs(tables).where("code IS NOT NULL AND name IS NOT NULL")
    g = distinct.groupBy(F.col("code").alias("country_iso")).agg(
        F.array_sort(F.collect_list("name")).alias("names"))
    g = g.withColumn("name_count", F.size("names").cast("int"))
    return g.where(F.col("name_count") >= 2)


def decision_total_mismatch(decisions: DataFrame) -> DataFrame:
    counts = ["dec_recognized", "dec_other", "dec_rejected", "dec_closed", "dec_total"]
    rows = decisions
    for c in counts:
        rows = rows.where(F.col(c).isNotNull())
    outcome_sum = F.col("dec_recognized") + F.col("dec_other") + F.col("dec_rejected") + F.col("dec_closed")
    differs = F.col("dec_total") != outcome_sum
    g = rows.groupBy("year", ASYLUM_ISO, ORIGIN_ISO).agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(differs, True)).alias("mismatched"),
        F.sum(F.when(differs, F.col("dec_total") - outcome_sum)).alias("net_difference"),
    )
    return g.where(F.col("mismatched") > 0)


def missing_values(table_name: str, df: DataFrame) -> DataFrame:
    """NULL count of every column of one table, in one pass, as one row per column."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}")
                      for i, c in enumerate(df.columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    return counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
                         F.inline(cells)).select("table_name", "column_name", "rows", "nulls")


def missing_value_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([missing_values(name, df) for name, df in tables.items()])


def _code_columns(df: DataFrame, table_name: str) -> list[str]:
    cols = [c for c in df.columns if c.lower().endswith("iso")]
    if table_name == "country_indicators" and "country_code" in df.columns:
        cols.append("country_code")
    return cols


def code_format_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL code values that are not exactly three letters A to Z, with row counts."""
    parts = []
    for name, df in tables.items():
        for c in _code_columns(df, name):
            v = F.col(c)
            well_formed = (F.length(v) == 3) & v.rlike("^[A-Z]{3}")
            bad = df.where(v.isNotNull() & ~well_formed)
            parts.append(bad.groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                 "value", "rows"))
    return _union(parts)


NORMALISATION_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("position", IntegerType(), False),
    StructField("source_column", StringType(), False),
    StructField("normalised", StringType(), False),
])


def column_name_normalisation(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's stored headers and their normalised names (from schemas, no data read)."""
    rows = [(name, i + 1, c, snake_case(c))
            for name, df in tables.items() for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, NORMALISATION_SCHEMA)


# --- runnable reports over a folder of landed extracts -----------------------

def _raw(spark: SparkSession, folder: str, names: Sequence[str] = FACT_TABLES) -> dict[str, DataFrame]:
    """Landed tables exactly as stored (names, order and types unchanged)."""
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}


def _bound(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_landed_table(spark, folder, by_table(n)) for n in names}


def run_extract_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return extract_duplicate_rows(_raw(spark, folder))


def run_silver_key_repeats(spark: SparkSession, folder: str) -> DataFrame:
    names = [n for n in FACT_TABLES if n != "country_indicators"]
    return silver_key_repeats(_bound(spark, folder, names))


def run_country_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return country_name_conflicts(_bound(spark, folder, FACT_TABLES))


def run_decision_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return decision_total_mismatch(_bound(spark, folder, ["asylum_decisions"])["asylum_decisions"])


def run_missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return missing_value_report(_raw(spark, folder))


def run_code_format_check(spark: SparkSession, folder: str) -> DataFrame:
    return code_format_check(_raw(spark, folder))


def run_column_name_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    return column_name_normalisation(spark, _raw(spark, folder))
