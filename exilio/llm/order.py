"""Numbers rows in the order of a key, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exilio.sources.lake import materialize

#: Numbered keys are sent to all tasks up to this many (32 MB of keys and numbers).
BROADCAST_KEYS = 2_000_000


def numbered_keys(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``(key, rank)`` for each distinct value of ``key``, null first, from 0 without gaps; and how many there are.

    Keys are cut into ranges, numbered inside each, and moved up by the size of
    the ranges before. Only one row a range is looked at together.
    """
    ranged = materialize(df.select(key).distinct().repartitionByRange(F.col(key).asc_nulls_first())
                         .withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first()))
    ranks = ranged.withColumn("_place", place).join(F.broadcast(before), "_range")
    return ranks.select(key, (F.col("_place") - 1 + F.col("_before")).alias("rank")), ranged.count()


def with_rank(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``df`` with the ``rank`` of its ``key``, equal for equal keys; and the number of distinct keys."""
    ranks, count = numbered_keys(df, key)
    ranks = ranks.withColumnRenamed(key, "_key")
    return df.join(F.broadcast(ranks) if count <= BROADCAST_KEYS else ranks,
                   F.col(key).eqNullSafe(F.col("_key"))).drop("_key"), count
