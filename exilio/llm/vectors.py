"""Integer vectors, and searches of a query set in blocks against all of them in shards."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows of one shard and of one block of queries: what a task holds at a time.
SHARD_ROWS = 8192
BLOCK_ROWS = 4096
#: No shard is made smaller than this to keep more cores busy.
_LEAST_ROWS = 1024


def integer_vectors(rows: DataFrame, scale: int, *others: str) -> DataFrame:
    """``(vec_id, vector, *others)`` with each component x of ``embedding`` as ``floor(scale * x)``.

    Rows with a null id, a null vector, or a component that is null, infinite
    or not a number are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.where(F.col("vec_id").isNotNull() & finite).select("vec_id", whole.alias("vector"), *others)


@dataclass
class Points:
    """Rows of one shard or block. Of rows with equal ids, the one with the smallest vector counts."""

    ids: np.ndarray
    values: np.ndarray
    table: pa.Table

    @classmethod
    def of(cls, table: pa.Table) -> Points:
        ids = table["vec_id"].to_numpy()
        lists = table["vector"].combine_chunks()
        values = lists.flatten().to_numpy().reshape(len(ids), -1) if len(ids) else np.empty((0, 0), np.int64)
        order = np.argsort(ids, kind="stable")
        if len(order) > 1 and (np.diff(ids[order]) == 0).any():
            order = np.lexsort([*values.T[::-1], ids])
            order = order[np.r_[True, np.diff(ids[order]) != 0]]
        return cls(ids[order], values[order], table.take(pa.array(order)))

    def exact(self, other: Points) -> bool:
        """Are inner products with ``other`` exact in floating point?"""
        largest = [float(np.abs(x.values.astype(float)).max(initial=0)) for x in (self, other)]
        return largest[0] * largest[1] * max(1, self.values.shape[1]) < 2**53


def _parts(rows: int, most: int, cores: int) -> int:
    return max(1, math.ceil(rows / most), min(cores, rows // _LEAST_ROWS))


def shard_count(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> int:
    """How many shards ``vectors`` are cut into."""
    return _parts(vectors.count(), shard_rows, vectors.sparkSession.sparkContext.defaultParallelism)


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def search_shards(vectors: DataFrame, queries: DataFrame, shards: int, search: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str, block_rows: int = BLOCK_ROWS, home: bool | None = None) -> DataFrame:
    """What ``search(shard, block)`` returns for every shard of ``vectors`` and block of ``queries``.

    Both have ``vec_id`` and ``vector``; only vectors of equal length meet. A
    task holds one shard and one block. Each query has a home shard, chosen by
    its id: with ``home`` true it is searched alone, with false all others are.
    """
    blocks = max(1, math.ceil(queries.count() / block_rows))
    place = F.xxhash64("vec_id")
    left = vectors.select("*", F.pmod(place, F.lit(shards)).alias("_shard"),
                          F.explode(_numbers(blocks)).alias("_block"))
    right = queries.select("*", F.pmod(F.shiftright(place, 32), F.lit(blocks)).alias("_block"),
                           F.explode(_numbers(shards)).alias("_shard"))
    if home is not None:
        at_home = F.col("_shard") == F.pmod(place, F.lit(shards))
        right = right.where(at_home if home else ~at_home)
    nothing = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search(shard, block) if len(shard) and len(block) else nothing

    keys = [F.size("vector").alias("_size"), "_shard", "_block"]
    # queries may come from the vectors' own table, so their columns are made distinct
    left, right = (x.toDF(*x.columns) for x in (left, right))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)
