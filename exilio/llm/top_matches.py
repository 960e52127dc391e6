"""Exact search for the vectors with the largest inner products, with a k-d tree per shard.

A shard's points are split at the median of their widest dimension until few
are left, and every node keeps the tight box around its points. The largest
inner product a query can have inside a box bounds what its points can score,
so nodes are opened best first until no bound reaches the k-th best score. That
score is carried on: each query first searches its home shard, and starts in
all others from the k-th score found there.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exilio.llm.vectors import SHARD_ROWS, Points, search_shards, shard_count
from exilio.sources.lake import materialize

LEAF_ROWS = 256
_QUERIES_AT_ONCE = 512
_FOUND = "query_id long, vec_id long, score long"


class KdTree:
    """Median splits over ``points``; nodes are numbered, the root is 0 and leaves have no children."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.order = np.arange(len(points))
        self.spans, self.children, low, high = [(0, len(points))], [None], [], []
        for node, (start, end) in enumerate(self.spans):
            inside = points[self.order[start:end]]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            widths = high[-1] - low[-1]
            if end - start > leaf_rows and widths.any():
                middle = (end - start) // 2
                self.order[start:end] = self.order[start:end][np.argpartition(inside[:, widths.argmax()], middle)]
                self.children[node] = len(self.spans), len(self.spans) + 1
                self.spans += [(start, start + middle), (start + middle, end)]
                self.children += [None, None]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the largest inner product in the node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def best_in_tree(tree: KdTree, points: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, bounds: np.ndarray,
                 k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best points, ties to smaller ids, without ``own`` and those that score under ``least``.

    ``points`` and ``ids`` are in the tree's order.
    """
    best_ids, best = ids[:0], points[:0, :0].sum(axis=1)
    heap = [(-bounds[0], 0)]
    while heap:
        bound, node = heappop(heap)
        if -bound < least:
            break
        if tree.children[node]:
            for child in tree.children[node]:
                heappush(heap, (-bounds[child], child))
            continue
        start, end = tree.spans[node]
        scores = points[start:end] @ query
        good = np.flatnonzero((scores >= least) & (ids[start:end] != own))
        if len(good):
            best, best_ids = np.append(best, scores[good]), np.append(best_ids, ids[start:end][good])
            top = np.lexsort([best_ids, -best])[:k]
            best, best_ids = best[top], best_ids[top]
            if len(best) == k:
                least = max(least, best[-1])
    return best_ids, best


def _search(k: int):
    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        points, queries = Points.of(shard), Points.of(block)
        exact = points.exact(queries)
        kind = float if exact else np.int64
        values, asked = points.values.astype(kind), queries.values.astype(kind)
        tree = KdTree(values)
        values, ids = values[tree.order], points.ids[tree.order]
        least = queries.table["least"].to_numpy(zero_copy_only=False).astype(float)
        least = np.where(np.isnan(least) | (not exact), -np.inf, least)
        found = []
        for start in range(0, len(asked), _QUERIES_AT_ONCE):
            some = asked[start:start + _QUERIES_AT_ONCE]
            # whole numbers of any size may pass the bounds' range, so then every leaf is read
            bounds = tree.bounds(some) if exact else np.full((len(some), len(tree.spans)), np.inf)
            for i, query in enumerate(some, start):
                own = queries.ids[i]
                found.append((own, *best_in_tree(tree, values, ids, query, own, bounds[i - start], k, least[i])))
        return pa.table({"query_id": np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int64),
                         "vec_id": np.concatenate([x[1] for x in found]).astype(np.int64),
                         "score": np.concatenate([x[2] for x in found]).astype(np.int64)})
    return run


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner products for each query.

    Both inputs are as :func:`~exilio.llm.vectors.integer_vectors` returns them;
    a query never matches the vector with its own id. Ties go to smaller ids. A
    query with fewer than ``k`` others gets all of them, one without any has no
    row. Vectors of another length than the query's don't match it. Scores
    count exactly as far as they fit 64 bits.
    """
    shards = shard_count(vectors, shard_rows)
    asked = queries.select("vec_id", "vector")
    vectors = vectors.select("vec_id", "vector")
    found = search_shards(vectors, asked.withColumn("least", F.lit(None).cast("long")), shards, _search(k), _FOUND, home=True)
    if shards > 1:
        found = materialize(found)
        least = found.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
        found = found.unionByName(search_shards(vectors, asked.join(least, "vec_id", "left"), shards, _search(k), _FOUND, home=False))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
