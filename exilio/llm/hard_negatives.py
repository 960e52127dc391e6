"""Hard negatives for training embeddings: vectors of another label that score almost as high as a positive.

A shard keeps its vectors by dimension. For each anchor, dimensions are read in
descending order of the anchor's magnitude, and partial inner products grow. The
smallest and largest contributions that the unread dimensions can still make
bound every final score, so the set of candidates shrinks until those that
remain are known exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exilio.llm.vectors import SHARD_ROWS, Points, search_shards, shard_count
from exilio.sources.lake import materialize

#: Dimensions read between two looks at the bounds.
DIMENSIONS_AT_ONCE = 8


def vertical_scan(columns: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, candidates: np.ndarray,
                  needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, scores)`` of those ``candidates`` (a bitmap) that ``needed`` keeps to the end.

    ``columns`` has a row for each dimension; ``low`` and ``high`` are their
    extremes. ``needed`` gets the smallest and the largest score that each
    remaining candidate can still reach.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor[order] * low[order], anchor[order] * high[order]], axis=0)
    rest = np.append(ends[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype), axis=1)
    rows = np.flatnonzero(candidates)
    scores = np.zeros(len(rows), columns.dtype)
    for start in range(0, len(order), DIMENSIONS_AT_ONCE):
        read = order[start:start + DIMENSIONS_AT_ONCE]
        scores = scores + anchor[read] @ columns[np.ix_(read, rows)]
        left = rest[:, min(start + DIMENSIONS_AT_ONCE, len(order))]
        stay = needed(scores + left[0], scores + left[1])
        rows, scores = rows[stay], scores[stay]
    return rows, scores


def among_best(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps candidates that may still be among the ``k`` best."""
    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= k:
            return np.ones(len(least), bool)
        return most >= np.partition(least, -k)[-k]
    return needed


def among_best_in(windows: list[tuple[int, int]], k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps candidates that may still be among the ``k`` best with a score from ``low`` to ``high`` of some window."""
    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(least), bool)
        for low, high in windows:
            inside = least[(least >= low) & (most <= high)]
            if len(inside) >= k:
                low = max(low, np.partition(inside, -k)[-k])
            stay |= (most >= low) & (least <= high)
        return stay
    return needed


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort([ids, -scores])[:k]


def _scanner(each: Callable):
    """A search of shards that calls ``each`` with every anchor, its labels' bitmap and a scan to apply."""
    def run(shard: pa.Table, block: pa.Table) -> list[tuple]:
        points, anchors = Points.of(shard), Points.of(block)
        kind = float if points.exact(anchors) else np.int64
        columns = np.ascontiguousarray(points.values.T.astype(kind))
        low, high = columns.min(axis=1), columns.max(axis=1)
        labels = np.array(points.table["label"].to_pylist())
        out = []
        for anchor, values in zip(anchors.table.drop_columns(["vector"]).to_pylist(), anchors.values.astype(kind), strict=True):
            def scan(candidates, needed, values=values):
                return vertical_scan(columns, low, high, values, candidates, needed)
            out += each(anchor, points.ids, labels == anchor["label"], scan)
        return out
    return run


def _positives(k: int):
    def each(anchor: dict, ids: np.ndarray, same: np.ndarray, scan: Callable) -> list[tuple]:
        rows, scores = scan(same & (ids != anchor["vec_id"]), among_best(k))
        return [(anchor["vec_id"], int(ids[rows[i]]), int(scores[i])) for i in _best(ids[rows], scores, k)]

    search = _scanner(each)
    return lambda shard, block: _as_table(search(shard, block), ["vec_id", "positive_id", "positive_score"])


def _negatives(k: int, least_percent: int):
    def each(anchor: dict, ids: np.ndarray, same: np.ndarray, scan: Callable) -> list[tuple]:
        # the smallest whole number that is at least this share of the positive's score
        windows = [(-(-least_percent * p["positive_score"] // 100), p["positive_score"]) for p in anchor["positives"]]
        rows, scores = scan(~same, among_best_in(windows, k))
        out = []
        for (low, high), positive in zip(windows, anchor["positives"], strict=True):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            out += [(anchor["vec_id"], positive["positive_id"], int(ids[rows[inside[i]]]), high, int(scores[inside[i]]))
                    for i in _best(ids[rows[inside]], scores[inside], k)]
        return out

    search = _scanner(each)
    return lambda shard, block: _as_table(
        search(shard, block), ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _as_table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.table([pa.array(x, pa.int64()) for x in columns], names)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor and positive.

    Both inputs are ``(vec_id, vector, label)``, as
    :func:`~exilio.llm.vectors.integer_vectors` returns them. An anchor's
    positives are the ``positives`` others of its label with the largest inner
    products. Their negatives have another label and score at most as high as
    the positive and at least ``least_percent`` of it; the best ``negatives``
    are returned. A positive with a score below zero has none. Ties go to
    smaller ids. Rows without a label take no part.
    """
    vectors, anchors = (x.where("label IS NOT NULL").select("vec_id", "vector", "label") for x in (vectors, anchors))
    shards = shard_count(vectors, shard_rows)
    near = materialize(search_shards(vectors, anchors, shards, _positives(positives),
                                     "vec_id long, positive_id long, positive_score long"))
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = (near.withColumn("_place", place).where(F.col("_place") <= positives)
              .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = search_shards(vectors, anchors.join(chosen, "vec_id"), shards, _negatives(negatives, least_percent),
                          "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
