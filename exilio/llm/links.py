"""Groups of linked nodes, found by contracting stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exilio.sources.lake import materialize


def linked_groups(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; ``root`` is the smallest node it reaches.

    Each round points every larger neighbour of a node, then every smaller
    one, at the smallest node around it. The number of rounds grows with the
    logarithm of the longest chain. Only grouped minimums and joins are used,
    so a node with very many neighbours is never gathered in one task. The joins
    are never broadcast, as those of all rounds would add up in the driver's
    memory. Rounds are checkpointed. Raises if the groups have not settled after ``max_rounds``.
    """
    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = pairs.hint("merge").join(lowest, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(lowest.select("a", F.col("m").alias("b"))))

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    before = mark(pairs)
    for _ in range(max_rounds):
        if not before[0]:
            break
        pairs = materialize(stars(stars(pairs, True), False).where("a != b").distinct())
        now = mark(pairs)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"linked groups have not settled after {max_rounds} rounds")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
