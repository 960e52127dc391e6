"""Asylum corridors as a graph of countries, processed with iterative DataFrame jobs.

Edges come from application rows aggregated to one row per country pair, so
the graph holds at most one edge per pair however many rows feed it. Each
iteration is a join plus a grouped aggregate; several iterations are chained
into one plan and the result is checkpointed to the shared folder before the
convergence check, which keeps lineage short and survives lost executors.
The link and node tables (one row per country pair or country) are broadcast
once their size is checked, so a step costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exilio.operators.relational import bounded_broadcast
from exilio.sources import lake
from exilio.sources.datasets import ASYLUM_ISO, ORIGIN_ISO, by_table
from exilio.sources.landed import read_landed_table


def corridor_edges(applications: DataFrame) -> DataFrame:
    """Undirected edges ``(src, dst)`` in both directions between host and origin codes.

    A row counts when both codes are present and differ and ``applied > 0``;
    any year, NULL included.
    """
    rows = applications.where(F.col(ASYLUM_ISO).isNotNull() & F.col(ORIGIN_ISO).isNotNull()
                              & (F.col(ASYLUM_ISO) != F.col(ORIGIN_ISO)) & (F.col("applied") > 0))
    pairs = rows.select(F.col(ASYLUM_ISO).alias("src"), F.col(ORIGIN_ISO).alias("dst")).distinct()
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, steps_per_check: int = 4, max_steps: int = 10_000) -> DataFrame:
    """Label every node with the smallest node id of its component (min-label propagation).

    Converges after at most the graph's diameter steps and raises if ``max_steps`` are not enough. Returns ``(node, component)``.
    The edges are stored first, so the table they come from is scanned once.
    """
    edges = lake.materialize(edges)
    loops = edges.select(F.col("src").alias("node")).distinct()
    spread = edges.unionByName(loops.select(F.col("node").alias("src"), F.col("node").alias("dst")))
    spread = bounded_broadcast(lake.materialize(spread))
    labels = lake.materialize(loops.select("node", F.col("node").alias("component")))
    steps = 0
    while steps < max_steps:
        current = labels
        for _ in range(steps_per_check):
            current = (spread.join(current, spread["src"] == current["node"])
                       .groupBy(F.col("dst").alias("node")).agg(F.min("component").alias("component")))
        current = lake.materialize(current)
        steps += steps_per_check
        changed = (current.join(labels.withColumnRenamed("component", "_before"), "node")
                   .where(F.col("component") != F.col("_before")).limit(1).count())
        labels = current
        if changed == 0:
            return labels
    raise RuntimeError(f"components have not settled after {max_steps} steps")


def displacement_corridor_components(applications: DataFrame) -> DataFrame:
    """One row per country with an edge: its component (smallest code) and component size."""
    labels = connected_components(corridor_edges(applications))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("country_iso"), "component", "component_size"))


def flow_edges(applications: DataFrame) -> DataFrame:
    """Directed, weighted edges origin -> host: summed applications, NULL as 0, weight > 0."""
    rows = applications.where(F.col(ASYLUM_ISO).isNotNull() & F.col(ORIGIN_ISO).isNotNull()
                              & (F.col(ASYLUM_ISO) != F.col(ORIGIN_ISO)))
    weights = rows.groupBy(F.col(ORIGIN_ISO).alias("src"), F.col(ASYLUM_ISO).alias("dst")).agg(
        F.sum(F.coalesce(F.col("applied"), F.lit(0))).alias("w"))
    return weights.where(F.col("w") > 0)


def attraction_scores(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
                      steps_per_check: int = 10, max_steps: int = 1_000) -> DataFrame:
    """Damped random-walk (PageRank) scores with uniform teleport and dangling mass.

    With uniform teleport and dangling redistribution the scores are the
    normalised solution of ``x = 1 + damping * P^T x`` (``P`` the out-weight
    normalised links, zero rows for nodes without out-links), so each step
    needs only the links and the previous ``x``, and one global sum at the end.
    Stops when no ``x`` changes by more than ``tolerance`` relative over a
    block of steps; the remaining relative error is then about
    ``tolerance * d / (1 - d)`` with ``d = damping ** steps_per_check``.
    The edges are stored first, so the table they come from is scanned once.
    """
    edges = lake.materialize(edges)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    links = bounded_broadcast(lake.materialize(
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w").cast("double") / F.col("_out")).alias("p"))))
    nodes = bounded_broadcast(lake.materialize(edges.select(F.col("src").alias("node"))
                                   .unionByName(edges.select(F.col("dst").alias("node"))).distinct()))
    zero = nodes.select("node", F.lit(0.0).alias("c"))
    # start from 1 / (1 - damping), the solution when every node has out-links
    x = lake.materialize(nodes.withColumn("x", F.lit(1.0 / (1.0 - damping))))
    steps = 0
    while steps < max_steps:
        current = x
        for _ in range(steps_per_check):
            inflow = (links.join(current, links["src"] == current["node"])
                      .select(F.col("dst").alias("node"), (F.col("p") * F.col("x")).alias("c")))
            current = (inflow.unionByName(zero)
                       .groupBy("node").agg((F.lit(1.0) + F.lit(damping) * F.sum("c")).alias("x")))
        current = lake.materialize(current)
        steps += steps_per_check
        moved = (current.join(x.withColumnRenamed("x", "_before"), "node")
                 .agg(F.max(F.abs(F.col("x") - F.col("_before")) / F.col("x"))).collect()[0][0])
        x = current
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"scores have not settled after {max_steps} steps")
    total = x.agg(F.sum("x")).scalar()
    return x.select(F.col("node").alias("country_iso"), (F.col("x") / total).alias("score"))


def host_attraction_rank(applications: DataFrame) -> DataFrame:
    return attraction_scores(flow_edges(applications))


def run_displacement_corridor_components(spark: SparkSession, folder: str) -> DataFrame:
    return displacement_corridor_components(
        read_landed_table(spark, folder, by_table("asylum_applications")))


def run_host_attraction_rank(spark: SparkSession, folder: str) -> DataFrame:
    return host_attraction_rank(read_landed_table(spark, folder, by_table("asylum_applications")))
