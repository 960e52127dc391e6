"""Graph operators against brute force on small made-up graphs."""

import numpy as np

from exilio.plans import network


def test_components_match_union_find(spark):
    # made-up corridors: two components and an isolated pair
    pairs = [("B", "A"), ("C", "B"), ("E", "D"), ("F", "E"), ("G", "F"), ("Z", "Y")]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src string, dst string")
    got = {r.node: r.component for r in network.connected_components(edges, steps_per_check=1).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "D", "F": "D", "G": "D",
                   "Y": "Y", "Z": "Y"}


def test_attraction_scores_match_power_iteration(spark):
    # made-up weighted flows, with a node that has no out-links (D)
    flows = [("A", "B", 5), ("A", "C", 1), ("B", "C", 2), ("C", "A", 3), ("C", "D", 4), ("E", "D", 1)]
    edges = spark.createDataFrame(flows, "src string, dst string, w long")
    got = {r.country_iso: r.score for r in network.attraction_scores(edges).collect()}
    nodes = sorted({a for a, _, _ in flows} | {b for _, b, _ in flows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {a: sum(w for s, _, w in flows if s == a) for a, _, _ in flows}
    m = np.zeros((n, n))
    for a, b, w in flows:
        m[idx[b], idx[a]] += w / out[a]
    dangling = np.array([x not in out for x in nodes])
    s = np.full(n, 1 / n)
    for _ in range(5000):
        s = 0.15 / n + 0.85 * (m @ s + s[dangling].sum() / n)
    for x in nodes:
        assert abs(got[x] - s[idx[x]]) <= 1e-7 * s[idx[x]]
    assert abs(sum(got.values()) - 1.0) < 1e-12
