"""Vector searches against brute force over small random vectors with ties, copies and odd rows."""

import numpy as np
import pytest

from exilio.llm import hard_negatives, top_matches, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def odd_vectors(n=700, dims=6, seed=1):
    rng = np.random.default_rng(seed)
    values = (rng.integers(-6, 7, (n, dims)) / 8).astype(float)
    values[100:300] = values[100]
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 3)), "x", "y") for i, v in enumerate(values)]
    rows += [(1000, None, 1, "", ""), (1020, [0.5, None] + [0.0] * (dims - 2), 1, "", ""),
             (1040, [float("nan")] * dims, 1, "", ""), (1060, [float("inf")] * dims, 1, None, None),
             (1100, [0.25] * dims, None, "", ""), (1200, [0.5] * (dims + 1), 1, "", ""), (1300, [0.25] * (dims + 1), 1, "", ""),
             (None, [0.5] * dims, 1, "", ""), rows[0]]
    return rows


def whole(rows, scale):
    """Distinct usable rows with integer vectors."""
    out = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            out[i] = (tuple(int(np.floor(scale * x)) for x in v), label)
    return out


def dot(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("shard_rows", [150, 10_000])
def test_top_matches_are_those_of_a_full_scan(spark, shard_rows):
    rows = odd_vectors()
    every = vectors.integer_vectors(spark.createDataFrame(rows, SCHEMA), 64)
    found = top_matches.top_matches(every, every.where("vec_id % 20 = 0"), k=20, shard_rows=shard_rows)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    known, want = whole(rows, 64), []
    for q in (i for i in known if i % 20 == 0):
        scored = sorted((-dot(known[q][0], v), i) for i, (v, _) in known.items() if i != q and len(v) == len(known[q][0]))
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:20], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_boxes_are_tight_and_bound_all_points():
    rng = np.random.default_rng(3)
    points, queries = rng.integers(-50, 50, (500, 5)).astype(float), rng.integers(-50, 50, (9, 5)).astype(float)
    tree = top_matches.KdTree(points, leaf_rows=20)
    assert sorted(tree.order) == list(range(500))
    for node, (start, end) in enumerate(tree.spans):
        inside = points[tree.order[start:end]]
        assert (inside.min(axis=0) == tree.low[node]).all() and (inside.max(axis=0) == tree.high[node]).all()
        assert ((queries @ inside.T).max(axis=1) <= tree.bounds(queries)[:, node]).all()


def test_far_boxes_are_not_opened():
    points = np.repeat([[0.0, 1.0], [100.0, 1.0]], 500, axis=0)
    tree = top_matches.KdTree(points, leaf_rows=10)
    query = np.array([1.0, 0.0])
    seen = np.full(1000, -1)

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice) and key.stop:
                seen[key] = 1
            return super().__getitem__(key)

    top_matches.best_in_tree(tree, points[tree.order].view(Watched), np.arange(1000), query, -1,
                             tree.bounds(query[None])[0], 3, -np.inf)
    assert 0 < (seen[1:] == 1).sum() <= 500


@pytest.mark.parametrize("shard_rows", [150, 10_000])
def test_hard_negatives_are_those_of_a_full_scan(spark, shard_rows):
    rows = odd_vectors()
    every = vectors.integer_vectors(spark.createDataFrame(rows, SCHEMA), 256, "label")
    found = hard_negatives.hard_negatives(every, every.where("vec_id % 50 = 0"), shard_rows=shard_rows)
    known, want = {i: x for i, x in whole(rows, 256).items() if x[1] is not None}, []
    for a in (i for i in known if i % 50 == 0):
        scored = sorted((-dot(known[a][0], v), i) for i, (v, _) in known.items() if i != a and len(v) == len(known[a][0]))
        for p, positive in [x for x in scored if known[x[1]][1] == known[a][1]][:5]:
            near = [(n, i) for n, i in scored if known[i][1] != known[a][1] and 80 * -p <= 100 * -n <= 100 * -p]
            want += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near[:5], 1)]
    assert want and sorted(map(tuple, found.collect())) == sorted(want)


def test_bounds_drop_candidates_before_the_last_dimensions():
    rng = np.random.default_rng(2)
    columns = rng.integers(-9, 10, (64, 2000)).astype(float)
    anchor, left = np.r_[np.full(8, 90.0), np.ones(56)], []
    best = hard_negatives.among_best(5)

    def needed(least, most):
        left.append(len(least))
        return best(least, most)

    rows, scores = hard_negatives.vertical_scan(columns, columns.min(axis=1), columns.max(axis=1), anchor, np.ones(2000, bool), needed)
    assert left[0] == 2000 and left[1] < 400
    exact = anchor @ columns
    assert set(np.argsort(-exact)[:5]) <= set(rows) and (scores == exact[rows]).all()


def test_very_large_components_and_empty_tables(spark):
    rows = [(i, [3.0e38 if i == 1 else float(i), 1.0], 1, "", "") for i in range(5)]
    every = vectors.integer_vectors(spark.createDataFrame(rows, SCHEMA), 64, "label")
    assert top_matches.top_matches(every, every, k=2).count() == 10
    nothing = every.where("false")
    assert top_matches.top_matches(nothing, nothing).count() == 0
    assert hard_negatives.hard_negatives(nothing, nothing).count() == 0
