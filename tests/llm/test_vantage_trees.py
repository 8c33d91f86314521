"""Nearest vectors against brute force."""

import numpy as np
import pytest

from emporium.llm import vantage_trees
from emporium.llm.vantage_trees import VantageTree, nearest

SCHEMA = "vec_id long, embedding array<double>, rank string, shard string"


def _table(spark, vectors):
    """`vectors`: pairs of an id and a vector; the other columns have names that clash."""
    return spark.createDataFrame([(i, v, "x", "y") for i, v in vectors], SCHEMA)


def _brute(vectors, queries, k):
    usable = [(i, v) for i, v in vectors if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = set()
    for i, q in queries:
        if (i, q) in usable:
            near = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in usable if j != i and len(v) == len(q))
            out |= {(i, place, j, -less) for place, (less, j) in enumerate(near[:k], 1)}
    return out


def _found(*args, **kw):
    return [tuple(r) for r in nearest(*args, **kw).select("query_id", "rank", "vec_id", "score").collect()]


def test_ties_copies_and_odd_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    # Small whole numbers make many equal products, and the sums exact.
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 3)]) for i in range(150)]
    vectors += [(200 + i, [1.0, 2.0, 2.0]) for i in range(40)]
    vectors += [(300, None), (301, []), (302, [0.0, 0.0, 0.0]), (303, [1.0, None, 2.0]), (304, [float("nan"), 1.0, 1.0]),
                (305, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (306, [1.0, 2.0]), (307, [2.0, -1.0])]
    queries = [x for x in vectors if x[0] is None or x[0] % 5 == 0 or x[0] > 300]
    found = _found(spark, _table(spark, vectors), _table(spark, queries), k=6)
    assert len(found) == len(set(found)) and set(found) == _brute(vectors, queries, 6)


def test_fewer_candidates_than_asked_for_and_empty_tables(spark):
    vectors = _table(spark, [(1, [1.0, 0.0]), (2, [3.0, 1.0]), (3, [-1.0, 0.0])])
    none = vectors.limit(0)
    assert set(_found(spark, vectors, vectors.where("vec_id = 1"))) == {(1, 1, 2, 3.0), (1, 2, 3, -1.0)}
    assert _found(spark, none, none) == _found(spark, none, vectors) == _found(spark, vectors, none) == []


def test_rows_of_one_id_do_not_find_each_other(spark):
    vectors = [(1, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0])]
    found = _found(spark, _table(spark, vectors), _table(spark, vectors[:1]))
    assert found == [(1, 1, 2, 1.0)]


@pytest.fixture(scope="module")
def clusters():
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(40, 16))
    return centres[rng.integers(0, 40, 6000)] + 0.3 * rng.normal(size=(6000, 16))


def test_a_factor_of_one_is_exact_and_a_larger_one_looks_at_less(clusters, monkeypatch):
    queries = clusters[::50]
    exact = np.argsort(-queries @ clusters.T, axis=1)[:, :20]
    looked = []
    look = VantageTree._look
    monkeypatch.setattr(VantageTree, "_look", lambda self, leaf, asking: (looked.append(len(asking)), look(self, leaf, asking)))
    tree, cost = VantageTree(clusters), {}
    for relax in (1, 1.5, 4):
        looked.clear()
        found = tree.search(queries, 20, relax)
        recall = np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, exact)])
        cost[relax] = sum(looked)
        assert recall == 1 if relax == 1 else recall >= 0.9 if relax == 1.5 else recall > 0
    leaves = 6000 / vantage_trees.LEAF
    assert cost[4] < cost[1.5] < cost[1] < 0.8 * len(queries) * 2 * leaves


def test_relaxing_below_one_is_refused(spark):
    none = _table(spark, [])
    with pytest.raises(ValueError):
        nearest(spark, none, none, relax=0.5)
