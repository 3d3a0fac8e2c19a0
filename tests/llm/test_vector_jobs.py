"""Vector operators against brute force on small invented rows, odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from surtidor.llm import embeddings, topk
from surtidor.llm.components import components

ODD = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (9005, [None] * 16)]


def near_vectors(n: int = 400) -> np.ndarray:
    """Pairs at cosines from 0.85 to 0.99."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, 16))
    other = rng.normal(size=(n, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    other -= (other * x).sum(1)[:, None] * x
    other /= np.linalg.norm(other, axis=1)[:, None]
    cosine = np.linspace(0.85, 0.99, n)[:, None]
    return np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * other])


def test_similar_vectors_link_as_brute_force_does(spark):
    x = near_vectors()
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, x[0].tolist())] + ODD
    got = {r.vec_id: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    found[unit @ unit[0] >= 0.9] -= 1  # the repeated vector
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert got[5000].component_id == 0 and not got[5000].kept
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in ODD)


@pytest.mark.parametrize("shard", [100, 20_000])
def test_best_matches_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(topk, "SHARD", shard)
    x = np.random.default_rng(2).integers(-3, 4, (500, 6))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [])], "vec_id long, embedding array<long>")
    got = topk.best_matches(rows, F.col("vec_id") % 50 == 0, 5).collect()
    expected = set()
    for q in range(0, 500, 50):
        order = sorted((-int(x[i] @ x[q]), i) for i in range(500) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)}
    assert {tuple(r) for r in got} == expected


def test_blocks_of_queries_find_the_same_matches(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(600, 8))
    x[100:300] = x[0]  # a third of all rows are copies
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = rows.select("vec_id", topk.scaled(F.col("embedding")).alias("embedding"))
    whole = sorted(topk.best_matches(rows, F.col("vec_id") % 5 == 0).collect())
    monkeypatch.setattr(topk, "SHARD", 150)
    monkeypatch.setattr(topk, "QUERIES", 40)
    assert sorted(topk.best_matches(rows, F.col("vec_id") % 5 == 0).collect()) == whole


def test_tree_has_tight_boxes_and_finds_the_best():
    rng = np.random.default_rng(4)
    points = np.floor(rng.normal(size=(40, 1, 8)) * 200 + rng.normal(size=(40, 200, 8))).reshape(-1, 8)
    tree = topk.grown(points)
    assert (np.sort(tree.order) == np.arange(len(points))).all()
    for start, end, low, high in zip(tree.start, tree.end, tree.low, tree.high, strict=True):
        own = points[tree.order[start:end]]
        assert (own.min(axis=0) == low).all() and (own.max(axis=0) == high).all()
    ids = np.arange(len(points))
    got = topk.search(points, ids, points[:50], ids[:50], np.full(50, -np.inf), 5)
    scores = points[:50] @ points.T
    scores[ids[:50], ids[:50]] = -np.inf
    assert [s for *_, s in got] == np.sort(scores, axis=1)[:, ::-1][:, :5].ravel().tolist()


def test_products_beyond_exact_doubles_stay_exact():
    points = np.array([[2.0**40, 1.0], [2.0**40, 2.0], [2.0**40, 0.0]])
    got = topk.search(points, np.arange(3), np.array([[2.0**30, 1.0]]), np.array([9]), np.array([-np.inf]), 2)
    assert got == [(9, 1, 2**70 + 2), (9, 0, 2**70 + 1)]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
