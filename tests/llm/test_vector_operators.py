"""Vector operators and components against brute force, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidsight.llm.components import components
from bidsight.llm.top_products import top_products
from bidsight.llm.vectors import Tree, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component string, bar double"
ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [1.0] * 7]


def vectors(spark, rows):
    """Rows of (vec_id, embedding, label) with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, v, label, "x", 1.0) for i, v, label in rows], SCHEMA)


def near_groups(seed: int = 0) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    rows = [c + rng.normal(size=8) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.2, 0.3)]
    return [(1000 - i, [float(np.float32(x)) for x in v], [1, 1, 2, None][i % 4]) for i, v in enumerate(rows)]


@pytest.mark.parametrize("leaf, block", [(600, 4000), (8, 4000), (8, 10)], ids=["one leaf", "many leaves", "split leaves"])
def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch, leaf, block):
    monkeypatch.setattr("bidsight.llm.vectors.LEAF_VECTORS", leaf)
    monkeypatch.setattr("bidsight.llm.vectors.BLOCK_VECTORS", block)
    rows = near_groups()
    odd = [(i, v, 1) for i, v in enumerate(ODD)]
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors(spark, rows + odd)).collect()}
    assert len(got) == len(rows) + len(odd)
    x = np.array([v for _, v, _ in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for *_, b in rows] for *_, a in rows])
    near = (unit @ unit.T >= 0.93) & same
    ids = np.array([i for i, *_ in rows])
    component = ids.copy()
    for _ in rows:
        component = np.array([min([own, *component[row]]) for own, row in zip(component, near)])
    for i, own, row in zip(ids, component, near):
        assert (got[i].n_links, got[i].component_id) == (max(row.sum() - 1, 0), own)
        assert got[i].kept == (own == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(odd)))


def test_no_vectors(spark):
    assert near_duplicate_vectors(vectors(spark, [])).count() == 0
    assert top_products(vectors(spark, []), F.lit(True)).count() == 0


def test_trees_keep_near_vectors_together():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 32))
    x[1::2] = x[::2] + rng.normal(size=(2000, 32)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    met = np.zeros(2000, bool)
    for seed in range(4):
        tree = Tree()
        tree.grow(x, 4, 0.03, np.random.default_rng(seed))
        for _, rows in tree.leaves(x, 0.03):
            assert len(rows) < 2000
            held = np.zeros(4000, bool)
            held[rows] = True
            met |= held[::2] & held[1::2]
    assert met.mean() > 0.99


def test_largest_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("bidsight.llm.top_products.BLOCK_VECTORS", 40)
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(150, 8)) * rng.uniform(0.01, 3, size=(150, 1))).astype(np.float32)
    x[100:110] = x[90]  # ties
    odd = [(1000 + i, v, 1) for i, v in enumerate(v for v in ODD if v != [0.0] * 8)]
    got = top_products(vectors(spark, [(i, v.tolist(), 1) for i, v in enumerate(x)] + odd), F.col("vec_id") % 7 == 0).collect()
    whole = np.floor(256 * x.astype(float)).astype(int)
    for q in range(0, 150, 7):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == best
    assert len(got) == 5 * len(range(0, 150, 7))


def test_fewer_candidates_than_asked(spark):
    rows = [(1, [1.0] * 8, 1), (2, [0.5] * 8, 1)]
    got = top_products(vectors(spark, rows), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 8 * 256 * 128)]


def test_components_of_chains_stars_and_pairs(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(100, i) for i in range(101, 140)]
    links = [(b, a) if a % 3 else (a, b) for a, b in chain + star] + [(7, 7), (None, 3), (201, 200), (200, 201)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert got == want


def test_products_of_vectors_with_other_widths(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (3, [1.0, 1.0, 9.0])]
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 1, k=5, scale=1)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(3, 3), (2, 1)]
