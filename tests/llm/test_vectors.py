"""Linking of made-up vectors against brute force."""

import numpy as np

from gradshard.llm import vectors
from gradshard.llm.vectors import link_near_duplicates, recall


def test_links_equal_brute_force(spark):
    r = np.random.default_rng(0)
    x = r.normal(size=(300, 16))
    x[100:200] = x[0] + 0.1 * r.normal(size=(100, 16))
    x[250] = x[251]
    labels = [i % 2 for i in range(300)]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[0].tolist(), None), (904, [None] * 16, 0), (905, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    out = link_near_duplicates(table).cache()
    got = {v.vec_id: v for v in out.collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (u @ u.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(300, dtype=bool)
    assert [got[i].n_links for i in range(300)] == linked.sum(1).tolist()
    root = np.arange(300)
    for _ in range(300):
        root = np.minimum(root, np.where(linked, root, 300).min(1))
    assert [got[i].component_id for i in range(300)] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))
    assert recall(table.where("vec_id < 900"), out, every=10) >= 0.9


def test_no_link_is_lost_between_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)
    r = np.random.default_rng(1)
    x = r.normal(size=(1500, 16))
    # a third of the rows are near copies of one vector, and others have one near copy each
    x[:500] = x[0] + 0.25 * r.normal(size=(500, 16))
    x[1000:1400] = x[500:900] + 0.2 * r.normal(size=(400, 16))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    out = link_near_duplicates(table).cache()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (u @ u.T >= 0.93) & ~np.eye(1500, dtype=bool)
    assert {v.vec_id: v.n_links for v in out.collect()} == dict(enumerate(linked.sum(1).tolist()))
    assert recall(table, out, every=10) == 1.0
