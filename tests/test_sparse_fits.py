"""Fits on sparse rows: every setting of the trainers against the NumPy loops on the same rows written dense."""

import os

import numpy as np
import pytest

from gradshard.operators.sparse import valid_sparse_rows
from gradshard.plans import libsvm_jobs, sparse_jobs
from gradshard.plans.blocks import RowBlocks, Shape, _slices
from gradshard.plans.common import job_store
from gradshard.plans.sparse_fits import fit_by_task, named_weights, occurring_indices, sparse_run
from gradshard.plans.trainer import Trainer
from gradshard.sources.tables import read_table
from tests import numpy_trainers as NT

TABLE = "id bigint, dataset_id bigint, _task string, label double, indices array<int>, values array<double>"


@pytest.fixture(scope="module")
def pair(spark):
    """Made-up sparse rows, some of them empty, and the same rows as a matrix over the occurring indices."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(70):
        idx = sorted(rng.choice(12, rng.integers(0, 5), replace=False).tolist())
        rows.append((i * 3 + 1, 4, "binary", float(rng.integers(0, 2)), [1000 * k for k in idx], rng.normal(size=len(idx)).tolist()))
    df = spark.createDataFrame(rows, TABLE).repartition(3)
    return df, *dense(rows)


def dense(rows):
    indices = sorted({i for r in rows for i in r[4]})
    x = np.zeros((len(rows), len(indices)))
    for n, r in enumerate(rows):
        x[n, np.searchsorted(indices, r[4])] = r[5]
    return x, np.array([r[3] for r in rows]), np.array([r[0] for r in rows])


CASES = [
    ("sync", dict(pen="l1", lam=0.05, f=0.6)), ("local", dict(P=3, K=2, pen="l2", lam=0.1)), ("tiny_batch", dict(P=2, K=2, B=6)),
    ("tiny_batch", dict(P=3, K=3, B=5, pen="l1", lam=0.02)), ("tiny_batch", dict(P=2, K=2, B=7, pen="l2", lam=0.1, f=0.5)),
    ("tiny_batch", dict(P=2, K=3, B=6, pen="l1", lam=0.02, refresh=True)),
]


@pytest.mark.parametrize("trainer,opts", CASES)
def test_sparse_rows_train_like_dense_ones(pair, trainer, opts):
    df, x, y, ids = pair
    indices = occurring_indices(df)
    start = np.linspace(-0.3, 0.3, x.shape[1])
    run = sparse_run(4, "binary", indices, penalty=opts.get("pen", "none"), reg_param=opts.get("lam", 0.0), rounds=3, fraction=opts.get("f", 1.0), initial=start,
                     local_steps=opts.get("K", 1), num_shards=opts.get("P", 2), batch_size=opts.get("B", 20), refresh_gradient=opts.get("refresh", False))
    fit = Trainer(df, [run], trainer, indices=indices).fit(score_final=True)
    loop = {"sync": NT.sync, "local": NT.local, "tiny_batch": NT.tiny}[trainer]
    w, history = loop(x, y, ids, "logistic", T=3, w0=start, **opts)
    np.testing.assert_allclose(fit.weights[4], w, rtol=1e-9, atol=1e-12)
    assert [h[4] for h in fit.history] == pytest.approx(history, rel=1e-9)
    assert fit.final_loss[4] == pytest.approx(NT.loss_r("logistic", x @ w, y)[0].mean(), rel=1e-9)


@pytest.mark.parametrize("most", [0, 1 << 30])
def test_sums_of_wide_rows_move_only_what_occurs(spark, monkeypatch, most):
    """Every row has an index of its own among 50,000; sums hold as many numbers as there are entries, however many tasks add them."""
    monkeypatch.setattr("gradshard.plans.blocks.PARTIAL_BYTES", most)
    rows = spark.range(0, 50_000, 500, 4).selectExpr("id", "1L dataset_id", "1D label", "array(id) indices", "array(id + 1D) values")
    blocks = RowBlocks(rows, {1: Shape(50_000, True, np.arange(50_000))})
    sums = blocks.sums(lambda block: [(3, 0, block.labels @ block.x), (4, 1, np.zeros(2))], 50_002)
    expected = np.zeros(50_000)
    expected[::500] = np.arange(0, 50_000, 500) + 1
    np.testing.assert_array_equal(sums[3, 0], expected)
    np.testing.assert_array_equal(sums[4, 1], np.zeros(2))
    assert sum(len(v.as_py()) for v in _slices(3, 0, expected)["values"]) == 8 * 100
    blocks.release()


def test_many_indices_train_as_a_table(pair, monkeypatch):
    df, *_ = pair
    fits = []
    for most in (1000, 5):
        monkeypatch.setattr("gradshard.plans.sparse_fits.BROADCAST_WEIGHT_ROWS", most)
        weights, history = fit_by_task(df, "local", 2, num_shards=3, local_steps=2)
        fits.append(({r["feature_idx"]: r["weight"] for r in weights.collect()}, [r["loss"] for r in history.orderBy("round").collect()]))
    assert fits[0][0] == pytest.approx(fits[1][0], rel=1e-9) and fits[0][1] == pytest.approx(fits[1][1], rel=1e-9)
    with pytest.raises(ValueError):
        occurring_indices(df, most=5)


def test_datasets_without_entries_have_no_weights(spark):
    rows = spark.createDataFrame([(1, 1, "binary", 1.0, [], []), (2, 2, "binary", 1.0, [7], [1.0])], TABLE)
    indices = occurring_indices(rows)
    runs = [sparse_run(ds, "binary", indices, rounds=1) for ds in (1, 2)]
    named = named_weights(spark, Trainer(rows, runs, "sync", indices=indices).fit(), indices)
    assert [(r["dataset_id"], r["feature_idx"], r["weight"]) for r in named.collect()] == [(2, 7, 0.5)]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    """Valid rows of the smallest sparse tables by dataset, as matrices."""
    root = os.path.join(data_dir, "sf0.001")
    rows = {}
    for r in valid_sparse_rows(read_table(spark, root, "sparse_examples"), read_table(spark, root, "datasets"))[0].select("id", "dataset_id", "_task", "label", "indices", "values").collect():
        rows.setdefault((r["dataset_id"], r["_task"]), []).append(r)
    return root, {ds: (task, *dense(of), sorted({i for r in of for i in r["indices"]})) for (ds, task), of in rows.items()}


def test_tiny_batches_with_every_penalty(spark, tables):
    root, expected = tables
    found = {}
    for r in sparse_jobs.sparse_train_tiny_batch(spark, root, rounds=3).collect():
        found.setdefault((r["dataset_id"], r["penalty"]), {})[r["feature_idx"]] = r["weight"]
    assert found.keys() == {(ds, p) for ds in expected for p in ("none", "l2", "l1")}
    for (ds, penalty), weights in found.items():
        task, x, y, ids, indices = expected[ds]
        w, _ = NT.tiny(x, y, ids, "logistic" if task == "binary" else "squared", penalty, 0.01, T=3, K=2, P=4, B=20)
        assert sorted(weights) == indices
        np.testing.assert_allclose([weights[i] for i in indices], w, rtol=1e-8, atol=1e-11)


def test_lasso_path(spark, tables):
    root, expected = tables
    found = {(r["dataset_id"], r["path_step"]): r for r in sparse_jobs.sparse_lasso_path(spark, root, rounds=3).collect()}
    assert found.keys() == {(ds, s) for ds in expected for s in range(1, 6)}
    for ds, (task, x, y, ids, _) in expected.items():
        loss = "logistic" if task == "binary" else "squared"
        w = np.zeros(x.shape[1])
        most = np.abs(x.T @ NT.loss_r(loss, x @ w, y)[1]).max() / len(y)
        for s in range(1, 6):
            w, _ = NT.sync(x, y, ids, loss, "l1", most / 2**s, T=3, w0=w)
            r, mean = found[ds, s], NT.loss_r(loss, x @ w, y)[0].mean()
            assert r["nonzero"] == (np.abs(w) > 1e-9).sum()
            assert (r["reg_param"], r["mean_loss"], r["objective"]) == pytest.approx((most / 2**s, mean, mean + most / 2**s * np.abs(w).sum()), rel=1e-8)


def test_libsvm_holdout(spark, tmp_path):
    """A test row's label changes no probability; indices that only test rows have weigh nothing."""
    from gradshard.functions.hashing import uniform_py

    rng = np.random.default_rng(2)
    lines = [f"{rng.choice(['-1', '+1'])} {i % 5 + 1}:{rng.normal():.3f} {i + 10}:1" for i in range(60)] + ["1 nonsense", "-1"]
    test = [i for i in range(1, 62) if uniform_py("holdout", i) >= 0.8]
    scores = []
    for flip in (False, True):
        folder = tmp_path / str(flip)
        folder.mkdir()
        # made-up lines; the second folder has the opposite labels in its test rows
        turned = [("+1" if line.startswith("-1") else "-1") + line[2:] if flip and i + 1 in test and i < 60 else line for i, line in enumerate(lines)]
        (folder / "a.svm").write_text("\n".join(turned))
        scores.append({r["id"]: (r["label"], r["probability"], r["prediction"]) for r in libsvm_jobs.libsvm_train_and_score(spark, str(folder), rounds=5, fraction=0.5).collect()})
    assert list(sorted(scores[0])) == test
    assert {i: s[1:] for i, s in scores[0].items()} == {i: s[1:] for i, s in scores[1].items()}
    assert all(scores[0][i][0] != scores[1][i][0] for i in test if i <= 60)
    x, y = np.zeros((61, 5)), np.zeros(61)
    for i, line in enumerate([*lines[:60], lines[61]]):
        y[i] = not line.startswith("-1")
        for pair in line.split()[1:2]:
            x[i, int(pair.split(":")[0]) - 1] = float(pair.split(":")[1])
    own = np.eye(61)
    whole, ids = np.c_[x, own * (np.arange(61) < 60)], np.arange(1, 62)
    train = ~np.isin(ids, test)
    w, _ = NT.sync(whole[train], y[train], ids[train], "logistic", "l2", 0.01, T=5, f=0.5)
    for i in test:
        assert scores[0][i][1] == pytest.approx(1 / (1 + np.exp(-whole[i - 1] @ w)), rel=1e-8)
    metrics = job_store(spark, "libsvm_train_and_score").read("metrics").first()
    assert metrics["rows"] == len(test)


def test_benchmark_packs_its_rows_once(spark, tmp_path, monkeypatch):
    """All ten fits share the packed rows, and the three tiny-batch fits share their batches."""
    (tmp_path / "part.svm").write_text("".join(f"{1 if i % 3 else -1} {i % 5 + 1}:0.5 {i % 4 + 6}:1\n" for i in range(60)))
    packed = []
    keep = RowBlocks._keep
    monkeypatch.setattr(RowBlocks, "_keep", lambda self, rows, shapes, in_batches: (packed.append(in_batches), keep(self, rows, shapes, in_batches))[1])
    fits = libsvm_jobs.strategy_benchmark(spark, str(tmp_path), n_rounds=1).collect()
    assert len(fits) == 10 and packed == [False, True]
