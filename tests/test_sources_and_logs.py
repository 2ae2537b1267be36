"""Sparse training, LIBSVM parsing, the versioned store, log merging and resumable fits."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradshard.operators import roundlog as RL
from gradshard.operators.sparse import Objective, train_sparse, train_sparse_together, valid_sparse_rows
from gradshard.plans.trainer import RunSpec, Trainer
from gradshard.sources import libsvm as L
from gradshard.sources.store import TableStore


def test_sparse_sync_equals_dense(spark):
    rng = np.random.default_rng(3)
    d = 9
    rows, dense = [], []
    for i in range(40):
        idx = sorted(rng.choice(d, rng.integers(0, 5), replace=False).tolist())
        val = rng.normal(size=len(idx)).tolist()
        y = float(rng.integers(0, 2))
        rows.append((i, 77, -1.0 if y == 0 else 1.0, (d, idx, val)))
        x = np.zeros(d)
        x[idx] = val
        dense.append((i, 77, y, x.tolist()))
    sp = spark.createDataFrame(rows, "example_id bigint, dataset_id bigint, label double, features struct<size:int, indices:array<int>, values:array<double>>")
    cat = spark.createDataFrame([(77, "binary", d, True)], "dataset_id bigint, task string, n_features int, is_sparse boolean")
    valid, rejected = valid_sparse_rows(sp.unionByName(sp), cat)
    assert valid.count() == 40 and rejected.count() == 0
    fit = train_sparse(valid, rounds=4)
    got = {r["idx"]: r["w"] for r in fit.weights.collect()}
    dense_df = spark.createDataFrame(dense, "id bigint, dataset_id bigint, label double, features array<double>")
    res = Trainer(dense_df, [RunSpec(key=77, dataset_id=77, n_features=d, loss="logistic", rounds=4)], "sync").fit()
    for k in range(d):
        assert abs(got.get(k, 0.0) - res.weights[77][k]) < 1e-12


def test_sparse_rejects_malformed_vectors(spark):
    cat = spark.createDataFrame([(5, "regression", 4, True)], "dataset_id bigint, task string, n_features int, is_sparse boolean")
    bad = [
        (1, 5, 1.0, (4, [2, 1], [1.0, 1.0])),
        (2, 5, 1.0, (4, [1, 1], [1.0, 1.0])),
        (3, 5, 1.0, (4, [4], [1.0])),
        (4, 5, 1.0, (4, [0, 1], [1.0])),
        (5, 5, 1.0, (4, [0], [float("nan")])),
        (6, 5, 1.0, (3, [0], [1.0])),
        (7, 5, None, (4, [0], [1.0])),
        (8, 5, 2.0, (4, [], [])),
    ]
    sp = spark.createDataFrame(bad, "example_id bigint, dataset_id bigint, label double, features struct<size:int, indices:array<int>, values:array<double>>")
    valid, rejected = valid_sparse_rows(sp, cat)
    assert [r["id"] for r in valid.collect()] == [8]
    assert rejected.count() == 7


def test_libsvm_parse_rules(spark):
    # Made-up LIBSVM lines, deliberately malformed for the test.
    lines = [
        "# header",
        "",
        "+1 1:0.5 3:2 # trailing comment",
        "-1\t2:1.5  qid:7 4:1\r",
        "1 0:1",
        "1 3:1 2:1",
        "1 2:1 2:1",
        "1 2:abc",
        "1 2:1.2.3",
        "1 2:nan",
        "abc 1:1",
        "0 5:1   ",
    ]
    df = spark.createDataFrame([("a.svm", i + 1, t) for i, t in enumerate(lines)], "file string, line_no int, line string")
    accepted, rejected = L.scan(df)
    got = {r["line_no"]: (r["label"], r["indices"], r["values"], r["size"]) for r in accepted.collect()}
    assert got == {3: (1.0, [0, 2], [0.5, 2.0], 5), 4: (-1.0, [1, 3], [1.5, 1.0], 5), 12: (0.0, [4], [1.0], 5)}
    assert sorted(r["line_no"] for r in rejected.collect()) == [5, 6, 7, 8, 9, 10, 11]
    training, quarantine = L.to_training(df)
    assert [(r["id"], r["label"]) for r in training.orderBy("id").collect()] == [(1, 1.0), (2, 0.0)]
    assert {r["line_no"]: r["reason"] for r in quarantine.collect()}[12] == "bad_label"


def test_libsvm_folder_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-svm-", dir="/tmp")
    os.makedirs(os.path.join(folder, "train"))
    with open(os.path.join(folder, "train", "p1.svm"), "w") as fh:
        fh.write("# made-up header\n1 1:1\n\n-1 2:2\n")
    got = sorted((r["file"], r["line_no"], r["line"]) for r in L.read_lines(spark, folder).collect())
    assert got == [("train/p1.svm", 1, "# made-up header"), ("train/p1.svm", 2, "1 1:1"), ("train/p1.svm", 3, ""),
                   ("train/p1.svm", 4, "-1 2:2")]


def test_store_keeps_every_change(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    p1 = store.write("t", df)
    p2 = store.write("t", df.orderBy(F.desc("k")))
    assert store.latest("t").endswith(p2) and p2 != p1 and sorted(store.read("t").collect()) == [(1, "a"), (2, "b")]
    p3 = store.write("t", df.where("k = 1"))
    assert p3 not in (p1, p2) and store.read("t").count() == 1
    losses = "loss double, penalty double"
    store.write("u", spark.createDataFrame([(0.5, None)], losses))
    store.write("u", spark.createDataFrame([(None, 0.5)], losses))
    assert store.read("u").collect() == [(None, 0.5)]
    store.write("u", store.read("u").toDF("a", "b"))
    assert store.read("u").columns == ["a", "b"]
    store.write("u", spark.createDataFrame([], "c int"))
    assert store.read("u").columns == ["c"]


def test_log_ties_keep_the_first_arrival(spark):
    import datetime as dt

    t = lambda h: dt.datetime(2026, 1, 1, h)
    rows = [(1, "r", "sync", 1, 0.2, 0.0, t(1), t(2)), (2, "r", "sync", 1, 0.1, 0.0, t(1), t(3))]
    whole = RL.merge_round_logs(None, _log(spark, rows)).first()
    parts = RL.merge_round_logs(RL.merge_round_logs(None, _log(spark, rows[:1])), _log(spark, rows[1:])).first()
    assert whole["loss"] == parts["loss"] == 0.2


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "log_id bigint, run_key string, trainer string, round int, loss double, penalty double, logged_at timestamp, arrived_at timestamp"
    )


def test_round_log_merge_is_batch_independent(spark):
    import datetime as dt

    t = lambda h: dt.datetime(2026, 1, 1, h)
    rows = [
        (1, "r", "sync", 1, 0.9, 0.1, t(1), t(1)),
        (2, "r", "sync", 2, 0.8, 0.1, t(2), t(2)),
        (2, "r", "sync", 2, 0.8, 0.1, t(2), t(2)),
        (3, "r", "sync", 2, 0.7, 0.1, t(5), t(5)),
        (4, "r", "sync", 2, 0.6, None, t(3), t(9)),
        (5, "r", "sync", 3, float("nan"), 0.1, t(6), t(6)),
    ]
    whole = RL.merge_round_logs(None, _log(spark, rows)).collect()
    step = None
    for r in rows + rows[3:4]:
        step = RL.merge_round_logs(step, _log(spark, [r])).cache()
    key = lambda r: (r["run_key"], r["round"])
    a = {key(r): (r["loss"], r["logged_at"]) for r in whole}
    b = {key(r): (r["loss"], r["logged_at"]) for r in step.collect()}
    assert a.keys() == b.keys()
    assert a[("r", 2)] == (0.7, t(5))
    assert str(a[("r", 3)][0]) == "nan" and str(b[("r", 3)][0]) == "nan"


def test_resume_after_stop_equals_uninterrupted(spark):
    from gradshard.plans.resume import RoundState

    rng = np.random.default_rng(11)
    rows = [(i, 3, float(rng.integers(0, 2)), rng.normal(size=2).tolist()) for i in range(30)]
    df = spark.createDataFrame(rows, "id bigint, dataset_id bigint, label double, features array<double>")
    run = [RunSpec(key=3, dataset_id=3, n_features=2, loss="logistic", rounds=7)]
    full = Trainer(df, run, "sync").fit()
    state = RoundState(spark, TableStore(spark, tempfile.mkdtemp(prefix="run-resume-", dir="/tmp")))
    Trainer(df, run, "sync", state=state, stop_after=3).fit()
    resumed = Trainer(df, run, "sync", state=state).fit()
    np.testing.assert_allclose(resumed.weights[3], full.weights[3], rtol=1e-12)
    assert [h[1] for h in resumed.history] == list(range(1, 8))
    assert [h[4] for h in resumed.history] == pytest.approx([h[4] for h in full.history], rel=1e-12)


def _sparse_pair(spark, seed=5, n=45, d=7):
    rng = np.random.default_rng(seed)
    rows, X, y = [], np.zeros((n, d)), np.zeros(n)
    for i in range(n):
        idx = sorted(rng.choice(d, rng.integers(1, 4), replace=False).tolist())
        val = rng.normal(size=len(idx)).tolist()
        X[i, idx] = val
        y[i] = float(rng.integers(0, 2))
        rows.append((i * 3 + 1, 0, "binary", float(y[i]), idx, val))
    df = spark.createDataFrame(rows, "id bigint, dataset_id bigint, _task string, label double, indices array<int>, values array<double>")
    return df, X, y, np.array([r[0] for r in rows])


@pytest.mark.parametrize("loss,penalty,lam", [("hinge", "l2", 0.5), ("squared", "l1", 0.05), ("logistic", "none", 0.0)])
def test_sparse_sync_with_penalties_equals_numpy(spark, loss, penalty, lam):
    from tests import numpy_trainers as NT

    df, X, y, ids = _sparse_pair(spark)
    fit = train_sparse(df, rounds=4, loss=loss, penalty=penalty, reg_param=lam)
    got = np.zeros(X.shape[1])
    for r in fit.weights.collect():
        got[r["idx"]] = r["w"]
    w, hist = NT.sync(X, y, ids, loss, pen=penalty, lam=lam, T=4)
    np.testing.assert_allclose(got, w, rtol=1e-9, atol=1e-12)
    assert [h[2] for h in fit.history] == pytest.approx(hist, rel=1e-9)


@pytest.mark.parametrize("trainer,opts", [("tiny_batch", dict(P=2, K=2, B=6)), ("local", dict(P=3, K=2))])
def test_sparse_tiny_and_local_equal_numpy(spark, trainer, opts):
    from tests import numpy_trainers as NT

    df, X, y, ids = _sparse_pair(spark, seed=9)
    fit = train_sparse(df, rounds=3, trainer=trainer, num_shards=opts["P"], local_steps=opts["K"],
                       batch_size=opts.get("B", 20), loss="logistic")
    got = np.zeros(X.shape[1])
    for r in fit.weights.collect():
        got[r["idx"]] = r["w"]
    if trainer == "tiny_batch":
        w, _ = NT.tiny(X, y, ids, "logistic", T=3, P=opts["P"], K=opts["K"], B=opts["B"])
    else:
        w, _ = NT.local(X, y, ids, "logistic", T=3, P=opts["P"], K=opts["K"])
    np.testing.assert_allclose(got, w, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("trainer,penalty", [("sync", "l1"), ("local", "l2"), ("tiny_batch", "l2")])
def test_sparse_fits_in_one_loop_equal_single_fits(spark, trainer, penalty):
    df, _, _, _ = _sparse_pair(spark, seed=4)
    objectives = [Objective("logistic", "none", 0.0), Objective("hinge", penalty, 0.3), Objective("squared", "none", 0.0)]
    together = train_sparse_together(df, objectives, rounds=3, trainer=trainer, num_shards=2, batch_size=6)
    for fit, objective in zip(together, objectives):
        alone = train_sparse(df, 3, trainer=trainer, num_shards=2, batch_size=6, **objective._asdict())
        weights = [{r["idx"]: r["w"] for r in f.weights.collect()} for f in (fit, alone)]
        assert weights[0] == pytest.approx(weights[1], rel=1e-9)
        assert [h[2] for h in fit.history] == pytest.approx([h[2] for h in alone.history], rel=1e-9)
