"""Jobs that choose and judge dense models, against NumPy loops over the same clean rows."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from gradshard.functions.hashing import uniform_py
from gradshard.plans import fit_jobs, validation_jobs
from gradshard.plans.blocks import RowBlocks
from gradshard.plans.common import job_store, load_clean
from gradshard.plans.trainer import RunSpec, Trainer
from tests import numpy_trainers as NT


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def clean(spark, root):
    """Per dense dataset: task, features, labels, ids, sources and event times of its clean rows."""
    data = load_clean(spark, root, keep=("source", "event_time"))
    rows = defaultdict(list)
    for r in data.clean.orderBy("id").collect():
        rows[r["dataset_id"]].append(r)
    tables = {}
    for ds, of in rows.items():
        tables[ds] = (data.catalog[ds]["task"].strip().lower(), np.array([r["features"] for r in of], float), np.array([r["label"] for r in of], float),
                      np.array([r["id"] for r in of]), [r["source"] for r in of], [r["event_time"] for r in of])
    data.release()
    return tables


def with_one(x):
    return np.c_[np.ones(len(x)), x]


def test_tuning(spark, root, clean):
    found = defaultdict(dict)
    for r in validation_jobs.tune_step_and_penalty(spark, root, rounds=4).collect():
        found[r["dataset_id"]][r["step_size"], r["reg_param"]] = r["mean_loss"], r["chosen"]
    models = defaultdict(dict)
    for r in job_store(spark, "tune_step_and_penalty").read("model").collect():
        models[r["dataset_id"]][r["feature_idx"]] = r["weight"]
    assert found.keys() == clean.keys()
    for ds, (task, x, y, ids, *_) in clean.items():
        x, loss, pen = with_one(x), *(("logistic", "l2") if task == "binary" else ("squared", "l1"))
        fold = np.array([int(3 * uniform_py("fold", i)) for i in ids.tolist()])
        zero = NT.loss_r(loss, np.zeros(len(y)), y)[0].mean()
        losses = {}
        for step, reg in found[ds]:
            total = 0.0
            for f in range(3):
                train = fold != f
                w = NT.sync(x[train], y[train], ids[train], loss, pen, reg, step, T=4)[0] if train.any() else np.zeros(x.shape[1])
                total += NT.loss_r(loss, x[~train] @ w, y[~train])[0].sum()
            losses[step, reg] = total / len(y)
            held = found[ds][step, reg][0]
            if np.isfinite(total) and losses[step, reg] <= zero * (1 + 1e-9):
                assert held == pytest.approx(losses[step, reg], rel=1e-7)
            else:
                assert held is None
        chosen = [point for point, (_, c) in found[ds].items() if c]
        assert chosen == [p for p in [validation_jobs.chosen_point({p: v for p, (v, _) in found[ds].items()})] if p]
        if chosen:
            w = NT.sync(x, y, ids, loss, pen, chosen[0][1], chosen[0][0], T=4)[0]
            np.testing.assert_allclose([models[ds][i] for i in range(len(w))], w, rtol=1e-8, atol=1e-10)


def test_equal_losses_are_decided_by_step_then_penalty():
    assert validation_jobs.chosen_point({(0.1, 0.0): 1.0, (0.01, 0.0): 1.0 + 1e-12, (0.01, 0.1): 1.0, (1.0, 0.1): None}) == (0.01, 0.1)
    assert validation_jobs.chosen_point({(0.1, 0.0): None}) is None


def test_runs_without_rows_keep_their_start(spark):
    rows = spark.createDataFrame([(1, 1, 1.0, [2.0], 0), (2, 1, 0.0, [1.0], 0)], "id long, dataset_id long, label double, features array<double>, part long")
    runs = [RunSpec(key=k, dataset_id=1, n_features=1, rounds=2, left_out_part=k) for k in (0, 1)]
    weights = Trainer(rows, runs, "sync", empty_runs=True).fit().weights
    assert weights[0] == [0.0] and weights[1] != [0.0]
    with pytest.raises(ValueError):
        Trainer(rows, runs, "sync").fit()


def test_weekly_backtest(spark, root, clean):
    found = {(r["dataset_id"], r["week"]): r for r in validation_jobs.weekly_retrain_backtest(spark, root, rounds=3).collect()}
    expected = set()
    for ds, (task, x, y, ids, _, times) in clean.items():
        if task != "binary":
            continue
        x, w = with_one(x), np.zeros(x.shape[1] + 1)
        week = np.array([t.date() - dt.timedelta(days=t.weekday()) for t in times])
        for monday in sorted(set(week)):
            own = week == monday
            r, m = found[ds, monday], x[own] @ w
            assert r["rows"] == own.sum()
            assert r["log_loss"] == pytest.approx(NT.loss_r("logistic", m, y[own])[0].mean(), rel=1e-8)
            assert r["accuracy"] == pytest.approx(((m > 0) == y[own]).mean())
            assert r["majority_rate"] == pytest.approx(max(y[own].mean(), 1 - y[own].mean()))
            w = NT.sync(x[own], y[own], ids[own], "logistic", T=3, w0=w)[0]
            expected.add((ds, monday))
    assert found.keys() == expected


def test_rounds_to_target(spark, root, clean):
    found = {(r["dataset_id"], r["trainer"]): r for r in validation_jobs.rounds_to_target(spark, root, rounds=6, share=0.5).collect()}
    for ds, (task, x, y, ids, *_) in clean.items():
        if task != "binary":
            continue
        x = with_one(x)
        objective = lambda w: NT.loss_r("logistic", x @ w, y)[0].mean() + NT.penalty("l2", w, 0.01)
        optimum = found[ds, "sync"]["optimum"]
        target = optimum + 0.5 * (np.log(2) - optimum)
        rounds = {"sync": (NT.sync, {}, 1), "local": (NT.local, dict(P=4, K=2), 2), "tiny_batch": (NT.tiny, dict(P=4, K=2, B=20), 1)}
        for trainer, (fit, settings, passes) in rounds.items():
            # the clocks of local and tiny-batch training depend on the number of rounds, so every prefix is replayed by hand
            after = [objective(w) for w in shared_models(fit, x, y, ids, settings)]
            needed = next((i for i, f in enumerate(after, 1) if f <= target), None)
            r = found[ds, trainer]
            assert (r["rounds_needed"], r["passes"]) == (needed, needed and needed * passes)
            assert r["final_objective"] == pytest.approx(after[-1], rel=1e-8)


def test_fits_share_packed_rows(spark, root, monkeypatch):
    """The rows are packed once for the optimum and all trainers, and once more as tiny batches."""
    packed = []
    keep = RowBlocks._keep
    monkeypatch.setattr(RowBlocks, "_keep", lambda self, rows, shapes, in_batches: (packed.append(in_batches), keep(self, rows, shapes, in_batches))[1])
    validation_jobs.rounds_to_target(spark, root, rounds=1)
    assert packed == [False, True]


def shared_models(fit, x, y, ids, settings, rounds=6):
    """The shared weights after each round."""
    models = []
    real = NT.penalty
    # the loops ask for the penalty at the shared weights first in every round
    def note(pen, w, lam):
        models.append(np.array(w))
        return real(pen, w, lam)

    NT.penalty = note
    try:
        last, _ = fit(x, y, ids, "logistic", "l2", 0.01, 1.0, T=rounds, **settings)
    finally:
        NT.penalty = real
    each = len(models) // rounds
    return [models[i * each] for i in range(1, rounds)] + [last]


def test_optimum_has_no_gradient(spark, root, clean):
    weights = defaultdict(dict)
    for r in fit_jobs.objective_optimum(spark, root).collect():
        weights[r["dataset_id"]][r["feature_idx"]] = r["weight"]
    for ds, of in weights.items():
        _, x, y, *_ = clean[ds]
        x, w = with_one(x), np.array([of[i] for i in range(len(of))])
        assert np.abs(x.T @ NT.loss_r("logistic", x @ w, y)[1] / len(y) + 0.01 * w).max() < 1e-10


def test_every_source_is_a_shard(spark, root, clean):
    weights = defaultdict(dict)
    for r in fit_jobs.train_local_by_source(spark, root, rounds=2, local_steps=2).collect():
        weights[r["dataset_id"]][r["feature_idx"]] = r["weight"]
    for ds, of in weights.items():
        _, x, y, _, sources, _ = clean[ds]
        shard = np.unique(sources, return_inverse=True)[1]
        w = NT.local(x, y, shard, "logistic", T=2, K=2, P=len(set(sources)))[0]
        np.testing.assert_allclose([of[i] for i in range(len(of))], w, rtol=1e-8, atol=1e-11)
