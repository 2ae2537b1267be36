"""Presets and callers' rules with their own settings against NumPy loops; ranking and scoring against plain counts."""

import datetime as dt
import os

import numpy as np
import pytest

from gradshard.operators.ranking import rank_models, rank_statistics
from gradshard.plans import fit_jobs
from gradshard.plans.common import job_store, load_clean
from tests import numpy_trainers as NT


@pytest.fixture(scope="module")
def data(spark, data_dir):
    loaded = load_clean(spark, os.path.join(data_dir, "sf0.001"))
    tables = {}
    for r in loaded.clean.orderBy("id").collect():
        tables.setdefault(r["dataset_id"], []).append(r)
    yield loaded, {ds: (np.array([r["features"] for r in of], float), np.array([r["label"] for r in of]), np.array([r["id"] for r in of])) for ds, of in tables.items()}
    loaded.release()


def weights_of(table):
    found = {}
    for r in table.collect():
        found.setdefault(r["dataset_id"], {})[r["feature_idx"]] = r["weight"]
    return {ds: np.array([w[i] for i in range(len(w))]) for ds, w in found.items()}


def test_callers_loss_and_rule(spark, data_dir, data):
    root, (_, tables) = os.path.join(data_dir, "sf0.001"), data
    for ds, found in weights_of(fit_jobs.custom_loss_fit(spark, root, rounds=3)).items():
        x, y, _ = tables[ds]
        w = np.zeros(x.shape[1])
        for i in range(1, 4):
            z = (2 * y - 1) * (x @ w)
            w = w - x.T @ (-(2 * y - 1) * np.clip(1 - z, 0, 1)) / len(y) / np.sqrt(i)
        np.testing.assert_allclose(found, w, rtol=1e-8, atol=1e-11)
    for ds, found in weights_of(fit_jobs.custom_updater_fit(spark, root, rounds=3)).items():
        x, y, _ = tables[ds]
        w = np.zeros(x.shape[1])
        for i in range(1, 4):
            eta = 1 / np.sqrt(i)
            v = w - eta * x.T @ (x @ w - y) / len(y)
            w = np.sign(v) * np.maximum(np.abs(v) - eta * 0.05, 0) / (1 + eta * 0.05)
        np.testing.assert_allclose(found, w, rtol=1e-8, atol=1e-11)


def test_sampled_rounds_are_close_to_full_ones(spark, data_dir, data):
    root, (_, tables) = os.path.join(data_dir, "sf0.001"), data
    rows = fit_jobs.sync_minibatch_fraction(spark, root, fraction=0.5, rounds=3).collect()
    bounds = job_store(spark, "sync_minibatch_fraction").read("bounds").collect()
    assert len(rows) == len(bounds) and all(b["size_ok"] and b["loss_ok"] for b in bounds)
    for r in rows:
        x, y, ids = tables[r["dataset_id"]]
        w = NT.sync(x, y, ids, "logistic", T=r["round"] - 1, f=0.5)[0]
        assert r["full_loss"] == pytest.approx(NT.loss_r("logistic", x @ w, y)[0].mean(), rel=1e-9)
        assert r["sampled_rows"] == NT.keep(f"42:{r['round']}", ids, 0.5).sum()


def test_quality_classifier_beats_the_majority(spark, data_dir):
    found = fit_jobs.document_quality_classifier(spark, os.path.join(data_dir, "sf0.01")).first()
    assert found["accuracy"] > 0.95 > found["majority_rate"]


def test_rank_statistics(spark):
    r = np.random.default_rng(1)
    models = {1: (r.normal(size=80).round(1), r.integers(0, 2, 80)), 2: (np.zeros(9), r.integers(0, 2, 9)), 3: (np.arange(4.0), np.ones(4, int)), 4: (np.arange(3.0), np.zeros(3, int))}
    rows = [(k, float(m), float(y)) for k, (scores, labels) in models.items() for m, y in zip(scores, labels)]
    found = {x["model"]: x for x in rank_statistics(spark.createDataFrame(rows, "model long, m double, label double"), "model").collect()}
    assert found.keys() == models.keys()
    for k, (m, y) in models.items():
        pairs = [(a > b) + (a == b) / 2 for a in m[y == 1] for b in m[y == 0]]
        right = {c: int(((m >= c) == y).sum()) for c in m}
        best = max(right, key=lambda c: (right[c], c))
        assert (found[k]["positives"], found[k]["negatives"], found[k]["best_cut"], found[k]["best_correct"]) == ((y == 1).sum(), (y == 0).sum(), best, right[best])
        assert found[k]["auc"] == (pytest.approx(np.mean(pairs)) if pairs else None)


def test_models_that_score_nothing(spark):
    clean = spark.createDataFrame([(1, 5, 1.0, [1.0]), (2, 5, 0.0, [0.0])], "id long, dataset_id long, label double, features array<double>")
    datasets = spark.createDataFrame([(5, " Binary "), (6, "regression")], "dataset_id long, task string")
    models = spark.createDataFrame(
        [(1, 5, " SVM", [1.0], 0.0), (2, 5, "svm", [None], 0.0), (3, 5, "logistic", [1.0], float("inf")), (4, 5, "logistic", [1.0, 2.0], 0.0), (5, 6, "logistic", [1.0], 0.0), (6, 5, "regression", [1.0], 0.0)],
        "model_id long, dataset_id long, kind string, weights array<double>, intercept double",
    )
    found = {r["model_id"]: tuple(r)[2:] for r in rank_models(clean, models, datasets).collect()}
    assert found == {1: (1, 1, 1.0, 1.0, 2), **{k: (0, 0, None, None, 0) for k in (2, 3, 4)}}


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Made-up tables of one dataset with five rows and one requested run."""
    root = str(tmp_path_factory.mktemp("small"))
    time = dt.datetime(2026, 1, 1)
    examples = [(i, 7, "feed", float(i % 2), [i / 4, 1.0], time, time) for i in range(1, 6)]
    tables = {
        "datasets": ([(7, "small", "binary", "01", 2, False)], "dataset_id long, name string, task string, label_coding string, n_features int, is_sparse boolean"),
        "examples": (examples, "example_id long, dataset_id long, source string, label double, features array<double>, event_time timestamp, ingested_at timestamp"),
        "models": ([], "model_id long, dataset_id long, weights array<double>, intercept double"),
        "fit_settings": (
            [(1, 7, "sync", "logistic", "l2", 1.0, 3, 1, 0.1, 1.0, 20, 2, "42", "reference", False, False, None)],
            "run_id long, dataset_id long, trainer string, loss string, penalty string, step_size double, rounds int, local_steps int, reg_param double, fraction double, "
            "batch_size int, num_shards int, sample_salt string, clock string, refresh_gradient boolean, fit_intercept boolean, start_model_id long",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    x, y = np.array([r[4] for r in examples]), np.array([r[3] for r in examples])
    return root, (x, y, np.arange(1, 6))
