"""The Spark trainers against brute-force NumPy loops on small inline tables."""

import numpy as np
import pyarrow as pa
import pytest

from gradshard.plans.blocks import PACK_BYTES, _gathered
from gradshard.plans.trainer import RunSpec, Trainer
from tests import numpy_trainers as NT


def _tables(spark):
    rng = np.random.default_rng(7)
    rows = []
    data = {}
    # Dataset 1: 57 binary rows (odd count: short last batches, unequal shards); ids with gaps.
    ids1 = np.array(sorted(rng.choice(np.arange(1000, 1400), 57, replace=False)))
    X1 = rng.normal(size=(57, 3))
    y1 = (X1 @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=57) > 0).astype(float)
    # Dataset 2: 41 regression rows.
    ids2 = np.array(sorted(rng.choice(np.arange(5000, 5300), 41, replace=False)))
    X2 = rng.normal(size=(41, 2))
    y2 = X2 @ np.array([0.7, -0.3]) + 0.1 * rng.normal(size=41)
    for ds, ids, X, y in ((1, ids1, X1, y1), (2, ids2, X2, y2)):
        data[ds] = (X, y, ids)
        rows += [(int(i), ds, float(t), [float(v) for v in x]) for i, x, t in zip(ids, X, y)]
    df = spark.createDataFrame(rows, "id bigint, dataset_id bigint, label double, features array<double>")
    return df, data


CASES = [
    ("sync", dict()),
    ("sync", dict(pen="l2", lam=0.1, f=0.6)),
    ("sync", dict(pen="l1", lam=0.05, alpha=0.5)),
    ("local", dict(P=3, K=2)),
    ("local", dict(P=2, K=3, pen="l1", lam=0.02, f=0.7)),
    ("local", dict(P=4, K=2, clock="steps", pen="l2", lam=0.1)),
    ("tiny_batch", dict(P=2, K=2, B=7)),
    ("tiny_batch", dict(P=3, K=1, B=5, pen="l1", lam=0.01, f=0.5)),
    ("tiny_batch", dict(P=2, K=3, B=6, refresh=True, pen="l2", lam=0.1)),
    ("tiny_batch", dict(P=2, K=2, B=9, clock="steps")),
]


@pytest.mark.parametrize("trainer,opts", CASES)
def test_trainer_matches_numpy(spark, trainer, opts):
    df, data = _tables(spark)
    T = 4
    losses = {1: "logistic" if trainer != "local" else "hinge", 2: "squared"}
    runs = [
        RunSpec(key=ds, dataset_id=ds, n_features=data[ds][0].shape[1], loss=losses[ds], penalty=opts.get("pen", "none"),
                reg_param=opts.get("lam", 0.0), step_size=opts.get("alpha", 1.0), rounds=T, fraction=opts.get("f", 1.0),
                local_steps=opts.get("K", 1), batch_size=opts.get("B", 20), num_shards=opts.get("P", 2),
                clock=opts.get("clock", "reference"), refresh_gradient=opts.get("refresh", False))
        for ds in (1, 2)
    ]
    res = Trainer(df, runs, trainer).fit()
    for ds in (1, 2):
        X, y, ids = data[ds]
        common = dict(pen=opts.get("pen", "none"), lam=opts.get("lam", 0.0), alpha=opts.get("alpha", 1.0), T=T,
                      f=opts.get("f", 1.0))
        if trainer == "sync":
            w, hist = NT.sync(X, y, ids, losses[ds], **common)
        elif trainer == "local":
            w, hist = NT.local(X, y, ids, losses[ds], P=opts["P"], K=opts["K"], clock=opts.get("clock", "reference"), **common)
        else:
            w, hist = NT.tiny(X, y, ids, losses[ds], P=opts["P"], K=opts["K"], B=opts["B"],
                              clock=opts.get("clock", "reference"), refresh=opts.get("refresh", False), **common)
        np.testing.assert_allclose(res.weights[ds], w, rtol=1e-9, atol=1e-12)
        got = [h[4] for h in res.history if h[0] == ds]
        assert len(got) == T
        for a, b in zip(got, hist):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_local_one_step_equals_sync_on_shifted_clock(spark):
    """With K = 1, f = 1 and no penalty, local training is sync training with clock i + T."""
    df, data = _tables(spark)
    T = 5
    runs = [RunSpec(key=1, dataset_id=1, n_features=3, loss="logistic", rounds=T, num_shards=3, local_steps=1)]
    res = Trainer(df, runs, "local").fit()
    X, y, ids = data[1]
    w = np.zeros(3)
    for i in range(1, T + 1):
        _, r = NT.loss_r("logistic", X @ w, y)
        w = w - 1.0 / np.sqrt(i + T) * X.T @ r / len(y)
    np.testing.assert_allclose(res.weights[1], w, rtol=1e-9)


def test_tiny_batch_with_empty_sample_keeps_weights(spark):
    df, _ = _tables(spark)
    run = RunSpec(key=2, dataset_id=2, n_features=2, loss="squared", rounds=2, fraction=1e-9, num_shards=2,
                  initial=np.array([0.3, -0.2]))
    res = Trainer(df, [run], "tiny_batch").fit()
    np.testing.assert_allclose(res.weights[2], [0.3, -0.2])
    assert all(h[2] is None for h in res.history)


def test_warm_start_with_zero_rounds_returns_start(spark):
    df, _ = _tables(spark)
    run = RunSpec(key=1, dataset_id=1, n_features=3, loss="logistic", rounds=0, fit_intercept=True,
                  initial=np.array([0.1, 0.2, 0.3, 0.4]))
    res = Trainer(df, [run], "sync").fit()
    np.testing.assert_allclose(res.weights[1], [0.1, 0.2, 0.3, 0.4])


def test_intercept_is_a_penalised_leading_feature(spark):
    df, data = _tables(spark)
    run = RunSpec(key=2, dataset_id=2, n_features=2, loss="squared", penalty="l2", reg_param=0.1, rounds=3,
                  fit_intercept=True)
    res = Trainer(df, [run], "sync").fit()
    X, y, ids = data[2]
    w, _ = NT.sync(np.c_[np.ones(len(y)), X], y, ids, "squared", pen="l2", lam=0.1, T=3)
    np.testing.assert_allclose(res.weights[2], w, rtol=1e-9)


@pytest.mark.parametrize(
    "bad",
    [
        dict(fraction=0.0), dict(local_steps=0), dict(step_size=-1.0), dict(num_shards=0), dict(batch_size=0),
        dict(loss="cubic"), dict(penalty="l3"), dict(clock="wall"),
    ],
)
def test_bad_settings_raise(spark, bad):
    df, _ = _tables(spark)
    spec = dict(key=1, dataset_id=1, n_features=3, loss="logistic")
    spec.update(bad)
    with pytest.raises(ValueError):
        Trainer(df, [RunSpec(**spec)], "tiny_batch")


@pytest.mark.parametrize(
    "row",
    [
        (1, 1, None, [0.1, 0.2, 0.3]),
        (2, 1, float("nan"), [0.1, 0.2, 0.3]),
        (3, 1, 1.0, [0.1, 0.2]),
        (4, 1, 1.0, [0.1, float("nan"), 0.3]),
        (5, 1, 2.0, [0.1, 0.2, 0.3]),
    ],
)
def test_bad_rows_raise(spark, row):
    df = spark.createDataFrame([row, (9, 1, 0.0, [1.0, 1.0, 1.0])], "id bigint, dataset_id bigint, label double, features array<double>")
    tr = Trainer(df, [RunSpec(key=1, dataset_id=1, n_features=3, loss="logistic", rounds=1)], "sync")
    with pytest.raises(ValueError):
        tr.fit()


def test_margins_of_a_thousand_stay_finite(spark):
    df = spark.createDataFrame([(1, 1, 1.0, [1000.0]), (2, 1, 0.0, [-1000.0]), (3, 1, 0.0, [1000.0])],
                               "id bigint, dataset_id bigint, label double, features array<double>")
    tr = Trainer(df, [RunSpec(key=1, dataset_id=1, n_features=1, loss="logistic", rounds=1, initial=np.array([1.0]))], "sync")
    res = tr.fit(score_final=False)
    assert np.isfinite(res.history[0][2])
    assert abs(res.history[0][2] - 1000.0 / 3) < 1e-9


def test_custom_losses_and_rules_of_one_name_stay_apart(spark):
    """Runs with different rules or losses that share a name get the weights they get alone."""
    from dataclasses import replace as changed

    from gradshard.functions.losses import BUILTIN_LOSSES
    from gradshard.functions.updaters import BUILTIN_UPDATERS
    from gradshard.plans.trainer import RunSpec, Trainer

    rows = spark.createDataFrame(
        [(i, 1, float(i % 3 == 0), [1.0, i / 40 - 0.5]) for i in range(40)], "id long, dataset_id long, label double, features array<double>"
    )
    base = dict(dataset_id=1, n_features=2, rounds=2, num_shards=2, local_steps=1, batch_size=5, reg_param=0.5)
    rules = [changed(BUILTIN_UPDATERS[k], name="mine") for k in ("none", "l2")]
    losses = [changed(BUILTIN_LOSSES[k], name="mine") for k in ("logistic", "squared")]
    for runs in (
        [RunSpec(key=i, loss="logistic", penalty=r, **base) for i, r in enumerate(rules)],
        [RunSpec(key=i, loss=x, penalty="none", **base) for i, x in enumerate(losses)],
    ):
        together = Trainer(rows, runs, "tiny_batch").fit().weights
        assert abs(together[0] - together[1]).max() > 1e-6
        for run in runs:
            assert abs(Trainer(rows, [run], "tiny_batch").fit().weights[run.key] - together[run.key]).max() < 1e-12


def test_rows_are_packed_in_pieces_of_bounded_size():
    """Neither one large batch nor many small ones take more memory at a time than a piece may."""
    numbers = pa.RecordBatch.from_arrays([pa.array(np.arange(PACK_BYTES // 8 * 5 // 2))], names=["x"])
    for batches in ([numbers], [numbers.slice(i, 100_000) for i in range(0, len(numbers), 100_000)]):
        pieces = list(_gathered(iter(batches)))
        assert max(p.nbytes for p in pieces) <= PACK_BYTES and len(pieces) <= 4
        assert pa.Table.from_batches(pieces) == pa.Table.from_batches([numbers])
