"""The loss-decrease check on synthetic logistic data, and known figures of the generated rows."""

import numpy as np
import pytest

from gradshard.plans.trainer import RunSpec, Trainer
from gradshard.sources.synthetic import synthetic_logistic


@pytest.fixture(scope="module")
def rows(spark):
    return synthetic_logistic(spark, 10_000).cache()


def test_generator_figures(rows):
    assert rows.where("label = 1").count() == 8036
    first = [r["features"][1] for r in rows.orderBy("id").limit(3).collect()]
    np.testing.assert_allclose(first, [0.537676, 2.318289, -0.683275], atol=1e-6)


def _fit(rows, trainer):
    run = RunSpec(key=0, dataset_id=0, n_features=2, loss="logistic", penalty="none", step_size=1.0, rounds=50,
                  local_steps=2, batch_size=20, num_shards=2, initial=np.array([1.0, -1.0]))
    return Trainer(rows, [run], trainer).fit()


@pytest.mark.parametrize("trainer,weights,last", [
    ("sync", [1.624265, -1.190025], 0.382236),
    ("tiny_batch", [1.293306, -1.034761], 0.397691),
])
def test_loss_decreases_and_known_weights(rows, trainer, weights, last):
    res = _fit(rows, trainer)
    losses = [h[2] for h in res.history]
    assert abs(losses[0] - 0.422256) < 1e-6
    tail = losses[10:]
    assert tail[-1] < tail[0]
    steps = list(zip(tail, tail[1:]))
    assert sum(b < a for a, b in steps) / len(steps) > 0.8
    np.testing.assert_allclose(res.weights[0], weights, atol=1e-6)
    assert abs(losses[-1] - last) < 1e-6
