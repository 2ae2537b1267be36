"""Exact minimisers of penalised logistic objectives, as a yardstick for the trainers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gradshard.plans.blocks import Block
from gradshard.plans.trainer import RunSpec, Trainer


def logistic_optimum(trainer: Trainer, most_steps: int = 50) -> tuple[dict[int, np.ndarray], dict[int, float]]:
    """Weights and objective (mean loss + reg_param·Σw²/2) of every run at its minimum, by Newton's method.

    A step is one pass over the rows: tasks add up the gradient and the d×d matrix
    ``Σ p(1-p)·x·xᵀ`` of whole blocks, and the driver solves one small system per run.
    """
    blocks = trainer.blocks()
    w = {k: np.zeros(s.d) for k, s in trainer.runs.items()}
    active = set(w)

    def curvature(spec: RunSpec, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        x = np.c_[np.ones(len(block.x)), block.x] if spec.fit_intercept else block.x
        with np.errstate(over="ignore"):
            p = 1 / (1 + np.exp(-(x @ w[spec.key])))
        yield 0, np.r_[(p - block.labels) @ x, ((x.T * (p * (1 - p))) @ x).ravel()]

    for _ in range(most_steps):
        if not active:
            break
        sums = blocks.sums(trainer.work(curvature, active), sum(len(w[k]) * (len(w[k]) + 1) for k in active))
        for (k, _), total in sums.items():
            d, lam = len(w[k]), trainer.runs[k].reg_param
            step = np.linalg.solve(total[d:].reshape(d, d) / trainer.n[k] + lam * np.eye(d), total[:d] / trainer.n[k] + lam * w[k])
            w[k] = w[k] - step
            if np.abs(step).max() < 1e-12 * (1 + np.abs(w[k]).max()):
                active.discard(k)
    losses = trainer.mean_loss(w)
    return w, {k: losses[k] + trainer.runs[k].reg_param * float(v @ v) / 2 for k, v in w.items()}
