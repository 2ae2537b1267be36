"""Update rules: one gradient step and the penalty at the new weights.

With step size ``eta`` and regularisation ``lam``:

* none: ``w' = w - eta·g``; ``R = 0``.
* l2:   ``w' = (1 - eta·lam)·w - eta·g``; ``R = lam·Σw'^2/2``.
* l1:   ``v = w - eta·g``; ``w' = sign(v)·max(0, |v| - eta·lam)``; ``R = lam·Σ|w'|``.

Trainers use the NumPy form.  The built-in rules also have a Column form over
``array<double>``, for single steps of many stored models.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NumpyStep = Callable[[np.ndarray, np.ndarray, float, float], tuple[np.ndarray, float]]
ColumnStep = Callable[[Column, Column, Column, Column], Column]
ColumnPenalty = Callable[[Column, Column], Column]


def _none_np(w, g, eta, lam):
    return w - eta * g, 0.0


def _l2_np(w, g, eta, lam):
    new = (1.0 - eta * lam) * w - eta * g
    return new, float(lam * np.dot(new, new) / 2.0)


def _l1_np(w, g, eta, lam):
    v = w - eta * g
    new = np.sign(v) * np.maximum(0.0, np.abs(v) - eta * lam)
    return new, float(lam * np.sum(np.abs(new)))


def _none_col(v, g, eta, lam):
    return F.zip_with(v, g, lambda a, b: a - eta * b)


def _l2_col(v, g, eta, lam):
    return F.zip_with(v, g, lambda a, b: (F.lit(1.0) - eta * lam) * a - eta * b)


def _l1_col(v, g, eta, lam):
    def soft(a, b):
        t = a - eta * b
        return F.signum(t) * F.greatest(F.abs(t) - eta * lam, F.lit(0.0))

    return F.zip_with(v, g, soft)


def _none_pen_col(w, lam):
    return F.lit(0.0)


def _l2_pen_col(w, lam):
    return lam * F.aggregate(w, F.lit(0.0), lambda acc, x: acc + x * x) / F.lit(2.0)


def _l1_pen_col(w, lam):
    return lam * F.aggregate(w, F.lit(0.0), lambda acc, x: acc + F.abs(x))


@dataclass(frozen=True)
class Updater:
    """An update rule ``(w, g, eta, lam) -> (w', R(w'))``."""

    name: str
    numpy: NumpyStep
    column: ColumnStep | None = None
    column_penalty: ColumnPenalty | None = None
    #: Whether every weight's step depends on its own entries alone.
    by_entry: bool = False
    #: Whether a step of sums of weights and gradients gives the sum of the steps.
    linear: bool = False

    def step(self, w: np.ndarray, g: np.ndarray, eta: float, lam: float) -> tuple[np.ndarray, float]:
        new, pen = self.numpy(np.asarray(w, dtype=float), np.asarray(g, dtype=float), float(eta), float(lam))
        return np.asarray(new, dtype=float), float(pen)

    def step_each(self, w: np.ndarray, g: np.ndarray, eta: float, lam: float) -> np.ndarray:
        """One step of every row of ``w`` with the same row of ``g``."""
        if self.by_entry:
            return self.step(w.ravel(), g.ravel(), eta, lam)[0].reshape(w.shape)
        return np.array([self.step(a, b, eta, lam)[0] for a, b in zip(w, g)])

    def penalty(self, w: np.ndarray, lam: float) -> float:
        """Penalty at ``w``: the rule applied with a zero gradient and zero step."""
        w = np.asarray(w, dtype=float)
        return self.step(w, np.zeros_like(w), 0.0, lam)[1]


NONE = Updater("none", _none_np, _none_col, _none_pen_col, by_entry=True, linear=True)
L2 = Updater("l2", _l2_np, _l2_col, _l2_pen_col, by_entry=True, linear=True)
L1 = Updater("l1", _l1_np, _l1_col, _l1_pen_col, by_entry=True)

BUILTIN_UPDATERS: dict[str, Updater] = {x.name: x for x in (NONE, L2, L1)}


def get_updater(penalty: str | Updater) -> Updater:
    """Resolve an update rule by name (trimmed, case ignored) or pass one through."""
    if isinstance(penalty, Updater):
        return penalty
    key = str(penalty).strip().lower()
    if key not in BUILTIN_UPDATERS:
        raise ValueError(f"unknown penalty {penalty!r}; expected one of {sorted(BUILTIN_UPDATERS)}")
    return BUILTIN_UPDATERS[key]


def custom_updater(name: str, numpy: NumpyStep, column: ColumnStep | None = None) -> Updater:
    """Wrap a caller's rule ``(w, g, eta, lam) -> (w', R)``.

    The trainers need the NumPy form only; the Column form is
    ``(v, g, eta, lam) -> v'`` over arrays.
    """
    return Updater(name, numpy, column, None)
