"""Losses of a linear model, as functions of the margin ``m = w·x`` and label ``y``.

Each loss gives the row loss and the residual ``r``; the row gradient is
``r·x``.  Every loss exists as a Column expression (used in Spark jobs) and
as a NumPy function (used by the trainers).

* logistic: ``loss = log(1 + e^m) - y·m``, ``r = sigmoid(m) - y``; written as
  ``max(m, 0) + log1p(e^-|m|) - y·m`` so that margins of ±1000 stay finite.
* hinge: with ``s = 2y - 1``, ``loss = max(0, 1 - s·m)``, ``r = -s`` when
  ``s·m < 1`` else 0 (so ``s·m = 1`` exactly gives zero loss and residual).
* squared: ``loss = (m - y)^2 / 2``, ``r = m - y``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLoss = Callable[[Column, Column], tuple[Column, Column]]
NumpyLoss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _logistic_col(m: Column, y: Column) -> tuple[Column, Column]:
    loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - y * m
    r = F.lit(1.0) / (F.lit(1.0) + F.exp(-m)) - y
    return loss, r


def _hinge_col(m: Column, y: Column) -> tuple[Column, Column]:
    s = F.lit(2.0) * y - F.lit(1.0)
    z = s * m
    loss = F.greatest(F.lit(1.0) - z, F.lit(0.0))
    r = F.when(z < F.lit(1.0), -s).otherwise(F.lit(0.0))
    return loss, r


def _squared_col(m: Column, y: Column) -> tuple[Column, Column]:
    diff = m - y
    return diff * diff / F.lit(2.0), diff


def _logistic_np(m: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    loss = np.maximum(m, 0.0) + np.log1p(np.exp(-np.abs(m))) - y * m
    with np.errstate(over="ignore"):
        r = 1.0 / (1.0 + np.exp(-m)) - y
    return loss, r


def _hinge_np(m: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    s = 2.0 * y - 1.0
    z = s * m
    return np.maximum(1.0 - z, 0.0), np.where(z < 1.0, -s, 0.0)


def _squared_np(m: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    diff = m - y
    return diff * diff / 2.0, diff


@dataclass(frozen=True)
class Loss:
    """A loss with its Column form and, optionally, its NumPy form."""

    name: str
    column: ColumnLoss
    numpy: NumpyLoss | None = None
    binary: bool | None = None  # True: needs 0/1 labels; False: regression; None: any

    def columns(self, m: Column, y: Column) -> tuple[Column, Column]:
        return self.column(m, y)


LOGISTIC = Loss("logistic", _logistic_col, _logistic_np, binary=True)
HINGE = Loss("hinge", _hinge_col, _hinge_np, binary=True)
SQUARED = Loss("squared", _squared_col, _squared_np, binary=False)

BUILTIN_LOSSES: dict[str, Loss] = {x.name: x for x in (LOGISTIC, HINGE, SQUARED)}


def get_loss(loss: str | Loss) -> Loss:
    """Resolve a loss by name (trimmed, case ignored) or pass a Loss through."""
    if isinstance(loss, Loss):
        return loss
    key = str(loss).strip().lower()
    if key not in BUILTIN_LOSSES:
        raise ValueError(f"unknown loss {loss!r}; expected one of {sorted(BUILTIN_LOSSES)}")
    return BUILTIN_LOSSES[key]


def custom_loss(name: str, column: ColumnLoss | None, numpy: NumpyLoss | None = None) -> Loss:
    """Wrap a caller's loss ``(m, y) -> (loss, r)``; trainers use the NumPy form, row-wise jobs the Column form."""
    return Loss(name, column, numpy, binary=None)
