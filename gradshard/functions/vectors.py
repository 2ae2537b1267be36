"""Vector arithmetic on ``array<double>`` columns that stays inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(w: Column, x: Column) -> Column:
    """``Σ_k w[k]·x[k]`` for arrays of the same length: two expressions whatever the width."""
    return F.aggregate(F.zip_with(w, x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
