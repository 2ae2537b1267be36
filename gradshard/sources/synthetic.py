"""Synthetic logistic data: ``x ~ N(0, 1)`` and ``y = 1[offset + scale·x + logistic noise > 0]``.

Rows are generated by Spark from ``range(n)``, with every draw a hash of the
row id (see :mod:`gradshard.functions.hashing`): ``x`` by the Box-Muller
transform of ``u(seed + "a", id)`` and ``u(seed + "b", id)``, the noise as
``ln(u) - ln(1 - u)`` with ``u = u(noise_seed, id)``.  The same ids give the
same rows on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.functions.hashing import uniform


def synthetic_logistic(
    spark: SparkSession, n: int, offset: float = 2.0, scale: float = -1.5, seed: str = "42", noise_seed: str = "45",
    intercept: bool = True, dataset_id: int = 0,
) -> DataFrame:
    """(id, dataset_id, label, features) with features ``[1.0, x]`` (or ``[x]``)."""
    ids = spark.range(n)
    x = F.sqrt(F.lit(-2.0) * F.log(uniform(F.lit(seed + "a"), F.col("id")))) * F.cos(
        F.lit(2 * math.pi) * uniform(F.lit(seed + "b"), F.col("id"))
    )
    u = uniform(F.lit(noise_seed), F.col("id"))
    noise = F.log(u) - F.log(F.lit(1.0) - u)
    staged = ids.select("id", x.alias("x"), noise.alias("noise"))
    label = (F.lit(offset) + F.lit(scale) * F.col("x") + F.col("noise") > 0).cast("double")
    feats = F.array(F.lit(1.0), F.col("x")) if intercept else F.array(F.col("x"))
    return staged.select("id", F.lit(dataset_id).cast("bigint").alias("dataset_id"), label.alias("label"), feats.alias("features"))
