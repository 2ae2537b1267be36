"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Callers select the columns they need, so the parquet scan reads only
    those (``ReadSchema``) and receives their filters (``PushedFilters``).
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
