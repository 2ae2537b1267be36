"""Session-level locations: checkpoints and the folder that job outputs go to."""

from __future__ import annotations

from pyspark.sql import SparkSession

APP_FOLDER = "gradshard"


def warehouse_root(spark: SparkSession) -> str:
    """Root for tables written by jobs: ``<spark.sql.warehouse.dir>/gradshard``.

    On a cluster the warehouse folder is shared storage, so every executor and
    every later job sees the same files.
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/" + APP_FOLDER


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; only when nothing is set
    (a bare local session) is a folder under the warehouse used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or (warehouse_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
