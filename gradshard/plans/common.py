"""Shared steps of the training jobs: inputs, clean rows, run lists and outputs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradshard.operators.prepare import check_catalog_size, classify_examples
from gradshard.plans.trainer import FitResult, RunSpec
from gradshard.session import warehouse_root
from gradshard.sources.store import TableStore
from gradshard.sources.tables import read_table


@dataclass
class CleanData:
    """The clean training rows (cached), their quarantine and the dataset catalog."""

    clean: DataFrame
    quarantine: DataFrame
    catalog: dict[int, Row]
    rows: dict[int, int]
    cached: DataFrame | None = None

    def datasets(self, task: str | None = None) -> list[Row]:
        """Dense datasets of a task (all when ``task`` is None) that have clean rows."""
        out = []
        for ds_id in sorted(self.rows):
            row = self.catalog.get(ds_id)
            if row is None or row["is_sparse"]:
                continue
            if task is None or row["task"].strip().lower() == task:
                out.append(row)
        return out

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def read_catalog(datasets: DataFrame) -> dict[int, Row]:
    """The dataset catalog on the driver (a small, fixed table; its size is checked)."""
    check_catalog_size(datasets)
    return {r["dataset_id"]: r for r in datasets.collect()}


def load_clean(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> CleanData:
    """Prepare the clean training rows of ``root`` and cache them for the fits.

    keep: further columns of the clean rows, `source` or `event_time`.

    The classified examples are cached once, so the clean rows, the
    quarantine and their writes all reuse one de-duplication pass.
    """
    examples = read_table(spark, root, "examples")
    datasets = read_table(spark, root, "datasets")
    needed = ("example_id", "dataset_id", "reason", "label", "features", *keep)
    classified = classify_examples(examples, datasets).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    clean = classified.where(F.col("reason") == "ok").select(
        F.col("example_id").alias("id"), "dataset_id", "label", "features", *keep
    )
    quarantine = classified.where(F.col("reason") != "ok").select("example_id", "reason")
    counts = {r["dataset_id"]: r["n"] for r in clean.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    return CleanData(clean, quarantine, read_catalog(datasets), counts, classified)


def preset_runs(data: CleanData, task: str, **settings) -> list[RunSpec]:
    """One run per dense dataset of ``task``, keyed by its dataset id."""
    return [
        RunSpec(key=int(r["dataset_id"]), dataset_id=int(r["dataset_id"]), n_features=int(r["n_features"]), **settings)
        for r in data.datasets(task)
    ]


def task_loss_name(task: str) -> str:
    return "logistic" if task.strip().lower() == "binary" else "squared"


def runs_by_task(data: CleanData, **settings) -> list[RunSpec]:
    """One run per dense dataset with the task's default loss (logistic or squared)."""
    runs = []
    for r in data.datasets():
        runs.append(
            RunSpec(
                key=int(r["dataset_id"]),
                dataset_id=int(r["dataset_id"]),
                n_features=int(r["n_features"]),
                loss=task_loss_name(r["task"]),
                **settings,
            )
        )
    return runs


def task_run(row: Row, **settings) -> RunSpec:
    """A run of a catalog row's dataset, keyed by its id, with the task's default loss unless settings name another."""
    named = {"key": int(row["dataset_id"]), "loss": task_loss_name(row["task"])} | settings
    return RunSpec(dataset_id=int(row["dataset_id"]), n_features=int(row["n_features"]), **named)


def weights_frame(spark: SparkSession, weights: dict[int, np.ndarray], key: str = "dataset_id") -> DataFrame:
    rows = [(int(k), int(i), float(v) + 0.0) for k, w in sorted(weights.items()) for i, v in enumerate(w)]
    return spark.createDataFrame(rows, f"{key} bigint, feature_idx int, weight double")


def job_store(spark: SparkSession, job: str) -> TableStore:
    """Versioned output tables of one job under the session's warehouse."""
    return TableStore(spark, f"{warehouse_root(spark)}/{job}")


def write_fit_outputs(spark: SparkSession, job: str, data: CleanData, result: FitResult, key: str = "dataset_id") -> DataFrame:
    """Write quarantine, model and loss history tables of a fit; return the model table."""
    store = job_store(spark, job)
    store.write("quarantine", data.quarantine)
    model = weights_frame(spark, result.weights, key)
    store.write("model", model)
    store.write("loss_history", result.history_frame(spark, key))
    return model
