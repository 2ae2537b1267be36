"""Fits on sparse rows with every setting of the trainers.

While a dataset's occurring indices are few enough to hold their weights on the
driver, sparse rows train like dense ones.  Beyond that, sync and local fits keep
the model as a distributed table (`gradshard.operators.sparse`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.operators.sparse import BROADCAST_WEIGHT_ROWS, SparseFit, train_sparse
from gradshard.plans.common import task_loss_name
from gradshard.plans.trainer import FitResult, RunSpec, Trainer


#: Indices whose weights fit on the driver, for fits that have no distributed form.
MOST_INDICES = 50_000_000
#: Weights that a task names at a time.
NAMED_WEIGHTS = 100_000


def occurring_indices(rows: DataFrame, most: int | None = None) -> dict[int, np.ndarray] | None:
    """The indices that occur in each dataset's rows, ascending.

    Beyond `most` indices an error is raised; without it, None stands for more
    than the distributed trainer is meant to take over from.
    """
    strict, most = most is not None, most or BROADCAST_WEIGHT_ROWS
    found = rows.select("dataset_id", F.explode("indices").alias("i")).distinct()
    columns = found.limit(most + 1).toArrow()
    if len(columns) > most:
        if strict:
            raise ValueError(f"more than {most} indices occur; their weights do not fit on the driver")
        return None
    datasets, places = (columns[c].to_numpy() for c in ("dataset_id", "i"))
    indices = {ds: np.sort(places[datasets == ds].astype(np.int64)) for ds in np.unique(datasets).tolist()}
    # rows without any entry get a column that no row uses
    return {r["dataset_id"]: indices.get(r["dataset_id"], np.array([-1])) for r in rows.select("dataset_id").distinct().collect()}


def sparse_run(dataset_id: int, task: str, indices: dict[int, np.ndarray], **settings) -> RunSpec:
    """A run over the occurring indices of a dataset, with its task's default loss unless settings name another."""
    named = {"key": dataset_id, "loss": task_loss_name(task)} | settings
    return RunSpec(dataset_id=dataset_id, n_features=len(indices[dataset_id]), **named)


def tasks_of(rows: DataFrame) -> dict[int, str]:
    """Task per dataset that has rows."""
    return {r["dataset_id"]: r["_task"] for r in rows.select("dataset_id", "_task").distinct().collect()}


def named_weights(spark: SparkSession, result: FitResult, indices: dict[int, np.ndarray]) -> DataFrame:
    """(run, dataset_id, feature_idx, weight) for every occurring index of every run."""
    weights = {k: (s.dataset_id, indices[s.dataset_id], result.weights[k] + 0.0) for k, s in result.runs.items()}
    sent = spark.sparkContext.broadcast(weights)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, start in zip(batch["run"].to_pylist(), batch["start"].to_pylist()):
                ds, places, values = sent.value[run]
                places, values = places[start : start + NAMED_WEIGHTS], values[start : start + NAMED_WEIGHTS]
                real = places >= 0
                columns = [np.full(real.sum(), run), np.full(real.sum(), ds), places[real].astype(np.int32), values[real]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", "dataset_id", "feature_idx", "weight"])

    pieces = [(k, start) for k, (_, places, _) in weights.items() for start in range(0, len(places), NAMED_WEIGHTS)]
    return spark.createDataFrame(pieces, "run bigint, start bigint").mapInArrow(name, "run bigint, dataset_id bigint, feature_idx int, weight double")


def fit_by_task(rows: DataFrame, trainer: str, rounds: int, num_shards: int = 1, local_steps: int = 1) -> tuple[DataFrame, DataFrame]:
    """One unpenalised fit per dataset of any size: its non-zero weights (dataset_id, feature_idx, weight) and its loss history.

    rows: id, dataset_id, _task, label, indices, values, as `valid_sparse_rows` returns them.
    """
    spark, indices = rows.sparkSession, occurring_indices(rows)
    if indices is None:
        fit: SparseFit = train_sparse(rows, rounds, 1.0, trainer, num_shards, local_steps)
        weights = fit.weights.select("dataset_id", F.col("idx").cast("int").alias("feature_idx"), F.col("w").alias("weight"))
        return weights, spark.createDataFrame(fit.history, "dataset_id bigint, round int, loss double")
    runs = [sparse_run(ds, task, indices, rounds=rounds, num_shards=num_shards, local_steps=local_steps) for ds, task in tasks_of(rows).items()]
    result = Trainer(rows, runs, trainer, indices=indices).fit() if runs else FitResult(trainer)
    history = result.history_frame(spark, "dataset_id").select("dataset_id", "round", F.col("objective").alias("loss"))
    return named_weights(spark, result, indices).drop("run").where("weight <> 0"), history
