"""Training jobs on sparse examples that need penalties, warm starts or tiny batches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gradshard.operators.sparse import valid_sparse_rows
from gradshard.plans.common import job_store
from gradshard.plans.sparse_fits import MOST_INDICES, named_weights, occurring_indices, sparse_run, tasks_of
from gradshard.plans.trainer import FitResult, Trainer
from gradshard.sources.tables import read_table

PENALTIES = ("none", "l2", "l1")


def _valid_rows(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The cached well-formed rows; the others are written as `rejected`."""
    valid, rejected = valid_sparse_rows(read_table(spark, root, "sparse_examples"), read_table(spark, root, "datasets"))
    job_store(spark, job).write("rejected", rejected)
    return valid.persist()


def sparse_train_tiny_batch(spark: SparkSession, root: str, rounds: int = 10, local_steps: int = 2, num_shards: int = 4, reg_param: float = 0.01) -> DataFrame:
    """Tiny-batch training of every sparse dataset without a penalty, with L2 and with L1.

    Returns a weight, possibly 0, for every index that occurs in the dataset.  The
    three fits of a dataset share its batches and every round's job.
    """
    rows = _valid_rows(spark, root, "sparse_train_tiny_batch")
    indices = occurring_indices(rows, most=MOST_INDICES)
    runs, names = [], {}
    for ds, task in tasks_of(rows).items():
        for penalty in PENALTIES:
            settings = dict(penalty=penalty, reg_param=reg_param, rounds=rounds, local_steps=local_steps, num_shards=num_shards, batch_size=20)
            runs.append(sparse_run(ds, task, indices, key=len(runs), **settings))
            names[runs[-1].key] = ds, penalty
    result = Trainer(rows, runs, "tiny_batch", indices=indices).fit() if runs else FitResult("tiny_batch")
    history = [(*names[k], i, loss and float(loss)) for k, i, _, _, loss in result.history]
    job_store(spark, "sparse_train_tiny_batch").write("loss_history", spark.createDataFrame(history, "dataset_id bigint, penalty string, round int, loss double"))
    penalties = spark.createDataFrame([(k, penalty) for k, (_, penalty) in names.items()], "run bigint, penalty string")
    rows.unpersist()
    return named_weights(spark, result, indices).join(penalties, "run").select("dataset_id", "penalty", "feature_idx", "weight")


def sparse_lasso_path(spark: SparkSession, root: str, steps: int = 5, rounds: int = 10) -> DataFrame:
    """L1 fits of every sparse dataset over halving penalties, each from the last one's weights.

    The path starts below the least penalty that keeps all weights at 0, which is
    the largest mean gradient entry at zero weights.
    """
    rows = _valid_rows(spark, root, "sparse_lasso_path")
    indices = occurring_indices(rows, most=MOST_INDICES)
    datasets = tasks_of(rows)
    runs = [sparse_run(ds, task, indices, key=i * steps + s, penalty="l1", rounds=rounds) for i, (ds, task) in enumerate(datasets.items()) for s in range(steps)]
    out, kept = [], FitResult("sync")
    if runs:
        trainer = Trainer(rows, runs, "sync", indices=indices)
        current = trainer.start()
        most = trainer.largest_gradient({r.key: current[r.key] for r in runs if r.key % steps == 0})
        for r in runs:
            r.reg_param = most[r.key - r.key % steps] / 2 ** (r.key % steps + 1)
        for s in range(steps):
            now = {r.key: kept.weights.get(r.key - 1, current[r.key]) if s else current[r.key] for r in runs if r.key % steps == s}
            kept.weights |= trainer.descend(now, rounds).weights
            for k, loss in trainer.mean_loss({k: kept.weights[k] for k in now}).items():
                w, r = kept.weights[k], trainer.runs[k]
                out.append((r.dataset_id, s + 1, r.reg_param, int((np.abs(w) > 1e-9).sum()), loss, loss + r.reg_param * float(np.abs(w).sum())))
        kept.runs = trainer.runs
        trainer.close()
    steps_of = spark.createDataFrame([(r.key, r.key % steps + 1) for r in runs], "run bigint, path_step int")
    weights = named_weights(spark, kept, indices).join(steps_of, "run").select("dataset_id", "path_step", "feature_idx", "weight")
    job_store(spark, "sparse_lasso_path").write("weights", weights)
    rows.unpersist()
    return spark.createDataFrame(out, "dataset_id bigint, path_step int, reg_param double, nonzero bigint, mean_loss double, objective double")
