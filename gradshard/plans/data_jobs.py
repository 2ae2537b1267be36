"""Jobs that prepare, shard, sample and score training rows (no training loop).

Every job reads the tables of a data folder ``root`` and returns a
DataFrame; jobs with side tables write them to the session's warehouse.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.operators import gradients as G
from gradshard.operators import prepare as P
from gradshard.operators import sharding as S
from gradshard.plans.common import job_store
from gradshard.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "examples"), read_table(spark, root, "datasets")


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    examples, datasets = _inputs(spark, root)
    return P.prepare_training_set(examples, datasets)[0]


def prepare_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Clean training table (id, dataset_id, label, features); writes it and the quarantine."""
    from gradshard.plans.common import load_clean

    data = load_clean(spark, root)
    try:
        store = job_store(spark, "prepare_training_set")
        path = store.write("clean", data.clean)
        store.write("quarantine", data.quarantine)
        return spark.read.parquet(path)
    finally:
        data.release()


def validate_examples(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and reason: rejected (or 'ok') example ids and the raw rows carrying them."""
    examples, datasets = _inputs(spark, root)
    return P.validation_summary(examples, datasets)


def labeled_table(spark: SparkSession, root: str, dataset_id: int = 1001) -> DataFrame:
    """Clean rows of one dataset as (id, label, features), labels in 0/1 coding for binary data."""
    return P.labeled_table(clean_rows(spark, root), dataset_id)


def add_intercept(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with a constant 1.0 prepended to the features."""
    return P.add_intercept(clean_rows(spark, root)).select("id", "dataset_id", "label", "features")


def assign_shards(spark: SparkSession, root: str, num_shards: int = 2) -> DataFrame:
    """(id, dataset_id, shard) with shard = id mod P; the sharded table stays cached for the rounds."""
    sharded = S.assign_shards(clean_rows(spark, root), num_shards)
    sharded = sharded.persist(StorageLevel.MEMORY_AND_DISK)
    return sharded.select("id", "dataset_id", "shard")


def minibatch_sample(spark: SparkSession, root: str, fraction: float = 0.5, rounds: int = 3, salt: str = "42") -> DataFrame:
    """Rows of each round's Bernoulli mini-batch: (dataset_id, round, id)."""
    return S.minibatch_sample(clean_rows(spark, root), fraction, rounds, salt)


def shard_sample(
    spark: SparkSession, root: str, num_shards: int = 2, fraction: float = 0.5, rounds: int = 2, local_steps: int = 2,
    salt: str = "42",
) -> DataFrame:
    """Rows each shard trains on per round and local step: (dataset_id, shard, round, step, id)."""
    return S.shard_sample(clean_rows(spark, root), num_shards, fraction, rounds, local_steps, salt)


def tiny_batches(spark: SparkSession, root: str, num_shards: int = 2, batch_size: int = 20) -> DataFrame:
    """(dataset_id, shard, batch, id): consecutive batches of B rows by id in each shard."""
    return S.tiny_batches(clean_rows(spark, root), num_shards, batch_size)


def batch_sizes(spark: SparkSession, root: str, num_shards: int = 2, fraction: float = 1.0) -> DataFrame:
    """Rows per non-empty shard and the expected batch sizes the trainers divide by."""
    return S.batch_sizes(clean_rows(spark, root), num_shards, fraction)


def _scored(spark: SparkSession, root: str, loss: str | None = None, task: str | None = None) -> DataFrame:
    examples, datasets = _inputs(spark, root)
    clean = P.prepare_training_set(examples, datasets)[0]
    if task is not None:
        ids = datasets.where(F.lower(F.trim("task")) == task).select("dataset_id")
        clean = clean.join(F.broadcast(ids), "dataset_id")
    weights = G.weights_from_models(read_table(spark, root, "models"), datasets)
    return G.scored_rows(clean, weights, datasets, loss)


def _model_weights(spark: SparkSession, root: str) -> DataFrame:
    return G.weights_from_models(read_table(spark, root, "models"), read_table(spark, root, "datasets"))


def gradient_global(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and feature: Σ r·x_k, Σ loss and rows at the active model's weights."""
    return G.gradient_sums(_scored(spark, root), ["dataset_id"])


def gradient_by_shard(spark: SparkSession, root: str, num_shards: int = 2) -> DataFrame:
    """As gradient_global, per non-empty shard = id mod P."""
    scored = G.with_shard(_scored(spark, root), num_shards)
    return G.gradient_sums(scored, ["dataset_id", "shard"])


def gradient_by_batch(spark: SparkSession, root: str, num_shards: int = 2, batch_size: int = 20) -> DataFrame:
    """Per tiny batch and feature: mean gradient and mean loss over the batch's actual rows."""
    return G.batch_gradients(_scored(spark, root), num_shards, batch_size)


def average_batch_models(spark: SparkSession, root: str, num_shards: int = 2, batch_size: int = 20) -> DataFrame:
    """Per shard and feature: plain mean over its batches of one step from the active weights."""
    grads = G.batch_gradients(_scored(spark, root), num_shards, batch_size)
    return G.average_batch_models(grads, _model_weights(spark, root), step_size=1.0, t=1.0)


def average_shard_models(spark: SparkSession, root: str, num_shards: int = 2, batch_size: int = 20) -> DataFrame:
    """Per dataset and feature: plain mean of the shard models of average_batch_models."""
    return G.average_shard_models(average_batch_models(spark, root, num_shards, batch_size))


def loss_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Per clean row of binary datasets: margin, logistic loss and residual."""
    return G.per_row_loss(_scored(spark, root, "logistic", "binary"))


def loss_hinge(spark: SparkSession, root: str) -> DataFrame:
    """Per clean row of binary datasets: margin, hinge loss and residual."""
    return G.per_row_loss(_scored(spark, root, "hinge", "binary"))


def loss_squared(spark: SparkSession, root: str) -> DataFrame:
    """Per clean row of regression datasets: margin, squared loss and residual."""
    return G.per_row_loss(_scored(spark, root, "squared", "regression"))


def _update(spark: SparkSession, root: str, penalty: str, step_size: float, t: float, reg_param: float) -> DataFrame:
    grad = G.mean_gradient(_scored(spark, root), _model_weights(spark, root))
    return G.update_step(grad, penalty, step_size, t, reg_param)


def update_plain(spark: SparkSession, root: str, step_size: float = 1.0, t: float = 1.0) -> DataFrame:
    """One unpenalised step from each dataset's active weights: (dataset_id, feature_idx, weight)."""
    return _update(spark, root, "none", step_size, t, 0.0).select("dataset_id", "feature_idx", "weight")


def update_l2(spark: SparkSession, root: str, step_size: float = 1.0, t: float = 1.0, reg_param: float = 0.1) -> DataFrame:
    """One L2-penalised step from each dataset's active weights, with the new penalty."""
    return _update(spark, root, "l2", step_size, t, reg_param)


def update_l1(spark: SparkSession, root: str, step_size: float = 1.0, t: float = 1.0, reg_param: float = 0.1) -> DataFrame:
    """One soft-thresholded L1 step from each dataset's active weights, with the new penalty."""
    return _update(spark, root, "l1", step_size, t, reg_param)


def objective(spark: SparkSession, root: str, penalty: str = "l2", reg_param: float = 0.1) -> DataFrame:
    """Per dataset: mean loss at the active weights, the penalty there, and their sum."""
    return G.objective(_scored(spark, root), penalty, reg_param)


def sparse_rows(spark: SparkSession, root: str) -> DataFrame:
    from gradshard.operators.sparse import valid_sparse_rows

    return valid_sparse_rows(read_table(spark, root, "sparse_examples"), read_table(spark, root, "datasets"))[0]


def gradient_sparse(spark: SparkSession, root: str) -> DataFrame:
    """Per sparse dataset and index: Σ r·x at w_k = 0.001·(k mod 7) − 0.003, without densifying."""
    from gradshard.operators.sparse import formula_gradient

    return formula_gradient(sparse_rows(spark, root), lambda k: F.lit(0.001) * F.pmod(k, F.lit(7)) - F.lit(0.003))


def _sparse_fit(spark: SparkSession, root: str, job: str, **settings) -> DataFrame:
    from gradshard.operators.sparse import valid_sparse_rows
    from gradshard.plans.sparse_fits import fit_by_task

    valid, rejected = valid_sparse_rows(read_table(spark, root, "sparse_examples"), read_table(spark, root, "datasets"))
    rows = valid.persist()
    weights, history = fit_by_task(rows, **settings)
    store = job_store(spark, job)
    store.write("rejected", rejected)
    store.write("loss_history", history)
    model = spark.read.parquet(store.write("model", weights))
    rows.unpersist()
    return model


def sparse_train_sync(spark: SparkSession, root: str) -> DataFrame:
    """Five sync rounds per sparse dataset on sparse rows; non-zero final weights."""
    return _sparse_fit(spark, root, "sparse_train_sync", rounds=5, trainer="sync")


def sparse_train_local(spark: SparkSession, root: str) -> DataFrame:
    """Three local rounds (4 shards, 2 steps) per sparse dataset on sparse rows; non-zero final weights."""
    return _sparse_fit(spark, root, "sparse_train_local", rounds=3, trainer="local", num_shards=4, local_steps=2)
