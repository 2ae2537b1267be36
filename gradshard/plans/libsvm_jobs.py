"""Jobs over a folder of LIBSVM text files."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.functions.hashing import uniform
from gradshard.operators.sparse import sparse_margins
from gradshard.plans.common import job_store
from gradshard.plans.sparse_fits import MOST_INDICES, named_weights, occurring_indices, sparse_run
from gradshard.plans.trainer import Trainer
from gradshard.session import checkpoint_dir
from gradshard.sources import libsvm as L


def libsvm_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of every file under ``folder``; rejected lines go to a table with file and line_no."""
    accepted, rejected = L.scan(L.read_lines(spark, folder))
    job_store(spark, "libsvm_scan").write("rejected", rejected)
    return accepted


def libsvm_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed training table with 0/1 labels from ``folder``, plus a quarantine of rejected lines.

    Writing the same input again leaves both tables as they are.
    """
    training, quarantine = L.to_training(L.read_lines(spark, folder))
    store = job_store(spark, "libsvm_ingest")
    path = store.write("training", training)
    store.write("quarantine", quarantine)
    return spark.read.parquet(path)


# The ten fits of the strategy benchmark: (model, trainer, rounds as a multiple of N, penalty, lambda).
BENCHMARK_FITS = [
    ("logistic", "stock", 10, "none", 0.0),
    ("logistic", "tiny_batch", 1, "none", 0.0),
    ("logistic", "local", 1, "none", 0.0),
    ("svm", "stock", 10, "l2", 1.0),
    ("svm", "tiny_batch", 1, "none", 0.0),
    ("svm", "local", 1, "none", 0.0),
    ("lasso", "stock", 10, "l1", 1.0),
    ("lasso", "tiny_batch", 1, "none", 0.0),
    ("lasso", "local", 1, "none", 0.0),
    ("lasso", "sync", 10, "none", 0.0),
]
MODEL_LOSS = {"logistic": "logistic", "svm": "hinge", "lasso": "squared"}


def strategy_benchmark(spark: SparkSession, folder: str, step_size: float = 1.0, n_rounds: int = 5) -> DataFrame:
    """Load a LIBSVM folder once, fit logistic, SVM and lasso with each trainer, report final objectives.

    The parsed rows are packed and cached once for all ten fits, which is part of
    the load time in the job's table.  `seconds` is a fit's wall time; the first
    tiny-batch fit also cuts the batches that the others use.
    """
    start = time.time()
    rows, quarantine = _single_dataset(spark, folder)
    out = []
    indices = occurring_indices(rows, most=MOST_INDICES)
    loaded = Trainer(rows, [sparse_run(0, "binary", indices)], "sync", indices=indices) if indices else None
    packed = loaded and loaded.blocks()
    load_seconds = time.time() - start
    for model, kind, times, penalty, lam in BENCHMARK_FITS if indices else []:
        start = time.time()
        run = sparse_run(0, "binary", indices, loss=MODEL_LOSS[model], penalty=penalty, reg_param=lam, step_size=step_size, rounds=times * n_rounds)
        fit = Trainer(rows, [run], "sync" if kind == "stock" else kind, indices=indices, packed=packed).fit(score_final=True)
        out.append((model, kind, run.rounds, fit.final_loss[0] + fit.final_penalty(0), time.time() - start))
    if loaded:
        loaded.close()
    store = job_store(spark, "strategy_benchmark")
    store.write("timings", spark.createDataFrame([("load", load_seconds)], "step string, seconds double"))
    store.write("quarantine", quarantine)
    rows.unpersist()
    return spark.createDataFrame(out, "model string, trainer string, rounds int, final_objective double, seconds double")


def _single_dataset(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The accepted rows of a LIBSVM folder as one cached dataset, and its rejected lines."""
    training, quarantine = L.to_training(L.read_lines(spark, folder))
    checkpoint_dir(spark)
    return training.select("id", F.lit(0).cast("bigint").alias("dataset_id"), "label", "indices", "values").checkpoint().persist(), quarantine


def libsvm_train_and_score(spark: SparkSession, folder: str, rounds: int = 50, fraction: float = 0.1) -> DataFrame:
    """Train a logistic model on a hashed 80% of the rows of a LIBSVM folder and score the other 20%.

    Returns id, label, probability and prediction of every test row.  Indices that
    no training row has weigh 0.  Rejected lines, the model and its accuracy next
    to the majority rate are written as tables.
    """
    rows, quarantine = _single_dataset(spark, folder)
    test = uniform(F.lit("holdout"), F.col("id")) >= 0.8
    train = rows.where(~test)
    indices = occurring_indices(train, most=MOST_INDICES)
    weights = spark.createDataFrame([], "dataset_id bigint, feature_idx int, weight double")
    if indices:
        run = sparse_run(0, "binary", indices, penalty="l2", reg_param=0.01, rounds=rounds, fraction=fraction)
        weights = named_weights(spark, Trainer(train, [run], "sync", indices=indices).fit(), indices).drop("run")
    store = job_store(spark, "libsvm_train_and_score")
    store.write("quarantine", quarantine)
    model = spark.read.parquet(store.write("model", weights))
    probability = 1 / (1 + F.exp(-F.col("m")))
    scored = sparse_margins(rows.where(test), model).select("id", "label", probability.alias("probability"), (probability > 0.5).cast("double").alias("prediction"))
    scores = spark.read.parquet(store.write("scores", scored))
    rate = F.avg("label")
    store.write("metrics", scores.agg(F.count("*").alias("rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"), F.greatest(rate, 1 - rate).alias("majority_rate")))
    rows.unpersist()
    return scores
