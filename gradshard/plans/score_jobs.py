"""Scoring, model evaluation, registry and training-log jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.operators import roundlog as RL
from gradshard.operators import scoring as SC
from gradshard.operators.ranking import rank_models
from gradshard.plans.common import job_store, load_clean, task_run, weights_frame
from gradshard.plans.trainer import RunSpec, Trainer
from gradshard.sources.tables import read_table


def _predict(spark: SparkSession, root: str, kind: str) -> DataFrame:
    requests = read_table(spark, root, "score_requests").select("request_id", "dataset_id", "features", "received_at")
    out = SC.predict(requests, read_table(spark, root, "models"), kind)
    path = job_store(spark, f"predict_{kind}").write("scores", out)
    return spark.read.parquet(path)


def predict_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Requests scored by their dataset's active logistic model: probability and class."""
    return _predict(spark, root, "logistic")


def predict_svm(spark: SparkSession, root: str) -> DataFrame:
    """Requests scored by their dataset's active linear SVM: margin and class."""
    return _predict(spark, root, "svm")


def predict_regression(spark: SparkSession, root: str) -> DataFrame:
    """Requests scored by their dataset's active regression model: predicted value."""
    return _predict(spark, root, "regression")


def model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Every registered model measured on its dataset's clean labelled rows."""
    data = load_clean(spark, root)
    return SC.evaluate_models(data.clean, read_table(spark, root, "models"))


def classifier_roc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve and best score cut of every registered classifier on its dataset's clean rows."""
    data = load_clean(spark, root)
    return rank_models(data.clean, read_table(spark, root, "models"), read_table(spark, root, "datasets"))


def retrain_and_score_requests(spark: SparkSession, root: str, rounds: int = 50, step_size: float = 0.1, reg_param: float = 0.01) -> DataFrame:
    """Fit a fresh model with an intercept per dense dataset and score every request with it.

    Logistic regression for binary and ridge regression for regression data.
    Features that are null, of another length or not finite give null scores.
    """
    data = load_clean(spark, root)
    try:
        penalties = {"binary": dict(penalty="none"), "regression": dict(penalty="l2", reg_param=reg_param)}
        runs = [task_run(r, rounds=rounds, step_size=step_size, fit_intercept=True, **penalties[r["task"].strip().lower()]) for r in data.datasets()]
        weights = Trainer(data.clean, runs, "sync").fit().weights if runs else {}
        store = job_store(spark, "retrain_and_score_requests")
        store.write("model", weights_frame(spark, weights))
        fits = [(k, data.catalog[k]["task"].strip().lower() == "binary", float(w[0]), w[1:].tolist()) for k, w in weights.items()]
        # one row per dataset
        models = F.broadcast(spark.createDataFrame(fits, "dataset_id bigint, binary boolean, intercept double, weights array<double>"))
        requests = SC.undisputed_requests(read_table(spark, root, "score_requests"))
        m = SC.margin(F.col("weights"), F.col("intercept"), F.col("features"))
        score = F.when(F.col("binary"), 1 / (1 + F.exp(-F.col("m")))).otherwise(F.col("m"))
        scored = requests.join(models, "dataset_id").select("request_id", "dataset_id", "binary", m.alias("m")).withColumn("score", score)
        prediction = F.when(F.col("binary"), (F.col("score") > 0.5).cast("double")).otherwise(F.col("score"))
        return spark.read.parquet(store.write("scores", scored.select("request_id", "dataset_id", "score", prediction.alias("prediction"))))
    finally:
        data.release()


def model_registry_upsert(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Fit logistic (binary) and least-squares (regression) models with an intercept and merge them in."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    models = read_table(spark, root, "models")
    data = load_clean(spark, root)
    try:
        runs = []
        for r in data.datasets():
            binary = r["task"].strip().lower() == "binary"
            runs.append(RunSpec(key=int(r["dataset_id"]), dataset_id=int(r["dataset_id"]), n_features=int(r["n_features"]),
                                loss="logistic" if binary else "squared", penalty="none", rounds=rounds, fit_intercept=True))
        res = Trainer(data.clean, runs, "sync").fit()
        base_id = models.agg(F.max("model_id")).collect()[0][0] or 0
        fits = []
        for i, k in enumerate(sorted(res.weights)):
            w = [float(x) for x in res.weights[k]]
            kind = "logistic" if data.catalog[k]["task"].strip().lower() == "binary" else "regression"
            fits.append((int(base_id) + i + 1, k, kind, "sync", w[1:], w[0], None, started))
        fits_df = spark.createDataFrame(
            fits, "model_id bigint, dataset_id bigint, kind string, trainer string, weights array<double>, "
            "intercept double, threshold double, trained_at timestamp",
        )
        merged = SC.merge_registry(models, fits_df)
        path = job_store(spark, "model_registry").write("models", merged)
        return spark.read.parquet(path).select("model_id", "dataset_id", "kind", "trainer", "status")
    finally:
        data.release()


def loss_tail(spark: SparkSession, root: str) -> DataFrame:
    """The last ten logged losses of every past training run."""
    return RL.loss_tail(read_table(spark, root, "round_log"))


def convergence_report(spark: SparkSession, root: str) -> DataFrame:
    """Per past run after ten burn-in rounds: net loss change and share of improving rounds."""
    return RL.convergence_report(read_table(spark, root, "round_log"))


def compact_round_log_batch(store, batch: DataFrame) -> str:
    """Merge one arriving batch of round logs into the store's compact history table."""
    merged = RL.merge_round_logs(store.read("history"), batch)
    return store.write("history", merged)
