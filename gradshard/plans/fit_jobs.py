"""Training jobs: generic trainers, reports over fits, warm starts and custom rules."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.functions.hashing import uniform
from gradshard.functions.losses import LOGISTIC, custom_loss
from gradshard.functions.updaters import custom_updater
from gradshard.functions.vectors import dot
from gradshard.operators.gradients import active_models
from gradshard.plans.common import CleanData, job_store, load_clean, runs_by_task, task_run, weights_frame, write_fit_outputs
from gradshard.plans.optimum import logistic_optimum
from gradshard.plans.presets import PRESETS, fit_preset
from gradshard.plans.trainer import FitResult, RunSpec, Trainer
from gradshard.session import checkpoint_dir
from gradshard.sources.tables import read_table


def _fit_and_write(spark, job: str, data: CleanData, runs: list[RunSpec], trainer: str) -> DataFrame:
    result = Trainer(data.clean, runs, trainer).fit()
    return write_fit_outputs(spark, job, data, result)


def _generic(spark: SparkSession, root: str, trainer: str, job: str, **settings) -> DataFrame:
    data = load_clean(spark, root)
    try:
        return _fit_and_write(spark, job, data, runs_by_task(data, **settings), trainer)
    finally:
        data.release()


def train_sync(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Synchronous mini-batch descent per dataset (task loss, L2 0.01, half-row batches, 10 rounds)."""
    base = dict(penalty="l2", reg_param=0.01, step_size=1.0, rounds=10, fraction=0.5)
    base.update(settings)
    return _generic(spark, root, "sync", "train_sync", **base)


def train_local(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Local steps per shard and model averaging per dataset (L2 0.01, 4 shards, 2 steps, 10 rounds)."""
    base = dict(penalty="l2", reg_param=0.01, step_size=1.0, rounds=10, fraction=1.0, num_shards=4, local_steps=2)
    base.update(settings)
    return _generic(spark, root, "local", "train_local", **base)


def train_tiny_batch(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Tiny-batch steps with two-level averaging per dataset (L1 0.01, 2 shards, 2 steps, 10 rounds)."""
    base = dict(penalty="l1", reg_param=0.01, step_size=1.0, rounds=10, fraction=1.0, num_shards=2, local_steps=2,
                batch_size=20)
    base.update(settings)
    return _generic(spark, root, "tiny_batch", "train_tiny_batch", **base)


def local_steps_clock(spark: SparkSession, root: str) -> DataFrame:
    """Local training whose step follows the count of steps taken: eta = alpha/sqrt((i-1)·K + j)."""
    return _generic(spark, root, "local", "local_steps_clock", penalty="none", step_size=1.0, rounds=10,
                    num_shards=2, local_steps=3, clock="steps")


def one_shot_average(spark: SparkSession, root: str) -> DataFrame:
    """One round of 50 local steps on each of 8 shards, then the plain mean of the shard models."""
    return _generic(spark, root, "local", "one_shot_average", penalty="none", step_size=1.0, rounds=1,
                    num_shards=8, local_steps=50)


def tiny_batch_refresh_gradient(spark: SparkSession, root: str) -> DataFrame:
    """Tiny-batch training whose every local step re-evaluates the batch gradient at the batch's model."""
    return _generic(spark, root, "tiny_batch", "tiny_batch_refresh_gradient", penalty="none", step_size=1.0,
                    rounds=10, num_shards=2, local_steps=3, batch_size=20, refresh_gradient=True)


def loss_history(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    """Per binary dataset and round of an L2 SVM fit: loss, penalty and objective before the step."""
    data = load_clean(spark, root)
    try:
        result = fit_preset(data, "svm_sync", rounds=rounds)
        return result.history_frame(spark, "dataset_id")
    finally:
        data.release()


FINAL_PRESETS = ("logistic_sync", "svm_sync", "lasso_sync", "linear_regression", "ridge_regression")


def _multi_preset_runs(data: CleanData, names, **settings) -> tuple[list[RunSpec], dict[int, tuple[int, str]]]:
    """Runs of several sync presets in one fit; keys encode (dataset, preset)."""
    runs, keys = [], {}
    for idx, name in enumerate(names):
        p = PRESETS[name]
        for r in data.datasets(p.task):
            key = int(r["dataset_id"]) * 100 + idx
            keys[key] = (int(r["dataset_id"]), name)
            base = dict(loss=p.loss, penalty=p.penalty, reg_param=p.reg_param, rounds=100, step_size=p.step_size)
            base.update(settings)
            runs.append(RunSpec(key=key, dataset_id=int(r["dataset_id"]), n_features=int(r["n_features"]), **base))
    return runs, keys


def final_model_objective(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and applicable sync preset: loss, penalty and objective of the returned weights."""
    data = load_clean(spark, root)
    try:
        runs, keys = _multi_preset_runs(data, FINAL_PRESETS)
        result = Trainer(data.clean, runs, "sync").fit(score_final=True)
        rows = []
        for key, (ds_id, name) in sorted(keys.items()):
            fl = result.final_loss[key]
            fp = result.final_penalty(key)
            rows.append((ds_id, name, fl, fp, fl + fp, result.last_history(key)))
        return spark.createDataFrame(
            rows,
            "dataset_id bigint, preset string, final_loss double, final_penalty double, final_objective double, "
            "last_history double",
        )
    finally:
        data.release()


STRATEGY_MODELS = (("logistic", "logistic", "none"), ("svm", "hinge", "l2"), ("lasso", "squared", "l1"))


def compare_strategies(spark: SparkSession, root: str, dataset_id: int = 1001) -> DataFrame:
    """Logistic, SVM and lasso fitted with each trainer on one dataset under equal settings."""
    data = load_clean(spark, root)
    try:
        cat = data.catalog[dataset_id]
        out = []
        for trainer in ("sync", "local", "tiny_batch"):
            runs = [
                RunSpec(key=i, dataset_id=dataset_id, n_features=int(cat["n_features"]), loss=loss, penalty=pen,
                        reg_param=0.0 if pen == "none" else 0.01, step_size=1.0, rounds=20, local_steps=2,
                        num_shards=4, batch_size=20, fraction=1.0)
                for i, (_, loss, pen) in enumerate(STRATEGY_MODELS)
            ]
            res = Trainer(data.clean, runs, trainer).fit(score_final=True)
            for i, (model, _, _) in enumerate(STRATEGY_MODELS):
                out.append((model, trainer, 20, int(res.passes[i]), res.final_loss[i] + res.final_penalty(i)))
        return spark.createDataFrame(out, "model string, trainer string, rounds int, passes int, final_objective double")
    finally:
        data.release()


def lasso_sparsity_compare(spark: SparkSession, root: str) -> DataFrame:
    """Exact-zero lasso coefficients left by each trainer on each regression dataset."""
    data = load_clean(spark, root)
    try:
        out = []
        runs = [
            RunSpec(key=int(r["dataset_id"]), dataset_id=int(r["dataset_id"]), n_features=int(r["n_features"]),
                    loss="squared", penalty="l1", reg_param=0.05, step_size=1.0, rounds=20, num_shards=4,
                    local_steps=2, batch_size=20)
            for r in data.datasets("regression")
        ]
        shared = Trainer(data.clean, runs, "sync")
        try:
            for trainer in ("sync", "local", "tiny_batch"):
                res = Trainer(data.clean, runs, trainer, packed=shared.blocks()).fit(score_final=True)
                for k, w in sorted(res.weights.items()):
                    out.append((k, trainer, int(np.sum(w == 0.0)), int(len(w)), res.final_loss[k] + res.final_penalty(k)))
        finally:
            shared.close()
        return spark.createDataFrame(
            out, "dataset_id bigint, trainer string, zero_weights int, features int, final_objective double"
        )
    finally:
        data.release()


def sync_minibatch_fraction(spark: SparkSession, root: str, fraction: float = 0.1, rounds: int = 20) -> DataFrame:
    """Logistic sync training on a fresh random tenth of each binary dataset per round, next to the loss over all rows.

    Sample sizes and sampled losses must lie within five standard deviations of
    what is expected; the table `bounds` says where they do.
    """
    data = load_clean(spark, root)
    try:
        runs = [task_run(r, rounds=rounds, fraction=fraction) for r in data.datasets("binary")]
        if not runs:
            return spark.createDataFrame([], "dataset_id bigint, round int, sampled_rows bigint, history double, full_loss double")
        trainer = Trainer(data.clean, runs, "sync", keep_path=True)
        result = trainer.fit()
        path: dict[int, list[list[float]]] = {k: [result.path[k, i].tolist() for i in range(1, rounds + 1)] for k in result.weights}
        # every row is scored at the weights of all rounds: one row per dataset is broadcast
        weights = F.broadcast(spark.createDataFrame(list(path.items()), "dataset_id bigint, path array<array<double>>"))
        scored = data.clean.join(weights, "dataset_id").select("dataset_id", "label", "features", F.posexplode("path").alias("at", "w"))
        loss = LOGISTIC.columns(dot(F.col("w"), F.col("features")), F.col("label"))[0]
        full = scored.select("dataset_id", (F.col("at") + 1).alias("round"), loss.alias("loss")).groupBy("dataset_id", "round").agg(
            F.avg("loss").alias("full_loss"), F.sqrt(F.avg(F.col("loss") * F.col("loss"))).alias("q"), F.max("loss").alias("h"), F.count("*").alias("n")
        )
        drawn = spark.createDataFrame([(k, i, result.sampled[k, i], float(lo)) for k, i, lo, _, _ in result.history], "dataset_id bigint, round int, sampled_rows bigint, history double")
        both = drawn.join(full, ["dataset_id", "round"]).checkpoint()
        expected = F.col("n") * fraction
        size_ok = F.abs(F.col("sampled_rows") - expected) <= 5 * F.sqrt(expected * (1 - fraction)) + 1
        loss_ok = F.abs(F.col("history") - F.col("full_loss")) <= 5 * F.col("q") / F.sqrt(expected) + F.col("h") / expected
        job_store(spark, "sync_minibatch_fraction").write("bounds", both.select("dataset_id", "round", size_ok.alias("size_ok"), loss_ok.alias("loss_ok")))
        return both.select("dataset_id", "round", "sampled_rows", "history", "full_loss")
    finally:
        data.release()


def _start_from_model(model_row, n_features: int) -> np.ndarray:
    w = list(model_row["weights"] or [])[:n_features]
    w = w + [0.0] * (n_features - len(w))
    return np.array([float(model_row["intercept"])] + [float(x) for x in w])


KIND_LOSS = {"logistic": "logistic", "svm": "hinge", "regression": "squared"}


def train_warm_start(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Continue each dataset's active model from its stored weights (intercept first)."""
    data = load_clean(spark, root)
    try:
        # The model registry is a small catalog table; one row per dataset reaches the driver.
        act = {r["dataset_id"]: r for r in active_models(read_table(spark, root, "models")).collect()}
        runs = []
        for r in data.datasets():
            m = act.get(r["dataset_id"])
            if m is None:
                continue
            d = int(r["n_features"])
            runs.append(RunSpec(key=int(r["dataset_id"]), dataset_id=int(r["dataset_id"]), n_features=d,
                                loss=KIND_LOSS[m["kind"].strip().lower()], penalty="none", step_size=1.0,
                                rounds=rounds, fit_intercept=True, initial=_start_from_model(m, d)))
        result = Trainer(data.clean, runs, "sync").fit()
        return write_fit_outputs(spark, "train_warm_start", data, result)
    finally:
        data.release()


def smoothed_hinge(m: Column, y: Column) -> tuple[Column, Column]:
    """Smoothed hinge: with z = (2y-1)·m, 0.5 - z below 0, (1-z)^2/2 inside (0, 1), else 0."""
    s = F.lit(2.0) * y - F.lit(1.0)
    z = s * m
    loss = F.when(z <= 0, F.lit(0.5) - z).when(z < 1, (F.lit(1.0) - z) * (F.lit(1.0) - z) / 2).otherwise(F.lit(0.0))
    r = F.when(z <= 0, -s).when(z < 1, -s * (F.lit(1.0) - z)).otherwise(F.lit(0.0))
    return loss, r


def smoothed_hinge_np(m: np.ndarray, y: np.ndarray):
    s = 2.0 * y - 1.0
    z = s * m
    loss = np.where(z <= 0, 0.5 - z, np.where(z < 1, (1 - z) ** 2 / 2, 0.0))
    r = np.where(z <= 0, -s, np.where(z < 1, -s * (1 - z), 0.0))
    return loss, r


SMOOTHED_HINGE = custom_loss("smoothed_hinge", smoothed_hinge, smoothed_hinge_np)


def custom_loss_fit(spark: SparkSession, root: str, loss=SMOOTHED_HINGE, rounds: int = 10) -> DataFrame:
    """Sync training of every binary dataset with a caller's loss of (margin, label)."""
    data = load_clean(spark, root)
    try:
        runs = [RunSpec(key=int(r["dataset_id"]), dataset_id=int(r["dataset_id"]), n_features=int(r["n_features"]),
                        loss=loss, penalty="none", step_size=1.0, rounds=rounds)
                for r in data.datasets("binary")]
        return _fit_and_write(spark, "custom_loss", data, runs, "sync")
    finally:
        data.release()


def elastic_net_step(w: np.ndarray, g: np.ndarray, eta: float, lam: float):
    """Elastic net: soft threshold at eta·lam/2, then shrink by 1/(1 + eta·lam/2)."""
    v = w - eta * g
    new = np.sign(v) * np.maximum(0.0, np.abs(v) - eta * lam / 2) / (1 + eta * lam / 2)
    return new, float(lam * (np.sum(np.abs(new)) + np.sum(new * new) / 2) / 2)


ELASTIC_NET = custom_updater("elastic_net", elastic_net_step)


def custom_updater_fit(spark: SparkSession, root: str, updater=ELASTIC_NET, reg_param: float = 0.1, rounds: int = 10) -> DataFrame:
    """Sync least-squares training of every regression dataset with a caller's update rule."""
    data = load_clean(spark, root)
    try:
        runs = [RunSpec(key=int(r["dataset_id"]), dataset_id=int(r["dataset_id"]), n_features=int(r["n_features"]),
                        loss="squared", penalty=updater, reg_param=reg_param, step_size=1.0, rounds=rounds)
                for r in data.datasets("regression")]
        return _fit_and_write(spark, "custom_updater", data, runs, "sync")
    finally:
        data.release()


def holdout_evaluation(spark: SparkSession, root: str, rounds: int = 100) -> DataFrame:
    """Logistic fit on a hashed 80% of each binary dataset, measured on the other 20%.

    A dataset without rows on either side keeps its row: accuracy and log_loss
    are null, and so is majority_rate if there are no test rows.
    """
    data = load_clean(spark, root)
    try:
        binary = {int(r["dataset_id"]): int(r["n_features"]) for r in data.datasets("binary")}
        clean = data.clean.withColumn("_test", uniform(F.lit("holdout"), F.col("id")) >= F.lit(0.8))
        sizes = {r["dataset_id"]: r for r in clean.groupBy("dataset_id").agg(
            F.count_if(~F.col("_test")).alias("train"), F.count_if("_test").alias("test")
        ).collect()}
        runs = [RunSpec(key=k, dataset_id=k, n_features=d, loss="logistic", penalty="none", step_size=1.0, rounds=rounds, fit_intercept=True)
                for k, d in binary.items() if sizes[k]["train"]]
        weights = Trainer(clean.where(~F.col("_test")).drop("_test"), runs, "sync").fit().weights if runs else {}
        wts = spark.createDataFrame([(k, [float(v) for v in w]) for k, w in weights.items()], "dataset_id bigint, w array<double>")
        x = F.concat(F.array(F.lit(1.0)), F.col("features"))
        m = F.aggregate(F.zip_with(F.col("w"), x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        scored = clean.where("_test").join(wts, "dataset_id", "left").select("dataset_id", "label", m.alias("m"))
        lo, _ = LOGISTIC.columns(F.col("m"), F.col("label"))
        hit = ((F.col("m") > 0).cast("double") == F.col("label")).cast("double")
        measured = {r["dataset_id"]: r for r in scored.groupBy("dataset_id").agg(
            F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority"), F.avg(hit).alias("accuracy"),
            F.avg(F.when(F.col("m").isNotNull(), lo)).alias("log_loss"),
        ).collect()}
        out = [(k, sizes[k]["train"], sizes[k]["test"], *(measured[k][1:] if k in measured else (None, None, None))) for k in binary]
        return spark.createDataFrame(
            out, "dataset_id bigint, train_rows bigint, test_rows bigint, majority_rate double, accuracy double, log_loss double"
        )
    finally:
        data.release()


def _embedding_rows(spark: SparkSession, root: str) -> DataFrame:
    emb = read_table(spark, root, "embeddings")
    x = F.col("embedding").cast("array<double>")
    ok = (
        F.col("label").isNotNull() & x.isNotNull() & (F.size(x) == 64)
        & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    )
    return emb.where(ok).select(
        F.col("vec_id").alias("id"), F.lit(0).cast("bigint").alias("dataset_id"),
        F.when(F.col("label") < 5, 1.0).otherwise(0.0).alias("label"), x.alias("features"),
    )


def _single_fit(rows: DataFrame, d: int, trainer: str = "sync", **settings) -> FitResult:
    run = RunSpec(key=0, dataset_id=0, n_features=d, **settings)
    return Trainer(rows, [run], trainer).fit()


def embedding_logistic_sync(spark: SparkSession, root: str) -> DataFrame:
    """64-weight logistic model on embedding vectors: five synchronous rounds from zero."""
    res = _single_fit(_embedding_rows(spark, root), 64, loss="logistic", penalty="none", rounds=5)
    return spark.createDataFrame([(i, float(v) + 0.0) for i, v in enumerate(res.weights[0])], "feature_idx int, weight double")


def embedding_lasso_sparsity(spark: SparkSession, root: str) -> DataFrame:
    """Lasso (L1 0.003, five rounds) on embedding vectors; which of the 64 weights end at zero."""
    res = _single_fit(_embedding_rows(spark, root), 64, loss="squared", penalty="l1", reg_param=0.003, rounds=5)
    return spark.createDataFrame(
        [(i, float(v) + 0.0, bool(v == 0.0)) for i, v in enumerate(res.weights[0])], "feature_idx int, weight double, is_zero boolean"
    )


def order_rows(lineitem: DataFrame) -> DataFrame:
    """One training row per order: total price / 1e6 from line count, quantity and discount."""
    per = lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("l_extendedprice"), F.lit(0.0)).alias("price"),
        F.coalesce(F.sum("l_quantity"), F.lit(0.0)).alias("qty"), F.coalesce(F.avg("l_discount"), F.lit(0.0)).alias("disc"),
    )
    return per.select(
        F.col("l_orderkey").cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("dataset_id"),
        (F.col("price").cast("double") / 1e6).alias("label"),
        F.array(F.lit(1.0), F.col("n") / 10.0, F.col("qty").cast("double") / 250.0, F.col("disc").cast("double")).alias("features"),
    )


def order_total_regression(spark: SparkSession, root: str) -> DataFrame:
    """Lasso (L1 0.001, 50 sync rounds) predicting each order's total from its lines."""
    rows = order_rows(read_table(spark, root, "lineitem").select("l_orderkey", "l_extendedprice", "l_quantity", "l_discount"))
    res = _single_fit(rows, 4, loss="squared", penalty="l1", reg_param=0.001, rounds=50)
    return spark.createDataFrame([(i, float(v) + 0.0) for i, v in enumerate(res.weights[0])], "feature_idx int, weight double")


def document_features(documents: DataFrame) -> DataFrame:
    """Per document: share of distinct space-separated tokens and share of ASCII letters."""
    tokens = F.filter(F.split(F.coalesce(F.col("text"), F.lit("")), " "), lambda t: t != "")
    n_tok = F.size(tokens)
    n_chr = F.length(F.coalesce(F.col("text"), F.lit("")))
    letters = F.length(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), "[^A-Za-z]", ""))
    return documents.select(
        "doc_id",
        F.when(n_tok > 0, F.size(F.array_distinct(tokens)) / n_tok).otherwise(F.lit(0.0)).alias("distinct_share"),
        F.when(n_chr > 0, letters / n_chr).otherwise(F.lit(0.0)).alias("ascii_share"),
    )


def document_quality_classifier(spark: SparkSession, root: str, rounds: int = 100) -> DataFrame:
    """Logistic quality classifier on two standardised text features, against the majority rate."""
    feats = document_features(read_table(spark, root, "documents").select("doc_id", "text"))
    labels = read_table(spark, root, "labels").select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    shares = ("distinct_share", "ascii_share")
    checkpoint_dir(spark)
    joined = feats.join(labels, "doc_id").checkpoint()
    scale = joined.agg(*(f(c).alias(f"{name}_{c}") for c in shares for name, f in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    standard = lambda c: (F.col(c) - scale[f"mean_{c}"]) / scale[f"spread_{c}"] if scale[f"spread_{c}"] else F.lit(0.0)
    rows = joined.select(
        F.col("doc_id").cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("dataset_id"), F.col("quality").cast("double").alias("label"),
        F.array(F.lit(1.0), *map(standard, shares)).alias("features"),
    )
    schema = "rows bigint, majority_rate double, accuracy double"
    if rows.isEmpty():
        return spark.createDataFrame([(0, None, None)], schema)
    trainer = Trainer(rows, [RunSpec(key=0, dataset_id=0, n_features=3, rounds=rounds)], "sync")
    fitted = trainer.descend(trainer.start(), rounds).weights
    m = trainer.measure(fitted)[0]
    trainer.close()
    return spark.createDataFrame([(m.rows, max(m.labels, m.rows - m.labels) / m.rows, m.hits / m.rows)], schema)


def train_resume_after_stop(spark: SparkSession, root: str, rounds: int = 30, stop_after: int | None = None) -> DataFrame:
    """Logistic (binary) or least-squares (regression) sync fits that save their state every round.

    A run stopped after any round and started again resumes from the last
    saved round and ends with the same weights and history as an
    uninterrupted one.  ``stop_after`` ends this run early after that round.
    """
    from gradshard.plans.resume import RoundState
    from gradshard.sources.store import fingerprint

    data = load_clean(spark, root)
    try:
        runs = runs_by_task(data, penalty="none", step_size=1.0, rounds=rounds)
        settings = hashlib.sha256(repr(runs).encode()).hexdigest()[:16]
        tag = fingerprint(data.clean).replace(":", "-") + "-" + settings
        store = job_store(spark, f"train_resume_after_stop/input-{tag}-T{rounds}")
        trainer = Trainer(data.clean, runs, "sync", state=RoundState(spark, store), stop_after=stop_after)
        result = trainer.fit()
        store.write("loss_history", result.history_frame(spark, "dataset_id"))
        return weights_frame(spark, result.weights)
    finally:
        data.release()


def objective_optimum(spark: SparkSession, root: str, reg_param: float = 0.01) -> DataFrame:
    """Exact minimiser of the L2-penalised logistic objective per binary dataset (intercept first, penalised too)."""
    data = load_clean(spark, root)
    try:
        runs = [task_run(r, penalty="l2", reg_param=reg_param, rounds=0, fit_intercept=True) for r in data.datasets("binary")]
        trainer = Trainer(data.clean, runs, "sync")
        weights, objective = logistic_optimum(trainer)
        trainer.close()
        rows = [(k, i, float(v), float(objective[k])) for k, w in sorted(weights.items()) for i, v in enumerate(w)]
        return spark.createDataFrame(rows, "dataset_id bigint, feature_idx int, weight double, objective double")
    finally:
        data.release()


def train_local_by_source(spark: SparkSession, root: str, rounds: int = 20, local_steps: int = 5) -> DataFrame:
    """Logistic models with every data feed as a shard of its own; feeds count equally, however few rows they have."""
    data = load_clean(spark, root, keep=("source",))
    try:
        rows = data.clean.withColumn("part", F.xxhash64("source")).drop("source")
        runs = [task_run(r, rounds=rounds, local_steps=local_steps, shard_by_part=True) for r in data.datasets("binary")]
        return write_fit_outputs(spark, "train_local_by_source", data, Trainer(rows, runs, "local").fit())
    finally:
        data.release()


_EMBEDDING_ROWS_SQL = """
SELECT 0 AS ds, vec_id AS id, CASE WHEN label < 5 THEN 1.0 ELSE 0.0 END AS y, k, CAST(embedding[k + 1] AS DOUBLE) AS x
FROM embeddings, range(64) AS t(k)
WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
  AND list_bool_and(list_transform(embedding, lambda v: v IS NOT NULL AND isfinite(v)))
"""


def _single(sql: str) -> str:
    return f"SELECT feature_idx, weight FROM ({sql})"


def embedding_logistic_sql() -> str:
    """Reference SQL (DuckDB): five logistic sync rounds on the embedding vectors."""
    from gradshard.plans.trainer import sync_descent_sql

    return _single(sync_descent_sql(_EMBEDDING_ROWS_SQL, "logistic", "none", 0.0, rounds=5))


def embedding_lasso_sql() -> str:
    """Reference SQL (DuckDB): five lasso sync rounds (L1 0.003) on the embedding vectors."""
    from gradshard.plans.trainer import sync_descent_sql

    inner = sync_descent_sql(_EMBEDDING_ROWS_SQL, "squared", "l1", 0.003, rounds=5)
    return f"SELECT feature_idx, weight, weight = 0.0 AS is_zero FROM ({inner})"


def order_total_sql() -> str:
    """Reference SQL (DuckDB): 50 lasso sync rounds (L1 0.001) on per-order totals."""
    from gradshard.plans.trainer import sync_descent_sql

    rows = """
WITH o AS (
  SELECT l_orderkey AS id, count(*) AS n, coalesce(sum(l_extendedprice), 0) AS price,
         coalesce(sum(l_quantity), 0) AS qty, coalesce(avg(l_discount), 0) AS disc
  FROM lineitem GROUP BY l_orderkey
)
SELECT 0 AS ds, id, CAST(price AS DOUBLE) / 1e6 AS y, k,
       [1.0, n / 10.0, CAST(qty AS DOUBLE) / 250.0, CAST(disc AS DOUBLE)][k + 1] AS x
FROM o, range(4) AS t(k)
"""
    return _single(sync_descent_sql(rows, "squared", "l1", 0.001, rounds=50))
