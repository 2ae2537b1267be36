"""Losses, gradients, update steps and model averages as table operators.

These are the building blocks of one training round, exposed on their own:
score rows at given weights, sum their loss and gradient per dataset (or
shard, or tiny batch), take one update step, average models.  All of them
keep the training rows distributed; gradient sums explode each row into
``(feature, r·x)`` pairs and aggregate by feature with map-side combining.

Weights are given per dataset as a small table ``(dataset_id, w
array<double>)`` that is broadcast; its size is bounded by the dataset catalog
(datasets × features).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradshard.functions.losses import BUILTIN_LOSSES, Loss, get_loss
from gradshard.functions.vectors import dot
from gradshard.operators.sharding import number_batches, shard_of


def active_models(models: DataFrame) -> DataFrame:
    """Per dataset, its active model: latest ``trained_at``, ties to the larger ``model_id``.

    Status compares after trimming, case ignored.  Datasets without an active
    model get no row.
    """
    act = models.where(F.lower(F.trim("status")) == "active")
    best = act.groupBy("dataset_id").agg(
        F.max(F.struct("trained_at", "model_id")).alias("_best")
    )
    return act.join(
        best.select("dataset_id", F.col("_best.model_id").alias("model_id")), ["dataset_id", "model_id"]
    )


def weights_from_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """(dataset_id, w) from each dense dataset's active model, padded with 0 to ``n_features``.

    Datasets without an active model get all-zero weights; the intercept is
    not part of ``w``.
    """
    act = active_models(models).select("dataset_id", F.col("weights").alias("_mw"))
    dense = datasets.where(~F.col("is_sparse")).select("dataset_id", "n_features")
    j = dense.join(act, "dataset_id", "left")
    w = F.transform(
        F.sequence(F.lit(0), F.col("n_features") - 1), lambda k: F.coalesce(F.get(F.col("_mw"), k), F.lit(0.0))
    )
    return j.select("dataset_id", w.cast("array<double>").alias("w"))


def task_loss(task: Column) -> Column:
    """Index of the default loss of a task: logistic for binary, squared for regression."""
    names = list(BUILTIN_LOSSES)
    return F.when(F.lower(task) == "binary", F.lit(names.index("logistic"))).otherwise(F.lit(names.index("squared")))


def _by_code(code: Column, m: Column, y: Column) -> tuple[Column, Column]:
    loss = None
    r = None
    for i, item in enumerate(BUILTIN_LOSSES.values()):
        lo, rr = item.columns(m, y)
        loss = F.when(code == i, lo) if loss is None else loss.when(code == i, lo)
        r = F.when(code == i, rr) if r is None else r.when(code == i, rr)
    return loss, r


def scored_rows(
    clean: DataFrame, weights: DataFrame, datasets: DataFrame, loss: str | Loss | None = None
) -> DataFrame:
    """Training rows with margin, loss and residual at the dataset's weights.

    ``loss=None`` picks the task's default loss.  Output columns: id,
    dataset_id, label, features, w, margin, loss, r.
    """
    cat = F.broadcast(datasets.select("dataset_id", "task"))
    j = clean.join(F.broadcast(weights), "dataset_id").join(cat, "dataset_id")
    m = dot(F.col("w"), F.col("features"))
    j = j.select("id", "dataset_id", "label", "features", "w", "task", m.alias("margin"))
    if loss is None:
        lo, r = _by_code(task_loss(F.col("task")), F.col("margin"), F.col("label"))
    else:
        lo, r = get_loss(loss).columns(F.col("margin"), F.col("label"))
    return j.select("id", "dataset_id", "label", "features", "w", "margin", lo.alias("loss"), r.alias("r"))


def per_row_loss(scored: DataFrame) -> DataFrame:
    """(id, margin, loss, r) per training row."""
    return scored.select("id", "margin", "loss", "r")


def gradient_sums(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and feature: Σ r·x_k, and per key Σ loss and the row count.

    Every row of a key has the same features, so loss and count are summed along
    with each feature instead of being joined to it.
    """
    each = scored.select(*keys, "r", "loss", F.posexplode("features").alias("feature_idx", "_x"))
    return each.groupBy(*keys, F.col("feature_idx").cast("int").alias("feature_idx")).agg(
        F.sum(F.col("r") * F.col("_x")).alias("gradient_sum"), F.sum("loss").alias("loss_sum"), F.count(F.lit(1)).alias("rows")
    )


def with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    return df.withColumn("shard", shard_of(F.col("id"), num_shards))


def batch_gradients(scored: DataFrame, num_shards: int = 2, batch_size: int = 20) -> DataFrame:
    """Per tiny batch and feature: mean gradient and mean loss over the batch's actual rows."""
    batched = number_batches(with_shard(scored, num_shards), ["dataset_id", "shard"], batch_size)
    sums = gradient_sums(batched, ["dataset_id", "shard", "batch"])
    return sums.select(
        "dataset_id",
        "shard",
        "batch",
        "feature_idx",
        (F.col("gradient_sum") / F.col("rows")).alias("gradient_mean"),
        (F.col("loss_sum") / F.col("rows")).alias("loss_mean"),
        "rows",
    )


def average_batch_models(batch_grads: DataFrame, weights: DataFrame, step_size: float = 1.0, t: float = 1.0) -> DataFrame:
    """Per shard and feature: plain mean over batches of ``v = w - eta·g_b`` and of the batch losses."""
    eta = step_size / (t ** 0.5)
    wl = F.broadcast(weights.select("dataset_id", F.posexplode("w").alias("feature_idx", "_w")))
    j = batch_grads.join(wl, ["dataset_id", "feature_idx"])
    v = F.col("_w") - F.lit(eta) * F.col("gradient_mean")
    return j.groupBy("dataset_id", "shard", "feature_idx").agg(
        F.avg(v).alias("weight"), F.avg("loss_mean").alias("loss")
    ).select("dataset_id", "shard", F.col("feature_idx").cast("int").alias("feature_idx"), "weight", "loss")


def average_shard_models(shard_models: DataFrame) -> DataFrame:
    """Per dataset and feature: plain mean of the shard weights, each shard counting once."""
    return shard_models.groupBy("dataset_id", "feature_idx").agg(F.avg("weight").alias("weight"))


def mean_gradient(scored: DataFrame, weights: DataFrame) -> DataFrame:
    """(dataset_id, feature_idx, g, w_k): mean of r·x per feature with the current weight."""
    sums = gradient_sums(scored, ["dataset_id"])
    wl = weights.select("dataset_id", F.posexplode("w").alias("feature_idx", "w_k"))
    return sums.join(F.broadcast(wl), ["dataset_id", "feature_idx"]).select(
        "dataset_id", "feature_idx", (F.col("gradient_sum") / F.col("rows")).alias("g"), "w_k"
    )


def update_step(grad: DataFrame, penalty: str, step_size: float = 1.0, t: float = 1.0, reg_param: float = 0.0) -> DataFrame:
    """One update of every feature weight; adds the dataset's new penalty.

    none: ``w' = w - eta·g``; l2: ``(1 - eta·lam)·w - eta·g``; l1: soft threshold
    of ``w - eta·g`` at ``eta·lam``.
    """
    eta = F.lit(step_size / (t ** 0.5))
    lam = F.lit(float(reg_param))
    if penalty == "none":
        new = F.col("w_k") - eta * F.col("g")
        pen = F.lit(0.0)
    elif penalty == "l2":
        new = (F.lit(1.0) - eta * lam) * F.col("w_k") - eta * F.col("g")
        pen = None
    elif penalty == "l1":
        v = F.col("w_k") - eta * F.col("g")
        new = F.signum(v) * F.greatest(F.abs(v) - eta * lam, F.lit(0.0))
        pen = None
    else:
        raise ValueError(f"unknown penalty {penalty!r}")
    stepped = grad.select("dataset_id", "feature_idx", new.alias("weight"))
    if pen is not None:
        return stepped.withColumn("penalty", pen)
    w = Window.partitionBy("dataset_id")
    # One row per dataset and feature: the window spans one dataset's weights only.
    term = F.col("weight") * F.col("weight") / F.lit(2.0) if penalty == "l2" else F.abs(F.col("weight"))
    return stepped.withColumn("penalty", lam * F.sum(term).over(w))


def objective(scored: DataFrame, penalty: str = "l2", reg_param: float = 0.1) -> DataFrame:
    """Per dataset: mean loss over its rows, the penalty at its weights and their sum."""
    lam = F.lit(float(reg_param))
    if penalty == "l2":
        pen = lam * F.aggregate("w", F.lit(0.0), lambda acc, x: acc + x * x) / F.lit(2.0)
    elif penalty == "l1":
        pen = lam * F.aggregate("w", F.lit(0.0), lambda acc, x: acc + F.abs(x))
    elif penalty == "none":
        pen = F.lit(0.0)
    else:
        raise ValueError(f"unknown penalty {penalty!r}")
    per = scored.groupBy("dataset_id").agg(F.avg("loss").alias("mean_loss"), F.first(pen).alias("penalty"))
    return per.select("dataset_id", "mean_loss", "penalty", (F.col("mean_loss") + F.col("penalty")).alias("objective"))


# Reference SQL (DuckDB): per dataset and feature, Σ r·x, Σ loss and rows at the
# active model's weights (logistic for binary, squared for regression data).
def gradient_sums_sql(clean_sql: str) -> str:
    return f"""
WITH clean AS ({clean_sql}),
act AS (
  SELECT * FROM models WHERE lower(trim(status)) = 'active'
  QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY trained_at DESC, model_id DESC) = 1
),
w AS (
  SELECT d.dataset_id, lower(trim(d.task)) AS task,
         list_transform(range(d.n_features), lambda k: coalesce(a.weights[k + 1], 0.0)) AS w
  FROM datasets d LEFT JOIN act a USING (dataset_id) WHERE NOT d.is_sparse
),
scored AS (
  SELECT c.id, c.dataset_id, c.label, c.features, w.task,
         list_sum(list_transform(range(len(c.features)), lambda k: w.w[k + 1] * c.features[k + 1])) AS m
  FROM clean c JOIN w USING (dataset_id)
),
terms AS (
  SELECT *,
    CASE WHEN task = 'binary' THEN greatest(m, 0) + ln(1 + exp(-abs(m))) - label * m ELSE (m - label) * (m - label) / 2 END AS loss,
    CASE WHEN task = 'binary' THEN 1 / (1 + exp(-m)) - label ELSE m - label END AS r
  FROM scored
),
tot AS (SELECT dataset_id, sum(loss) AS loss_sum, count(*) AS rows FROM terms GROUP BY dataset_id),
per AS (
  SELECT dataset_id, k AS feature_idx, sum(r * features[k + 1]) AS gradient_sum
  FROM terms, range(len(features)) AS t(k) GROUP BY dataset_id, k
)
SELECT p.dataset_id, CAST(p.feature_idx AS INTEGER) AS feature_idx, p.gradient_sum, t.loss_sum, t.rows
FROM per p JOIN tot t USING (dataset_id)
"""


def _scored_ctes(clean_sql: str) -> str:
    """CTEs ``clean``, ``act``, ``w`` and ``terms`` (rows scored at the active weights, task loss)."""
    body = gradient_sums_sql(clean_sql)
    return body[: body.index("tot AS")].rstrip().rstrip(",")


# Reference SQL (DuckDB): per-row margin, loss and residual of one loss on binary or regression rows.
def row_loss_sql(clean_sql: str, loss: str) -> str:
    task = "regression" if loss == "squared" else "binary"
    exprs = {
        "logistic": ("greatest(m, 0) + ln(1 + exp(-abs(m))) - label * m", "1 / (1 + exp(-m)) - label"),
        "hinge": ("greatest(1 - (2 * label - 1) * m, 0)", "CASE WHEN (2 * label - 1) * m < 1 THEN -(2 * label - 1) ELSE 0.0 END"),
        "squared": ("(m - label) * (m - label) / 2", "m - label"),
    }[loss]
    return _scored_ctes(clean_sql) + f"""
SELECT id, m AS margin, {exprs[0]} AS loss, {exprs[1]} AS r FROM scored WHERE task = '{task}'
"""


# Reference SQL (DuckDB): mean task loss plus an L2 penalty of 0.1 at the active weights.
def objective_sql(clean_sql: str, reg_param: float = 0.1) -> str:
    return _scored_ctes(clean_sql) + f"""
SELECT t.dataset_id, avg(t.loss) AS mean_loss, any_value({reg_param} * list_sum(list_transform(w.w, lambda x: x * x)) / 2) AS penalty,
       avg(t.loss) + any_value({reg_param} * list_sum(list_transform(w.w, lambda x: x * x)) / 2) AS objective
FROM terms t JOIN w USING (dataset_id) GROUP BY t.dataset_id
"""


# Reference SQL (DuckDB): one update step from the active weights (step 1, t = 1).
def update_sql(clean_sql: str, penalty: str, reg_param: float = 0.1) -> str:
    lam = reg_param
    new = {
        "none": "w_k - g",
        "l2": f"(1 - {lam}) * w_k - g",
        "l1": f"sign(w_k - g) * greatest(abs(w_k - g) - {lam}, 0)",
    }[penalty]
    pen = {"none": "0.0", "l2": f"{lam} * sum(weight * weight) OVER (PARTITION BY dataset_id) / 2",
           "l1": f"{lam} * sum(abs(weight)) OVER (PARTITION BY dataset_id)"}[penalty]
    cols = "dataset_id, feature_idx, weight" + ("" if penalty == "none" else f", {pen} AS penalty")
    return _scored_ctes(clean_sql) + f""",
g AS (
  SELECT t.dataset_id, k AS feature_idx, sum(t.r * t.features[k + 1]) / count(*) AS g, any_value(w.w[k + 1]) AS w_k
  FROM terms t JOIN w USING (dataset_id), range(len(t.features)) AS s(k) GROUP BY t.dataset_id, k
), stepped AS (SELECT dataset_id, CAST(feature_idx AS INTEGER) AS feature_idx, {new} AS weight FROM g)
SELECT {cols} FROM stepped
"""


# Reference SQL (DuckDB): gradient sums per dataset, shard (P = 2) and feature.
def gradient_by_shard_sql(clean_sql: str) -> str:
    return _scored_ctes(clean_sql) + """,
sh AS (SELECT *, CAST(id % 2 AS INTEGER) AS shard FROM terms),
tot AS (SELECT dataset_id, shard, sum(loss) AS loss_sum, count(*) AS rows FROM sh GROUP BY ALL),
per AS (SELECT dataset_id, shard, k AS feature_idx, sum(r * features[k + 1]) AS gradient_sum
        FROM sh, range(len(features)) AS t(k) GROUP BY ALL)
SELECT p.dataset_id, p.shard, CAST(p.feature_idx AS INTEGER) AS feature_idx, p.gradient_sum, t.loss_sum, t.rows
FROM per p JOIN tot t USING (dataset_id, shard)
"""


# Reference SQL (DuckDB): per tiny batch (P = 2, B = 20) and feature, mean gradient and mean loss.
def gradient_by_batch_sql(clean_sql: str) -> str:
    return _scored_ctes(clean_sql) + """,
b AS (SELECT *, CAST(id % 2 AS INTEGER) AS shard,
             CAST((row_number() OVER (PARTITION BY dataset_id, id % 2 ORDER BY id) - 1) // 20 AS BIGINT) AS batch FROM terms),
tot AS (SELECT dataset_id, shard, batch, sum(loss) AS loss_sum, count(*) AS rows FROM b GROUP BY ALL),
per AS (SELECT dataset_id, shard, batch, k AS feature_idx, sum(r * features[k + 1]) AS gradient_sum
        FROM b, range(len(features)) AS t(k) GROUP BY ALL)
SELECT p.dataset_id, p.shard, p.batch, CAST(p.feature_idx AS INTEGER) AS feature_idx,
       p.gradient_sum / t.rows AS gradient_mean, t.loss_sum / t.rows AS loss_mean, t.rows
FROM per p JOIN tot t USING (dataset_id, shard, batch)
"""


# Reference SQL (DuckDB): per shard and feature, the plain mean over batches of one step (alpha 1, t 1).
def average_batch_models_sql(clean_sql: str) -> str:
    inner = gradient_by_batch_sql(clean_sql)
    return f"""
WITH gb AS ({inner}),
act AS (
  SELECT * FROM models WHERE lower(trim(status)) = 'active'
  QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY trained_at DESC, model_id DESC) = 1
),
wl AS (
  SELECT d.dataset_id, k AS feature_idx, coalesce(a.weights[k + 1], 0.0) AS w
  FROM datasets d LEFT JOIN act a USING (dataset_id), range(d.n_features) AS t(k) WHERE NOT d.is_sparse
)
SELECT gb.dataset_id, gb.shard, gb.feature_idx, avg(wl.w - gb.gradient_mean) AS weight, avg(gb.loss_mean) AS loss
FROM gb JOIN wl ON gb.dataset_id = wl.dataset_id AND gb.feature_idx = wl.feature_idx
GROUP BY gb.dataset_id, gb.shard, gb.feature_idx
"""


# Reference SQL (DuckDB): per dataset and feature, the plain mean of the shard models.
def average_shard_models_sql(clean_sql: str) -> str:
    return f"""
WITH sm AS ({average_batch_models_sql(clean_sql)})
SELECT dataset_id, feature_idx, avg(weight) AS weight FROM sm GROUP BY dataset_id, feature_idx
"""
