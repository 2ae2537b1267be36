"""Sparse rows: validation, gradients and training without densifying.

Rows are ``(dataset_id, id, label, features struct<size, indices, values>)``
with zero-based indices.  Training keeps three distributed tables:

* ``rows``    (dataset_id, id, label) - one per example;
* ``entries`` (dataset_id, id, idx, val) - the exploded non-zeros;
* ``weights`` (run, dataset_id, [shard,] idx, w) - the non-zero model entries.

Runs that differ only in what they minimise share these rows and one loop of rounds.

Both row tables are hash-partitioned by (dataset_id, id) once and cached, so
the per-round margin aggregate and the joins back to rows need no exchange.
The weight table is broadcast while its checked size allows; the only
per-round shuffle is the gradient sum by (dataset_id, idx), which combines
map-side, so a feature present in most rows costs one partial row per task.
The model never goes through the driver: updates are joins of the weight
table with the gradient table, checkpointed every round.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradshard.operators.prepare import finite
from gradshard.operators.sharding import shard_of
from gradshard.session import checkpoint_dir

BROADCAST_WEIGHT_ROWS = 2_000_000


def well_formed(features: Column, n_features: Column) -> Column:
    """Size equals the dataset's, indices strictly ascending inside [0, size), values aligned and finite."""
    idx = features["indices"]
    val = features["values"]
    n = F.size(idx)
    ascending = (F.array_sort(idx) == idx) & (F.size(F.array_distinct(idx)) == n)
    return (
        features.isNotNull() & features["size"].isNotNull() & (features["size"] == n_features)
        & idx.isNotNull() & val.isNotNull() & (F.size(val) == n) & ascending
        & F.forall(idx, lambda i: i.isNotNull() & (i >= 0) & (i < features["size"]))
        & F.forall(val, lambda v: finite(v))
    )


def valid_sparse_rows(sparse_examples: DataFrame, datasets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per example id with a well-formed vector; returns (valid, rejected).

    Copies of an example are identical, so they are collapsed by a
    content-keyed aggregate that combines map-side.  Binary labels −1 become 0.
    """
    cat = F.broadcast(datasets.where(F.col("is_sparse")).select(
        "dataset_id", F.lower(F.trim("task")).alias("_task"), F.col("n_features").alias("_d")
    ))
    rows = sparse_examples.select("example_id", "dataset_id", "label", "features").distinct()
    j = rows.join(cat, "dataset_id", "left")
    ok = F.col("_d").isNotNull() & F.col("label").isNotNull() & well_formed(F.col("features"), F.col("_d"))
    label = F.when((F.col("_task") == "binary") & (F.col("label") == -1.0), F.lit(0.0)).otherwise(F.col("label"))
    valid = j.where(ok).select(
        F.col("example_id").alias("id"), "dataset_id", label.cast("double").alias("label"), "_task",
        F.col("features.indices").alias("indices"), F.col("features.values").alias("values"),
    )
    rejected = j.where(~ok).select("example_id", "dataset_id")
    return valid, rejected


def sparse_margin(indices: Column, values: Column, weight_of_index) -> Column:
    """``Σ w(idx)·val`` with ``w`` given as a Column function of the index."""
    return F.aggregate(
        F.zip_with(indices, values, lambda i, v: weight_of_index(i) * v), F.lit(0.0), lambda acc, t: acc + t
    )


def task_terms(task: Column, m: Column, y: Column) -> tuple[Column, Column]:
    """Logistic loss for binary rows, squared loss for regression rows."""
    lo_l = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - y * m
    r_l = F.lit(1.0) / (F.lit(1.0) + F.exp(-m)) - y
    lo_s = (m - y) * (m - y) / F.lit(2.0)
    r_s = m - y
    return F.when(task == "binary", lo_l).otherwise(lo_s), F.when(task == "binary", r_l).otherwise(r_s)


def formula_gradient(valid: DataFrame, weight_of_index) -> DataFrame:
    """Per dataset and index: Σ r·val at weights given by a formula of the index; non-zero sums only."""
    m = sparse_margin(F.col("indices"), F.col("values"), weight_of_index)
    scored = valid.select("dataset_id", "_task", "label", "indices", "values", m.alias("_m"))
    _, r = task_terms(F.col("_task"), F.col("_m"), F.col("label"))
    ent = scored.select("dataset_id", r.alias("_r"), F.explode(F.arrays_zip("indices", "values")).alias("_e"))
    g = ent.groupBy("dataset_id", F.col("_e.indices").alias("feature_idx")).agg(
        F.sum(F.col("_r") * F.col("_e.values")).alias("gradient_sum")
    )
    return g.where(F.col("gradient_sum") != 0.0).select("dataset_id", F.col("feature_idx").cast("int"), "gradient_sum")


@dataclass
class SparseFit:
    weights: DataFrame
    history: list[tuple[int, int, float]] = field(default_factory=list)


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _terms(loss: str | None, task: Column, m: Column, y: Column) -> tuple[Column, Column]:
    if loss is None:
        return task_terms(task, m, y)
    from gradshard.functions.losses import get_loss

    return get_loss(loss).columns(m, y)


class Objective(NamedTuple):
    """What a run minimises; `loss=None` is logistic for binary and squared for regression datasets."""

    loss: str | None = None
    penalty: str = "none"
    reg_param: float = 0.0


def _by_run(values: list[Column]) -> Column:
    """The value of the row's run."""
    if len(values) == 1:
        return values[0]
    return F.coalesce(*[F.when(F.col("run") == i, v) for i, v in enumerate(values)])


def _run_terms(objectives: list[Objective]) -> tuple[Column, Column]:
    terms = [_terms(o.loss, F.col("_task"), F.col("_m"), F.col("label")) for o in objectives]
    return _by_run([lo for lo, _ in terms]), _by_run([r for _, r in terms])


def _penalty_sums(w: DataFrame, keys: list[str], objectives: list[Objective]) -> dict:
    if all(o.penalty == "none" or o.reg_param == 0.0 for o in objectives):
        return {}
    size = {"none": F.lit(0.0), "l1": F.abs("w"), "l2": F.col("w") * F.col("w") / 2}
    term = _by_run([F.lit(float(o.reg_param)) * size[o.penalty] for o in objectives])
    return {tuple(r[k] for k in keys): r["s"] for r in w.groupBy(*keys).agg(F.sum(term).alias("s")).collect()}


def _stepped(w: Column, g: Column, eta: float, penalty: str, lam: float) -> Column:
    e = F.lit(eta)
    if penalty == "l2":
        return (F.lit(1.0) - e * F.lit(lam)) * w - e * g
    if penalty == "l1":
        v = w - e * g
        return F.signum(v) * F.greatest(F.abs(v) - e * F.lit(lam), F.lit(0.0))
    return w - e * g


def train_sparse(
    valid: DataFrame,
    rounds: int,
    step_size: float = 1.0,
    trainer: str = "sync",
    num_shards: int = 1,
    local_steps: int = 1,
    loss: str | None = None,
    penalty: str = "none",
    reg_param: float = 0.0,
    batch_size: int = 20,
) -> SparseFit:
    """Sync, local or tiny-batch descent (fraction 1, start 0) per sparse dataset.

    ``sync`` steps with ``eta = alpha/sqrt(i)`` on Σ r·x / n; ``local`` gives
    every non-empty shard K steps with ``eta = alpha/sqrt((i-1)+T+j)`` on
    Σ_shard r·x / (n/P') and averages the shard models.  ``tiny_batch`` (no
    penalty or L2) uses that a batch model after K steps from ``w`` with a
    fixed batch gradient is linear in it, so the mean over batches and shards
    is one weighted sum per index: ``Σ r·x / (batch rows · batches of the
    shard)`` averaged over shards.  ``loss=None`` uses logistic loss for
    binary and squared loss for regression datasets.
    """
    objectives = [Objective(loss, penalty, reg_param)]
    return train_sparse_together(valid, objectives, rounds, step_size, trainer, num_shards, local_steps, batch_size)[0]


def train_sparse_together(
    valid: DataFrame,
    objectives: list[Objective],
    rounds: int,
    step_size: float = 1.0,
    trainer: str = "sync",
    num_shards: int = 1,
    local_steps: int = 1,
    batch_size: int = 20,
) -> list[SparseFit]:
    """One fit for each objective, as `train_sparse` makes it; a round is one set of jobs for all of them."""
    if trainer == "tiny_batch":
        return _train_sparse_tiny(valid, objectives, rounds, step_size, num_shards, local_steps, batch_size)
    spark = valid.sparkSession
    nparts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    p = num_shards if trainer == "local" else 1
    base = valid.select("dataset_id", "id", "_task", "label", "indices", "values", shard_of(F.col("id"), p).alias("shard"))
    base = base.repartition(nparts, "dataset_id", "id")
    rows = _cut(base.select("dataset_id", "id", "shard", "_task", "label")).persist(StorageLevel.MEMORY_AND_DISK)
    entries = _cut(
        base.select("dataset_id", "id", "shard", F.explode(F.arrays_zip("indices", "values")).alias("_e")).select(
            "dataset_id", "id", "shard", F.col("_e.indices").alias("idx"), F.col("_e.values").alias("val")
        )
    ).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {(r["dataset_id"], r["shard"]): r["n"] for r in rows.groupBy("dataset_id", "shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = {}
    shards: dict[int, int] = {}
    for (ds, _), c in counts.items():
        n[ds] = n.get(ds, 0) + c
        shards[ds] = shards.get(ds, 0) + 1
    denom = F.broadcast(spark.createDataFrame(
        [(int(ds), int(sh), float(n[ds] / shards[ds] if trainer == "local" else n[ds]), int(shards[ds]))
         for (ds, sh) in counts], "dataset_id bigint, shard int, _c double, _p int"
    ))
    # Weights are non-zero only at indices present in the data: a proven bound on the weight table.
    bound = entries.select("dataset_id", "shard", "idx").distinct().count() * len(objectives)
    shard_list = F.broadcast(denom.select("dataset_id", "shard"))
    w_df = spark.createDataFrame([], "run int, dataset_id bigint, idx int, w double")
    history: dict[int, list[tuple[int, int, float]]] = {k: [] for k in range(len(objectives))}
    run_rows = _rows_of_runs(rows, objectives)
    steps = local_steps if trainer == "local" else 1
    try:
        for i in range(1, rounds + 1):
            terms: dict[tuple[int, int], list[float]] = {}
            # Every non-empty shard starts the round from the shared model.
            shard_w = w_df.join(shard_list, "dataset_id").select("run", "dataset_id", "shard", "idx", "w")
            for j in range(1, steps + 1):
                t = (i - 1) + rounds + j if trainer == "local" else i
                eta = step_size / (t ** 0.5)
                wt = F.broadcast(shard_w) if bound <= BROADCAST_WEIGHT_ROWS else shard_w
                margins = entries.join(wt, ["dataset_id", "shard", "idx"]).groupBy("run", "dataset_id", "id").agg(
                    F.sum(F.col("w") * F.col("val")).alias("_m")
                )
                scored = run_rows.join(margins, ["run", "dataset_id", "id"], "left").withColumn("_m", F.coalesce("_m", F.lit(0.0)))
                lo, r = _run_terms(objectives)
                scored = scored.select("run", "dataset_id", "id", "shard", lo.alias("_lo"), r.alias("_r")).persist()
                pen = _penalty_sums(shard_w, ["run", "dataset_id", "shard"], objectives)
                grad = entries.join(scored.select("run", "dataset_id", "id", "_r"), ["dataset_id", "id"]).groupBy(
                    "run", "dataset_id", "shard", "idx"
                ).agg(F.sum(F.col("_r") * F.col("val")).alias("_g"))
                for row in scored.groupBy("run", "dataset_id", "shard").agg(F.sum("_lo").alias("l")).collect():
                    k, ds, sh = row["run"], row["dataset_id"], row["shard"]
                    c = n[ds] / shards[ds] if trainer == "local" else n[ds]
                    terms.setdefault((k, ds), []).append(row["l"] / c + pen.get((k, ds, sh), 0.0))
                upd = shard_w.join(grad, ["run", "dataset_id", "shard", "idx"], "full_outer").join(denom, ["dataset_id", "shard"])
                w, g = F.coalesce("w", F.lit(0.0)), F.coalesce("_g", F.lit(0.0)) / F.col("_c")
                new_w = _by_run([_stepped(w, g, eta, o.penalty, o.reg_param) for o in objectives])
                shard_w = _cut(upd.select("run", "dataset_id", "shard", "idx", new_w.alias("w")).where(F.col("w") != 0.0))
                scored.unpersist()
            for (k, ds), vals in sorted(terms.items()):
                history[k].append((ds, i, sum(vals) / len(vals)))
            if trainer == "local":
                averaged = shard_w.join(denom.select("dataset_id", "shard", "_p"), ["dataset_id", "shard"]).groupBy(
                    "run", "dataset_id", "idx"
                ).agg((F.sum("w") / F.first("_p")).alias("w"))
                w_df = _cut(averaged.where(F.col("w") != 0.0))
            else:
                w_df = shard_w.drop("shard")
        return _fits(w_df, history)
    finally:
        rows.unpersist()
        entries.unpersist()


def _rows_of_runs(rows: DataFrame, objectives: list[Objective]) -> DataFrame:
    """The rows once for each run; only the runs' margins are kept, not these copies."""
    return rows.select("*", F.explode(F.array(*[F.lit(k) for k in range(len(objectives))])).alias("run"))


def _fits(weights: DataFrame, history: dict[int, list[tuple[int, int, float]]]) -> list[SparseFit]:
    return [SparseFit(weights.where(F.col("run") == k).drop("run"), losses) for k, losses in history.items()]


def _train_sparse_tiny(valid, objectives, rounds, step_size, num_shards, local_steps, batch_size) -> list[SparseFit]:
    from gradshard.operators.sharding import number_batches

    if any(o.penalty == "l1" and o.reg_param > 0 for o in objectives):
        raise ValueError("sparse tiny-batch training supports no penalty or L2")
    spark = valid.sparkSession
    nparts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = valid.select("dataset_id", "id", "_task", "label", "indices", "values", shard_of(F.col("id"), num_shards).alias("shard"))
    batched = number_batches(base, ["dataset_id", "shard"], batch_size)
    sizes = batched.groupBy("dataset_id", "shard", "batch").agg(F.count(F.lit(1)).alias("_nb"))
    per_shard = sizes.groupBy("dataset_id", "shard").agg(F.count(F.lit(1)).alias("_batches"))
    # Each row carries 1 / (rows of its batch · batches of its shard): its weight in the shard's batch mean.
    weighted = batched.join(sizes, ["dataset_id", "shard", "batch"]).join(F.broadcast(per_shard), ["dataset_id", "shard"])
    weighted = weighted.select(
        "dataset_id", "id", "shard", "_task", "label", "indices", "values",
        (F.lit(1.0) / (F.col("_nb") * F.col("_batches"))).alias("_a"),
    ).repartition(nparts, "dataset_id", "id")
    rows = _cut(weighted.select("dataset_id", "id", "shard", "_task", "label", "_a")).persist(StorageLevel.MEMORY_AND_DISK)
    entries = _cut(
        weighted.select("dataset_id", "id", F.explode(F.arrays_zip("indices", "values")).alias("_e")).select(
            "dataset_id", "id", F.col("_e.indices").alias("idx"), F.col("_e.values").alias("val")
        )
    ).persist(StorageLevel.MEMORY_AND_DISK)
    used = {r["dataset_id"]: r["p"] for r in per_shard.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("p")).collect()}
    used_df = F.broadcast(spark.createDataFrame([(int(k), float(v)) for k, v in used.items()], "dataset_id bigint, _p double"))
    w_df = spark.createDataFrame([], "run int, dataset_id bigint, idx int, w double")
    history: dict[int, list[tuple[int, int, float]]] = {k: [] for k in range(len(objectives))}
    run_rows = _rows_of_runs(rows, objectives)
    bound = entries.select("dataset_id", "idx").distinct().count() * len(objectives)
    try:
        for i in range(1, rounds + 1):
            eta = step_size / ((i * rounds) ** 0.5)
            keeps = [1.0 - eta * o.reg_param if o.penalty == "l2" else 1.0 for o in objectives]
            shrink = _by_run([F.lit(a ** local_steps) for a in keeps])
            scale = _by_run([F.lit(eta * sum(a ** j for j in range(local_steps))) for a in keeps])
            wt = F.broadcast(w_df) if bound <= BROADCAST_WEIGHT_ROWS else w_df
            margins = entries.join(wt, ["dataset_id", "idx"]).groupBy("run", "dataset_id", "id").agg(
                F.sum(F.col("w") * F.col("val")).alias("_m")
            )
            scored = run_rows.join(margins, ["run", "dataset_id", "id"], "left").withColumn("_m", F.coalesce("_m", F.lit(0.0)))
            lo, r = _run_terms(objectives)
            scored = scored.select("run", "dataset_id", "id", (lo * F.col("_a")).alias("_lo"), (r * F.col("_a")).alias("_r")).persist()
            pen = _penalty_sums(w_df, ["run", "dataset_id"], objectives)
            for row in scored.groupBy("run", "dataset_id").agg(F.sum("_lo").alias("l")).collect():
                k, ds = row["run"], row["dataset_id"]
                history[k].append((ds, i, row["l"] / used[ds] + pen.get((k, ds), 0.0)))
            grad = entries.join(scored.select("run", "dataset_id", "id", "_r"), ["dataset_id", "id"]).groupBy("run", "dataset_id", "idx").agg(
                F.sum(F.col("_r") * F.col("val")).alias("_g")
            )
            upd = w_df.join(grad, ["run", "dataset_id", "idx"], "full_outer").join(used_df, "dataset_id")
            new_w = shrink * F.coalesce("w", F.lit(0.0)) - scale * F.coalesce("_g", F.lit(0.0)) / F.col("_p")
            w_df = _cut(upd.select("run", "dataset_id", "idx", new_w.alias("w")).where(F.col("w") != 0.0))
            scored.unpersist()
        return _fits(w_df, history)
    finally:
        rows.unpersist()
        entries.unpersist()


def sparse_margins(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """The rows with their margin `m` at weights (dataset_id, feature_idx, weight); indices without a weight count 0."""
    entry = F.explode(F.arrays_zip("indices", "values")).alias("e")
    entries = rows.select("dataset_id", "id", entry).select("dataset_id", "id", F.col("e.indices").alias("feature_idx"), F.col("e.values").alias("value"))
    sums = entries.join(weights, ["dataset_id", "feature_idx"]).groupBy("dataset_id", "id").agg(F.sum(F.col("weight") * F.col("value")).alias("m"))
    return rows.join(sums, ["dataset_id", "id"], "left").withColumn("m", F.coalesce("m", F.lit(0.0)))


def sparse_objective(valid: DataFrame, weights: DataFrame, loss: str | None, penalty: str, reg_param: float) -> dict:
    """Per dataset: mean loss over all rows at ``weights`` plus the penalty there."""
    ent = valid.select("dataset_id", "id", F.explode(F.arrays_zip("indices", "values")).alias("_e")).select(
        "dataset_id", "id", F.col("_e.indices").alias("idx"), F.col("_e.values").alias("val")
    )
    margins = ent.join(weights, ["dataset_id", "idx"]).groupBy("dataset_id", "id").agg(F.sum(F.col("w") * F.col("val")).alias("_m"))
    scored = valid.select("dataset_id", "id", "_task", "label").join(margins, ["dataset_id", "id"], "left").withColumn(
        "_m", F.coalesce("_m", F.lit(0.0))
    )
    lo, _ = _terms(loss, F.col("_task"), F.col("_m"), F.col("label"))
    pen = _penalty_sums(weights, ["dataset_id"], [Objective(loss, penalty, reg_param)])
    return {r["dataset_id"]: r["l"] + pen.get((r["dataset_id"],), 0.0)
            for r in scored.groupBy("dataset_id").agg(F.avg(lo).alias("l")).collect()}


# Reference SQL (DuckDB): sparse gradient sums at w_k = 0.001·(k mod 7) − 0.003 over well-formed rows.
SPARSE_GRADIENT_SQL = """
WITH r AS (SELECT DISTINCT example_id, dataset_id, label, features FROM sparse_examples),
j AS (
  SELECT r.*, lower(trim(d.task)) AS task, d.n_features FROM r JOIN datasets d USING (dataset_id) WHERE d.is_sparse
),
ok AS (
  SELECT example_id, dataset_id, task,
         CASE WHEN task = 'binary' AND label = -1 THEN 0.0 ELSE label END AS y,
         features.indices AS idx, features."values" AS val
  FROM j
  WHERE label IS NOT NULL AND features IS NOT NULL AND features.size IS NOT NULL AND features.size = n_features
    AND features.indices IS NOT NULL AND features."values" IS NOT NULL
    AND len(features."values") = len(features.indices)
    AND list_sort(features.indices) = features.indices
    AND len(list_distinct(features.indices)) = len(features.indices)
    AND coalesce(list_bool_and(list_transform(features.indices, lambda i: i IS NOT NULL AND i >= 0 AND i < features.size)), true)
    AND coalesce(list_bool_and(list_transform(features."values", lambda v: v IS NOT NULL AND isfinite(v))), true)
),
m AS (
  SELECT *, coalesce(list_sum(list_transform(range(len(idx)), lambda p: (0.001 * (idx[p + 1] % 7) - 0.003) * val[p + 1])), 0.0) AS m
  FROM ok
),
t AS (
  SELECT *, CASE WHEN task = 'binary' THEN 1 / (1 + exp(-m)) - y ELSE m - y END AS r FROM m
),
g AS (
  SELECT dataset_id, idx[p + 1] AS feature_idx, sum(r * val[p + 1]) AS gradient_sum
  FROM t, range(len(idx)) AS s(p) GROUP BY ALL
)
SELECT dataset_id, CAST(feature_idx AS INTEGER) AS feature_idx, gradient_sum FROM g WHERE gradient_sum <> 0
"""
