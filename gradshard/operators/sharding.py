"""Shards, samples and tiny batches: the row groupings the trainers use.

All assignments depend only on the row id and the parameters, never on file
layout, partitioning or core count:

* shard = ``pmod(id, P)``;
* a row is in round ``i``'s sample when ``u(salt:i, id) <= f`` (and
  ``u(salt:i:j, id) <= f`` for local step ``j``), with ``u`` from
  :mod:`gradshard.functions.hashing`;
* tiny batch = ``floor((position - 1) / B)`` where position is the 1-based rank
  of the row by id inside its shard.

The position is a distributed rank: rows are range-partitioned on
(group, shard, id), each task numbers its rows locally, and a small table of
per-partition counts (one row per partition and group) supplies each
partition's offset.  A hot shard is therefore spread over many tasks instead
of being sorted inside one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradshard.functions.hashing import uniform
from gradshard.session import checkpoint_dir


#: Most (partition, group) counts that are broadcast to number rows.
BROADCAST_GROUPS = 500_000


def shard_of(row_id: Column, num_shards: Column | int) -> Column:
    """``pmod(id, P)`` as int."""
    p = F.lit(num_shards) if isinstance(num_shards, int) else num_shards
    return F.pmod(row_id, p.cast("bigint")).cast("int")


def assign_shards(rows: DataFrame, num_shards: int = 2, id_col: str = "id") -> DataFrame:
    """Add ``shard = pmod(id, P)``."""
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    return rows.withColumn("shard", shard_of(F.col(id_col), num_shards))


def in_sample(salt: Column, fraction: Column, row_id: Column) -> Column:
    """Bernoulli keep flag ``u(salt, id) <= f``; ``f >= 1`` keeps every row without hashing."""
    return (fraction >= F.lit(1.0)) | (uniform(salt, row_id) <= fraction)


def minibatch_sample(rows: DataFrame, fraction: float, rounds: int, salt: str = "42") -> DataFrame:
    """Rows drawn into each round's mini-batch: (dataset_id, round, id).

    One row per round and kept row; the rounds are generated per row, so the
    work is one pass over the rows with no join.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    j = rows.select("dataset_id", "id", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"))
    salt_col = F.concat(F.lit(f"{salt}:"), F.col("round").cast("string"))
    return j.where(in_sample(salt_col, F.lit(fraction), F.col("id"))).select("dataset_id", "round", "id")


def shard_sample(
    rows: DataFrame,
    num_shards: int,
    fraction: float,
    rounds: int,
    local_steps: int,
    salt: str = "42",
    tiny_batch: bool = False,
) -> DataFrame:
    """Per round ``i`` and local step ``j``, the rows each shard trains on.

    Columns (dataset_id, shard, round, step, id).  For the tiny-batch trainer
    the step is left out of the salt and reported as 1.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    steps = 1 if tiny_batch else local_steps
    j = rows.select(
        "dataset_id",
        "id",
        F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    if tiny_batch:
        salt_col = F.concat(F.lit(f"{salt}:"), F.col("round").cast("string"))
    else:
        salt_col = F.concat(F.lit(f"{salt}:"), F.col("round").cast("string"), F.lit(":"), F.col("step").cast("string"))
    return j.where(in_sample(salt_col, F.lit(fraction), F.col("id"))).select(
        "dataset_id", shard_of(F.col("id"), num_shards).alias("shard"), "round", "step", "id"
    )


def number_batches(
    rows: DataFrame,
    keys: Sequence[str],
    batch_size: Column | int,
    order_col: str | Sequence[str] = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``batch = floor((position - 1) / B)``, position being the rank by ``order_col`` within ``keys``.

    Exact and deterministic; see the module note on how the rank is computed
    without gathering a group into one task.  The result is checkpointed to the
    session's reliable checkpoint folder, so the positions never change when a
    lost partition is recomputed.
    """
    spark = rows.sparkSession
    keys = list(keys)
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    nparts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(nparts, *keys, *order).sortWithinPartitions(*keys, *order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    tagged = tagged.persist()
    firsts = tagged.groupBy("_pid", *keys).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per (partition, group) present in it: at most partitions + groups rows.
    offsets = firsts.select(
        "_pid", *keys, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before")
    )
    b = F.lit(batch_size) if isinstance(batch_size, int) else batch_size
    pos0 = F.col("_mono") - F.col("_first") + F.col("_before")
    # groups can be as many as the data has runs or shards, so their table is only broadcast while it is small
    few = offsets.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    out = tagged.join(F.broadcast(offsets) if few else offsets.hint("shuffle_hash"), ["_pid", *keys]).withColumn(
        "batch", F.floor(pos0 / b.cast("bigint")).cast("bigint")
    )
    checkpoint_dir(spark)
    result = out.drop("_pid", "_mono", "_first", "_before").checkpoint(eager=True)
    tagged.unpersist()
    return result


def tiny_batches(rows: DataFrame, num_shards: int = 2, batch_size: int = 20) -> DataFrame:
    """(dataset_id, shard, batch, id) for every row: consecutive batches of B rows by id per shard."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    sharded = assign_shards(rows.select("dataset_id", "id"), num_shards)
    return number_batches(sharded, ["dataset_id", "shard"], batch_size).select("dataset_id", "shard", "batch", "id")


def batch_sizes(rows: DataFrame, num_shards: int = 2, fraction: float = 1.0) -> DataFrame:
    """Rows per non-empty shard and the batch sizes each trainer divides by.

    ``expected_global = n·f`` (sync) and ``expected_shard = n·f / P_used``
    (local), ``P_used`` being the dataset's non-empty shards.
    """
    per_shard = assign_shards(rows.select("dataset_id", "id"), num_shards).groupBy("dataset_id", "shard").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("dataset_id")
    # per_shard holds one row per dataset and shard, so this window is small.
    return per_shard.select(
        "dataset_id",
        "shard",
        "rows",
        F.sum("rows").over(w).cast("bigint").alias("dataset_rows"),
        F.count(F.lit(1)).over(w).alias("_p_used"),
    ).select(
        "dataset_id",
        "shard",
        "rows",
        "dataset_rows",
        (F.col("dataset_rows") * F.lit(float(fraction))).alias("expected_global"),
        (F.col("dataset_rows") * F.lit(float(fraction)) / F.col("_p_used")).alias("expected_shard"),
    )


def row_numbers(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Add the 1-based rank of each row by ``order`` within ``keys`` (distributed, exact)."""
    return number_batches(rows, keys, 1, order).withColumn(name, F.col("batch") + 1).drop("batch")


# Reference SQL (DuckDB): tiny batches of 20 rows per shard (P = 2) of the clean rows.
def tiny_batches_sql(clean_sql: str) -> str:
    return f"""
WITH clean AS ({clean_sql})
SELECT dataset_id, CAST(id % 2 AS INTEGER) AS shard,
       CAST((row_number() OVER (PARTITION BY dataset_id, id % 2 ORDER BY id) - 1) // 20 AS BIGINT) AS batch, id
FROM clean
"""


# Reference SQL (DuckDB): the draw u(salt, id) and the per-round mini-batch (fraction 0.5, 3 rounds, salt 42).
def uniform_sql(salt_expr: str, id_expr: str) -> str:
    return f"((('0x' || substr(md5({salt_expr} || ':' || CAST({id_expr} AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296)"


def minibatch_sample_sql(clean_sql: str, fraction: float = 0.5, rounds: int = 3, salt: str = "42") -> str:
    return f"""
WITH clean AS ({clean_sql})
SELECT dataset_id, CAST(r AS INTEGER) AS round, id
FROM clean, range(1, {rounds} + 1) AS t(r)
WHERE {uniform_sql(f"'{salt}:' || CAST(r AS VARCHAR)", "id")} <= {fraction}
"""


# Reference SQL (DuckDB): rows per shard (P = 2) and the expected batch sizes (fraction 1).
def batch_sizes_sql(clean_sql: str) -> str:
    return f"""
WITH clean AS ({clean_sql}),
per AS (SELECT dataset_id, CAST(id % 2 AS INTEGER) AS shard, count(*) AS rows FROM clean GROUP BY ALL)
SELECT dataset_id, shard, rows, sum(rows) OVER (PARTITION BY dataset_id) AS dataset_rows,
       sum(rows) OVER (PARTITION BY dataset_id) * 1.0 AS expected_global,
       sum(rows) OVER (PARTITION BY dataset_id) * 1.0 / count(*) OVER (PARTITION BY dataset_id) AS expected_shard
FROM per
"""


# Reference SQL (DuckDB): shard of every clean row (P = 2).
def assign_shards_sql(clean_sql: str) -> str:
    return f"WITH clean AS ({clean_sql}) SELECT id, dataset_id, CAST(id % 2 AS INTEGER) AS shard FROM clean"


# Reference SQL (DuckDB): per-shard samples of the local trainer (P = 2, fraction 0.5, 2 rounds, 2 steps).
def shard_sample_sql(clean_sql: str, fraction: float = 0.5, rounds: int = 2, steps: int = 2, salt: str = "42") -> str:
    salt_expr = f"'{salt}:' || CAST(r AS VARCHAR) || ':' || CAST(j AS VARCHAR)"
    return f"""
WITH clean AS ({clean_sql})
SELECT dataset_id, CAST(id % 2 AS INTEGER) AS shard, CAST(r AS INTEGER) AS round, CAST(j AS INTEGER) AS step, id
FROM clean, range(1, {rounds} + 1) AS t(r), range(1, {steps} + 1) AS s(j)
WHERE {uniform_sql(salt_expr, "id")} <= {fraction}
"""
