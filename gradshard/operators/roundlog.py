"""Per-round training logs: de-duplication, tails, convergence and compaction.

Logs repeat (exact copies), restarted runs log a stretch of rounds again
later with the same values, rounds go missing, and losses may be null, NaN
or infinite.  Per (run_key, round) the row with the latest ``logged_at``
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradshard.operators.scoring import top_rounds
from gradshard.operators.sharding import row_numbers

VALUES = ["trainer", "loss", "penalty"]


def latest_rounds(log: DataFrame) -> DataFrame:
    """One row per (run_key, round): the latest logged values.

    Of rows with an equal ``logged_at`` the first to arrive counts, then the
    one with the smaller ``log_id``, so the choice never depends on row order.
    """
    order = F.struct(F.col("logged_at"), (-F.unix_micros("arrived_at")).alias("a"), (-F.col("log_id")).alias("i"))
    per = log.groupBy("run_key", "round").agg(
        F.max(order).alias("_o"), *[F.max_by(v, order).alias(v) for v in VALUES]
    )
    return per.select("run_key", "round", "trainer", "loss", "penalty", F.col("_o.logged_at").alias("logged_at"))


def loss_tail(log: DataFrame, k: int = 10) -> DataFrame:
    """The last k logged rounds of every run: run_key, round, loss, rank (1 = highest round)."""
    return top_rounds(latest_rounds(log), k).select("run_key", "round", "loss", F.col("rank").cast("int").alias("rank"))


def convergence_report(log: DataFrame, burn_in: int = 10) -> DataFrame:
    """Per run, over rounds after the burn-in with a loss: net change and share of improving steps.

    Consecutive kept rounds are paired through a distributed rank of the
    rounds of each run and an equi-join on (run, rank), so a very long run is
    spread over many tasks rather than sorted inside one.
    """
    rows = latest_rounds(log).where((F.col("round") > burn_in) & F.col("loss").isNotNull())
    ranked = row_numbers(rows.select("run_key", "trainer", "round", "loss"), ["run_key"], ["round"], "_pos")
    nxt = ranked.select("run_key", (F.col("_pos") - 1).alias("_pos"), F.col("loss").alias("_next"))
    pairs = ranked.join(nxt, ["run_key", "_pos"]).groupBy("run_key").agg(
        F.count(F.lit(1)).alias("_steps"),
        F.sum(F.when(F.col("_next") < F.col("loss"), 1).otherwise(0)).alias("_better"),
    )
    bad = F.isnan("loss") | (F.abs("loss") == F.lit(float("inf")))
    per = ranked.groupBy("run_key").agg(
        F.max_by("trainer", "round").alias("trainer"),
        F.min_by("loss", "round").alias("first_loss"),
        F.max_by("loss", "round").alias("last_loss"),
        F.max(bad.cast("int")).alias("_bad"),
    ).join(pairs, "run_key")
    steps = F.col("_steps")
    return per.select(
        "run_key", "trainer", "first_loss", "last_loss",
        (F.col("last_loss") - F.col("first_loss")).alias("net_change"),
        steps.cast("int").alias("steps"),
        (F.col("_better") / steps).alias("improved_share"),
        ((F.col("last_loss") - F.col("first_loss") < 0) & (F.col("_better") / steps > 0.8)).alias("passed"),
        (F.col("_bad") == 1).alias("diverged"),
    )


def merge_round_logs(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one batch of logs into the compacted history keyed by (run_key, round).

    A later ``logged_at`` replaces the stored row; an equal or earlier one
    changes nothing, so re-merging a batch is a no-op and the result does not
    depend on where batches are cut.
    """
    new = latest_rounds(batch).withColumn("_stored", F.lit(0))
    if history is not None:
        old = history.select("run_key", "round", "trainer", "loss", "penalty", "logged_at").withColumn("_stored", F.lit(1))
        new = new.unionByName(old)
    h = F.xxhash64("trainer", "loss", "penalty")
    order = F.struct(F.col("logged_at"), F.col("_stored"), h.alias("h"))
    per = new.groupBy("run_key", "round").agg(
        F.max(order).alias("_o"), *[F.max_by(v, order).alias(v) for v in VALUES]
    )
    return per.select(
        "run_key", "round", "trainer", "loss", "penalty",
        (F.col("loss") + F.col("penalty")).alias("objective"),
        F.col("_o.logged_at").alias("logged_at"),
    )


# Reference SQL (DuckDB): the last ten logged rounds of every run.
LOSS_TAIL_SQL = """
WITH latest AS (
  SELECT * FROM round_log
  QUALIFY row_number() OVER (PARTITION BY run_key, round ORDER BY logged_at DESC) = 1
)
SELECT run_key, round, loss, CAST(rank AS INTEGER) AS rank FROM (
  SELECT run_key, round, loss, row_number() OVER (PARTITION BY run_key ORDER BY round DESC) AS rank FROM latest
) WHERE rank <= 10
"""


# Reference SQL (DuckDB): convergence after a ten-round burn-in, per run.
CONVERGENCE_SQL = """
WITH latest AS (
  SELECT * FROM round_log
  QUALIFY row_number() OVER (PARTITION BY run_key, round ORDER BY logged_at DESC) = 1
), kept AS (
  SELECT run_key, trainer, round, loss, lag(loss) OVER (PARTITION BY run_key ORDER BY round) AS prev
  FROM latest WHERE round > 10 AND loss IS NOT NULL
), per AS (
  SELECT run_key, arg_max(trainer, round) AS trainer, arg_min(loss, round) AS first_loss, arg_max(loss, round) AS last_loss,
         count(*) - 1 AS steps, sum(CASE WHEN prev IS NOT NULL AND loss < prev THEN 1 ELSE 0 END) AS better,
         bool_or(isnan(loss) OR isinf(loss)) AS diverged
  FROM kept GROUP BY run_key
)
SELECT run_key, trainer, first_loss, last_loss, last_loss - first_loss AS net_change, CAST(steps AS INTEGER) AS steps,
       better / steps AS improved_share, (last_loss - first_loss < 0 AND better / steps > 0.8) AS passed, diverged
FROM per WHERE steps >= 1
"""


# Reference SQL (DuckDB): compacted history, one row per run and round with its latest values.
COMPACT_HISTORY_SQL = """
SELECT run_key, round, trainer, loss, penalty, loss + penalty AS objective, logged_at FROM round_log
QUALIFY row_number() OVER (PARTITION BY run_key, round ORDER BY logged_at DESC) = 1
"""

# Reference SQL (DuckDB): per-run state over the compacted history.
RUN_STATE_SQL = f"""
WITH h AS ({COMPACT_HISTORY_SQL})
SELECT run_key, arg_max(trainer, round) AS trainer, CAST(count(*) AS INTEGER) AS rounds_seen, max(round) AS last_round,
       arg_max_null(loss, round) AS last_loss,
       min(CASE WHEN loss IS NOT NULL AND NOT isnan(loss) AND NOT isinf(loss) THEN loss END) AS best_loss,
       coalesce(bool_or(isnan(loss) OR isinf(loss)), false) AS diverged, max(logged_at) AS last_logged_at
FROM h GROUP BY run_key
"""
