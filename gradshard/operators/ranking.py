"""How well scores rank rows: exact rank statistics of many models at once.

Rows with equal scores are counted together first.  What lies below a score is a
running total over its model: every range of scores is summed by itself, and a
small table of range totals gives each range what lies below it, so that no
model's rows have to be in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradshard.operators.prepare import all_finite, finite
from gradshard.operators.scoring import margin
from gradshard.session import checkpoint_dir


def rank_statistics(scored: DataFrame, key: str) -> DataFrame:
    """Per key: positives, negatives, auc, best_cut and best_correct.

    scored: the key, label (0 or 1) and m.  auc is the share of (positive,
    negative) pairs in which the positive scores higher, equal scores counting
    half; null if a class is missing.  Calling class 1 from `best_cut` on gets
    most rows right (`best_correct`); of equally good cuts it is the largest.
    """
    spark = scored.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = scored.groupBy(key, "m").agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"))
    ranged = points.repartitionByRange(parts, key, "m").withColumn("range", F.spark_partition_id()).checkpoint()

    before = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(key)
    # one row per range of scores and key in it
    ranges = ranged.groupBy(key, "range").agg(F.sum("ones").alias("in_ones"), F.sum("zeros").alias("in_zeros")).select(
        key, "range",
        *(F.coalesce(F.sum(f"in_{c}").over(before), F.lit(0)).alias(f"before_{c}") for c in ("ones", "zeros")),
        *(F.sum(f"in_{c}").over(total).alias(f"all_{c}") for c in ("ones", "zeros")),
    )
    lower = Window.partitionBy(key, "range").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    below = [(F.coalesce(F.sum(c).over(lower), F.lit(0)) + F.col(f"before_{c}")).alias(f"below_{c}") for c in ("ones", "zeros")]
    placed = ranged.join(ranges, [key, "range"]).select(key, "m", "ones", "zeros", "all_ones", "all_zeros", *below)

    right = (F.col("all_ones") - F.col("below_ones") + F.col("below_zeros")).alias("right")
    wins = F.sum(F.col("ones").cast("double") * (F.col("below_zeros") + F.col("zeros") / 2))
    per_key = placed.groupBy(key).agg(F.sum("ones").alias("positives"), F.sum("zeros").alias("negatives"), wins.alias("wins"), F.max(F.struct(right, "m")).alias("best"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return per_key.select(key, "positives", "negatives", F.when(pairs > 0, F.col("wins") / pairs).alias("auc"), F.col("best.m").alias("best_cut"), F.col("best.right").alias("best_correct"))


def rank_models(clean: DataFrame, models: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rank statistics of every logistic and SVM model on the clean rows of its binary dataset.

    A model scores the rows that are as long as its weights; one with a null or
    non-finite weight or intercept scores none.  Models without scored rows are
    returned with zero counts.
    """
    named = lambda c: F.lower(F.trim(c))
    binary = datasets.where(named("task") == "binary").select("dataset_id")
    judged = models.where(named("kind").isin("logistic", "svm")).join(F.broadcast(binary), "dataset_id", "left_semi").select("model_id", "dataset_id", "weights", "intercept")
    sound = judged.where(all_finite(F.col("weights")) & finite(F.col("intercept")))
    # the registry holds one row per fitted model
    rows = clean.join(F.broadcast(sound), "dataset_id").where(F.size("features") == F.size("weights"))
    scored = rows.select("model_id", "label", margin(F.col("weights"), F.col("intercept"), F.col("features")).alias("m"))
    found = judged.select("model_id", "dataset_id").join(rank_statistics(scored, "model_id"), "model_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select("model_id", "dataset_id", count("positives"), count("negatives"), "auc", "best_cut", count("best_correct"))
