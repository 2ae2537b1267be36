"""From raw labelled examples to one clean training table per dataset.

Raw deliveries repeat (exact copies), are re-delivered (same content, later
``ingested_at``) and corrected (same ``example_id``, new content, later
``ingested_at``).  Per ``example_id`` the row with the greatest
``ingested_at`` wins; if rows of different dataset, label or features share that
time the id is set aside as a ``conflict``.  The winner is valid when its dataset exists and
is dense, its label is finite and fits the dataset's coding ('01': 0/1,
'pm1': -1/+1 mapped to 0/1, 'real': any) and its features are a full-length
array of finite numbers.

Skew: copies of one id may be a large share of all rows, so copies are first
collapsed by a content-keyed aggregate that combines map-side, and the
winner is then picked per id by an ordered aggregate (no window, no join
back).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradshard.functions.hashing import content_hash

REASONS = ("conflict", "unknown_dataset", "bad_label", "bad_features")

CATALOG_BROADCAST_ROWS = 1_000_000


def finite(c: Column) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(arr: Column) -> Column:
    """True when an array is non-null and all its elements are finite."""
    return arr.isNotNull() & F.forall(arr, lambda x: finite(x))


def dataset_catalog(datasets: DataFrame) -> DataFrame:
    """The small catalog columns the preparation needs, marked for broadcast.

    The catalog holds one row per dataset; its size is checked before it is
    broadcast to every task.
    """
    cat = datasets.select(
        F.col("dataset_id").alias("_ds"),
        F.lower(F.trim("task")).alias("_task"),
        F.lower(F.trim("label_coding")).alias("_coding"),
        F.col("n_features").alias("_d"),
        F.col("is_sparse").alias("_sparse"),
    )
    return F.broadcast(cat)


def check_catalog_size(datasets: DataFrame) -> None:
    n = datasets.count()
    if n > CATALOG_BROADCAST_ROWS:
        raise ValueError(f"dataset catalog has {n} rows; too large to broadcast")


def latest_examples(examples: DataFrame) -> DataFrame:
    """One row per ``example_id``: the latest delivery, a conflict flag and raw row count.

    Latest deliveries that differ only in source or event_time are one delivery,
    with the least source and the earliest event_time.
    """
    content = ["dataset_id", "label", "features"]
    copies = examples.groupBy("example_id", "ingested_at", *content).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("source").alias("source"), F.min("event_time").alias("event_time")
    )
    h = content_hash(content, "features")
    ts = F.unix_micros("ingested_at")
    latest_first = lambda c: F.struct((-ts).alias("t"), c.alias("v"))
    staged = copies.select(
        "example_id",
        "_copies",
        F.struct(ts.alias("t"), h.alias("h")).alias("_hi"),
        latest_first(h).alias("_lo"),
        latest_first(F.col("source")).alias("_source"),
        latest_first(F.col("event_time")).alias("_event_time"),
        F.struct(*content).alias("_row"),
    )
    per_id = staged.groupBy("example_id").agg(
        F.sum("_copies").alias("raw_rows"),
        F.max("_hi").alias("_hi"),
        *(F.min(c).alias(c) for c in ("_lo", "_source", "_event_time")),
        F.max_by("_row", "_hi").alias("_row"),
    )
    return per_id.select(
        "example_id",
        "raw_rows",
        (F.col("_hi.h") != F.col("_lo.v")).alias("conflict"),
        F.col("_row.dataset_id").alias("dataset_id"),
        F.col("_row.label").alias("label"),
        F.col("_row.features").alias("features"),
        F.col("_source.v").alias("source"),
        F.col("_event_time.v").alias("event_time"),
    )


def classify_examples(examples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Latest row per example id with its validation ``reason`` ('ok' when clean).

    Columns: example_id, dataset_id, raw_rows, reason, label (in 0/1 coding for
    binary data), features, source and event_time.
    """
    return classify_latest(latest_examples(examples), dataset_catalog(datasets))


def classify_latest(latest: DataFrame, cat: DataFrame, keep: tuple[str, ...] = ("source", "event_time")) -> DataFrame:
    """Validation reason of already de-duplicated rows (see :func:`classify_examples`); `keep` names further columns."""
    j = latest.join(cat, latest["dataset_id"] == cat["_ds"], "left")
    coding = F.col("_coding")
    y = F.col("label")
    label_ok = finite(y) & (
        ((coding == "01") & y.isin(0.0, 1.0))
        | ((coding == "pm1") & y.isin(-1.0, 1.0))
        | (coding == "real")
    )
    feats_ok = (
        F.col("features").isNotNull()
        & (F.size("features") == F.col("_d"))
        & all_finite(F.col("features"))
    )
    reason = (
        F.when(F.col("conflict"), F.lit("conflict"))
        .when(F.col("_ds").isNull() | F.col("_sparse"), F.lit("unknown_dataset"))
        .when(~label_ok, F.lit("bad_label"))
        .when(~feats_ok, F.lit("bad_features"))
        .otherwise(F.lit("ok"))
    )
    mapped = F.when(coding == "pm1", F.when(y == -1.0, F.lit(0.0)).otherwise(F.lit(1.0))).otherwise(y)
    return j.select(
        "example_id",
        "dataset_id",
        "raw_rows",
        reason.alias("reason"),
        mapped.cast("double").alias("label"),
        "features",
        *(c for c in keep if c in latest.columns),
    )


def prepare_training_set(examples: DataFrame, datasets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw examples into the clean training table and the quarantine.

    Returns ``(clean, quarantine)``: clean has (id, dataset_id, label,
    features); quarantine has (example_id, reason) for every rejected id.
    """
    classified = classify_examples(examples, datasets)
    clean = classified.where(F.col("reason") == "ok").select(
        F.col("example_id").alias("id"), "dataset_id", "label", "features"
    )
    quarantine = classified.where(F.col("reason") != "ok").select("example_id", "reason")
    return clean, quarantine


def validation_summary(examples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset and reason: distinct example ids and the raw rows carrying them."""
    classified = classify_examples(examples, datasets)
    return classified.groupBy("dataset_id", "reason").agg(
        F.count(F.lit(1)).alias("examples"), F.sum("raw_rows").cast("bigint").alias("raw_rows")
    )


def labeled_table(clean: DataFrame, dataset_id: int) -> DataFrame:
    """Rows of one dataset shaped as (id, label, features)."""
    return clean.where(F.col("dataset_id") == F.lit(dataset_id)).select(
        "id", F.col("label").cast("double").alias("label"), F.col("features").cast("array<double>").alias("features")
    )


def add_intercept(rows: DataFrame, features: str = "features") -> DataFrame:
    """Prepend a constant 1.0 so that weight 0 acts as the intercept."""
    return rows.withColumn(features, F.concat(F.array(F.lit(1.0)), F.col(features)))


# Reference SQL (DuckDB) for the clean training table: latest delivery per id,
# ties of different content rejected, then the dataset, label and feature rules.
CLEAN_EXAMPLES_SQL = """
WITH top AS (
  SELECT * FROM examples
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY example_id)
), per AS (
  SELECT example_id,
         count(DISTINCT struct_pack(d := dataset_id, l := label, f := features)) AS variants,
         any_value(dataset_id) AS dataset_id, any_value(label) AS label, any_value(features) AS features
  FROM top GROUP BY example_id
), cls AS (
  SELECT p.*, d.dataset_id AS ds, d.is_sparse, lower(trim(d.label_coding)) AS coding, d.n_features,
    CASE
      WHEN p.variants > 1 THEN 'conflict'
      WHEN d.dataset_id IS NULL OR d.is_sparse THEN 'unknown_dataset'
      WHEN p.label IS NULL OR NOT isfinite(p.label)
        OR NOT ((lower(trim(d.label_coding)) = '01' AND p.label IN (0, 1))
             OR (lower(trim(d.label_coding)) = 'pm1' AND p.label IN (-1, 1))
             OR lower(trim(d.label_coding)) = 'real') THEN 'bad_label'
      WHEN p.features IS NULL OR len(p.features) <> d.n_features
        OR NOT list_bool_and(list_transform(p.features, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'bad_features'
      ELSE 'ok'
    END AS reason
  FROM per p LEFT JOIN datasets d ON p.dataset_id = d.dataset_id
)
SELECT example_id AS id, dataset_id,
       CASE WHEN coding = 'pm1' THEN CASE WHEN label = -1 THEN 0.0 ELSE 1.0 END ELSE label END AS label,
       features
FROM cls WHERE reason = 'ok'
"""

# Reference SQL (DuckDB): rejected and clean example ids per dataset and reason.
VALIDATION_SUMMARY_SQL = CLEAN_EXAMPLES_SQL.split("SELECT example_id AS id")[0] + """
, raw AS (SELECT example_id, count(*) AS n FROM examples GROUP BY example_id)
SELECT c.dataset_id, c.reason, count(*) AS examples, sum(r.n) AS raw_rows
FROM cls c JOIN raw r USING (example_id)
GROUP BY c.dataset_id, c.reason
"""


# Reference SQL (DuckDB): clean rows with a leading 1.0 feature.
ADD_INTERCEPT_SQL = f"""
WITH clean AS ({CLEAN_EXAMPLES_SQL})
SELECT id, dataset_id, label, list_prepend(1.0, features) AS features FROM clean
"""

# Reference SQL (DuckDB): clean rows of dataset 1001 as (id, label, features).
LABELED_TABLE_SQL = f"""
WITH clean AS ({CLEAN_EXAMPLES_SQL})
SELECT id, label, features FROM clean WHERE dataset_id = 1001
"""
