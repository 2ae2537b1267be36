"""LIBSVM text: ``label idx:value ...`` lines into labelled sparse rows.

Rules: blank lines and lines starting with '#' are skipped; a trailing
comment from `` #``, trailing white space and carriage returns are removed;
tokens split on runs of spaces or tabs.  The label is a number, then pairs
``idx:value`` with 1-based integer indices in strictly ascending order and
finite values; ``qid:`` tokens are ignored.  Other lines are rejected.
Indices are returned 0-based; ``size`` is the largest index of the input.

Every text split is read in order, and a small table of per-split counts (one
row per file block) gives each split's offset in its file, so a large file is
never read by one task as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradshard.operators.prepare import finite
from gradshard.operators.sharding import row_numbers
from gradshard.session import checkpoint_dir

NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
#: A token after a space that is not an index and a number.
NOT_A_PAIR = r" (?![0-9]+:[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?(?: |\z))[^ ]"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line_no, line) for every text line under ``folder``; file is relative to it."""
    base = folder.rstrip("/") + "/"
    raw = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    return number_lines(raw, base)


def number_lines(raw: DataFrame, base: str) -> DataFrame:
    """(file, line_no, line) from (line, _path, _block, _seq) rows read in file order.

    Lines stay in the tasks that read them: a split's lines have consecutive
    `_seq`, so its first one and the lines of earlier splits give every number.
    """
    checkpoint_dir(raw.sparkSession)
    read = raw.checkpoint()
    counted = read.select("_path", "_block", "_seq").mapInArrow(_count_lines, "_path string, _block long, first long, n long")
    # one row per split, and one more for every further Arrow batch of it
    splits = counted.repartition(1).groupBy("_path", "_block").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("_path", "_block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("_shift"))
    numbered = read.join(F.broadcast(before), ["_path", "_block"])
    rel = F.regexp_replace(F.col("_path"), r"^.*?" + _quote(base.split("://", 1)[-1]), "")
    return numbered.select(rel.alias("file"), (F.col("_seq") + F.col("_shift")).cast("int").alias("line_no"), "line")


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["_path", "_block"]).aggregate([("_seq", "min"), ("_seq", "count")])
        yield from counts.rename_columns(["_path", "_block", "first", "n"]).to_batches()


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse (file, line_no, line) rows; adds ok, skip, label, indices (0-based) and values.

    The result is checkpointed: a filter on a parsed column would otherwise
    parse its line again for every mention of the column, and so would every reader.
    """
    body = F.regexp_replace(F.col("line"), r" #.*$", "")
    body = F.regexp_replace(body, r"[ \t\r]+$", "")
    body = F.regexp_replace(body, r"^[ \t]+", "")
    skip = (body == "") | F.col("line").startswith("#")
    tokens = F.split(body, r"[ \t]+")
    pairs = F.filter(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda t: ~t.startswith("qid:"))
    staged = lines.select("*", skip.alias("skip"), F.get(tokens, 0).alias("_lt"), F.array_join(pairs, " ").alias("_pairs"))
    # all numbers of a line are cast together, once no token is found that is not a pair
    pieces = lambda dropped, kind: F.when(F.col("_pairs") == "", F.array().cast(f"array<{kind}>")).when(
        ~F.concat(F.lit(" "), "_pairs").rlike(NOT_A_PAIR), F.split(F.regexp_replace("_pairs", dropped, ""), " ").try_cast(f"array<{kind}>")
    )
    staged = staged.select(
        "*",
        F.when(F.col("_lt").rlike(NUMBER), F.col("_lt").try_cast("double")).alias("label"),
        pieces(r":[^ ]+", "int").alias("_idx1"),
        pieces(r"[0-9]+:", "double").alias("values"),
    )
    ascending = (F.sort_array("_idx1") == F.col("_idx1")) & (F.size(F.array_distinct("_idx1")) == F.size("_idx1"))
    ok = (
        ~F.col("skip") & finite(F.col("label")) & F.col("_idx1").isNotNull()
        & F.forall("_idx1", lambda i: i.isNotNull() & (i >= 1))
        & ascending & F.forall("values", lambda v: finite(v))
    )
    checkpoint_dir(lines.sparkSession)
    return staged.select(
        "file", "line_no", "line", "skip", F.coalesce(ok, F.lit(False)).alias("ok"), "label",
        F.transform("_idx1", lambda i: i - 1).alias("indices"), "values",
    ).checkpoint()


def input_size(rows: DataFrame) -> int:
    """Largest 1-based index over the rows (one aggregate, one number to the driver)."""
    value = rows.agg(F.max(F.array_max("indices") + 1)).collect()[0][0]
    return int(value or 0)


def scan(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (file, line_no, label, size, indices, values) and rejected (file, line_no, line)."""
    parsed = parse_lines(lines).where(~F.col("skip"))
    good = parsed.where(F.col("ok"))
    size = input_size(good)
    accepted = good.select("file", "line_no", "label", F.lit(size).cast("int").alias("size"), "indices", "values")
    rejected = parsed.where(~F.col("ok")).select("file", "line_no", "line")
    return accepted, rejected


def to_training(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed training rows with 0/1 labels, and the quarantine with a reason.

    ``id`` is the 1-based rank of the accepted line by (file, line_no); labels
    −1 become 0 and 1 stays 1, any other label is rejected as 'bad_label'.
    """
    parsed = parse_lines(lines).where(~F.col("skip"))
    label_ok = F.col("label").isin(-1.0, 1.0)
    reason = F.when(~F.col("ok"), F.lit("parse")).when(~label_ok, F.lit("bad_label"))
    staged = parsed.withColumn("reason", reason)
    good = staged.where(F.col("reason").isNull())
    ranked = row_numbers(good, [], ["file", "line_no"], "id")
    size = input_size(good)
    training = ranked.select(
        F.col("id").cast("bigint").alias("id"),
        F.when(F.col("label") == -1.0, F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"),
        F.lit(size).cast("int").alias("size"), "indices", "values",
    )
    quarantine = staged.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return training, quarantine


# Reference SQL (DuckDB) over the table of lines (file, line_no, line): the accepted rows.
LIBSVM_ROWS_SQL = r"""
WITH b AS (
  SELECT file, line_no, line,
         regexp_replace(regexp_replace(regexp_replace(line, ' #.*$', ''), '[ \t\r]+$', ''), '^[ \t]+', '') AS body
  FROM libsvm_lines
), t AS (
  SELECT *, string_split_regex(body, '[ \t]+') AS tok FROM b WHERE body <> '' AND NOT starts_with(line, '#')
), q AS (
  SELECT *, tok[1] AS lt,
         list_transform(list_filter(tok[2:], lambda x: NOT starts_with(x, 'qid:')), lambda x: string_split(x, ':')) AS parts
  FROM t
), v AS (
  SELECT *,
    regexp_full_match(lt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS label_ok,
    coalesce(list_bool_and(list_transform(parts, lambda x: len(x) = 2 AND regexp_full_match(x[1], '[0-9]+')
      AND regexp_full_match(x[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))), true) AS shaped
  FROM q
), w AS (
  SELECT *, CASE WHEN label_ok THEN TRY_CAST(lt AS DOUBLE) END AS label,
         list_transform(parts, lambda x: TRY_CAST(x[1] AS INTEGER)) AS idx1,
         list_transform(parts, lambda x: TRY_CAST(x[2] AS DOUBLE)) AS vals
  FROM v WHERE shaped
), ok AS (
  SELECT * FROM w
  WHERE label_ok AND isfinite(label)
    AND coalesce(list_bool_and(list_transform(idx1, lambda i: i IS NOT NULL AND i >= 1)), true)
    AND list_sort(idx1) = idx1 AND len(list_distinct(idx1)) = len(idx1)
    AND coalesce(list_bool_and(list_transform(vals, lambda x: x IS NOT NULL AND isfinite(x))), true)
)
SELECT file, line_no, label, CAST((SELECT max(list_max(idx1)) FROM ok) AS INTEGER) AS size,
       list_transform(idx1, lambda i: i - 1) AS indices, vals AS "values"
FROM ok
"""

_PARSED_CTES = LIBSVM_ROWS_SQL[: LIBSVM_ROWS_SQL.index("SELECT file, line_no, label, CAST(")].rstrip()

# Reference SQL (DuckDB): the keyed training rows (ids by file and line, labels -1/1 as 0/1).
LIBSVM_TRAINING_SQL = _PARSED_CTES + """, good AS (SELECT * FROM ok WHERE label IN (-1, 1))
SELECT CAST(row_number() OVER (ORDER BY file, line_no) AS BIGINT) AS id,
       CASE WHEN label = -1 THEN 0.0 ELSE 1.0 END AS label,
       CAST((SELECT max(list_max(idx1)) FROM good) AS INTEGER) AS size,
       list_transform(idx1, lambda i: i - 1) AS indices, vals AS "values"
FROM good
"""

# Reference SQL (DuckDB): the streamed rows (no size), labels -1/1 as 0/1.
LIBSVM_STREAM_ROWS_SQL = _PARSED_CTES + """
SELECT file, line_no, CASE WHEN label = -1 THEN 0.0 ELSE 1.0 END AS label,
       list_transform(idx1, lambda i: i - 1) AS indices, vals AS "values"
FROM ok WHERE label IN (-1, 1)
"""
