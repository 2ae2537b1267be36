"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pseudonymise and tokenise.

Every stage takes (spark, docs, root), where docs is what the stage before it
kept and root the folder of the other tables, and returns a DataFrame that is
written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.llm.decontaminate import find_contained
from gradshard.llm.neardup import group_near_duplicates
from gradshard.llm.surrogates import replace_entities
from gradshard.llm.tokenise import encode_texts
from gradshard.llm.toxicity import toxicity_scorer, training_rows
from gradshard.session import checkpoint_dir
from gradshard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more; null and empty texts stay."""
    labelled = training_rows(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return docs.where(toxicity_scorer(docs, labelled)(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates, linked from a similarity of 0.8."""
    return _without(docs, group_near_duplicates(docs, percent=80).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, find_contained(docs, read_table(spark, root, "benchmark")))


def replace_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates; `n_chars` follows the new text."""
    key = spark.conf.get("spark.gradshard.surrogateKey", "surrogates")
    replaced = replace_entities(docs, key).drop("entities")
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add token ids to the documents."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model_file).drop("decoded")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the dropped ones, in the same columns; null ids stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_private_data),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result.

    Every stage is written to a new folder in the shared checkpoint folder.
    """
    checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{spark.sparkContext._jvm.java.util.UUID.randomUUID()}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
