"""Find test items (benchmark questions) that occur inside documents.

An item counts as contained when at least `threshold` of its distinct
five-word shingles occur in the document, wherever they stand.  A MinHash
signature of the whole document says nothing about a passage of 30 words among
20,000, so only the items are sketched: an item's signature holds its smallest
shingle hashes, and their number follows from its size.  A document with the
required share of an item's shingles lacks at most `n - ceil(threshold * n)` of
them, so a signature of one more always has a member in the document: the
search loses no match.  Every candidate is then verified on exact shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.sources.tables import read_table

#: Shingle hashes of items that one pass over the documents looks for (8 MB).
BLOCK_SHINGLES = 1_000_000
_SPACES = " \t\n\x0b\f\r"


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """Hashes of every `size` consecutive lower-cased words; null if the text has fewer words."""
    words = F.split(F.btrim(F.lower(text), F.lit(_SPACES)), f"[{_SPACES}]+")

    def shingles(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(own) - F.lit(size - 1))
        return F.when(F.size(own) >= size, F.transform(starts, lambda i: F.xxhash64(F.slice(own, i, size))))

    # as a lambda's argument the words are split once, not once for every shingle
    return F.transform(F.array(words), shingles)[0]


def item_signatures(items: DataFrame, threshold: float, size: int = 5) -> DataFrame:
    """(item_id, shingles, n_item, least, signature) of every item with at least `size` words.

    `least` is the number of shingles that a document must hold.
    """
    return (
        items.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("text"), size))).alias("shingles"))
        .where("shingles IS NOT NULL")
        .withColumn("n_item", F.size("shingles"))
        .withColumn("least", F.ceil(F.col("n_item") * F.lit(threshold) - F.lit(1e-9)).cast("int"))
        .withColumn("signature", F.expr("slice(shingles, 1, n_item - least + 1)"))
    )


def find_contained(documents: DataFrame, items: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Return one row per document and item found in it.

    documents: `doc_id`, `text`; items: `item_id`, `text`; other columns are
    ignored.  Columns: doc_id, item_id, n_item (the item's distinct shingles),
    n_shared (those that the document holds), containment.

    Null or empty texts and texts of fewer than `size` words match nothing:
    so short an item identifies no source.  Rows that repeat both doc_id and
    item_id are returned once, with the largest n_shared.  Null ids are
    returned as they are.

    Documents are never shuffled.  Items are searched in blocks of about
    `BLOCK_SHINGLES` hashes, so what a pass broadcasts stays within a fixed
    size however many items there are.
    """
    signatures = item_signatures(items, threshold, size)
    total = signatures.agg(F.sum("n_item")).first()[0] or 0
    blocks = 1 + total // BLOCK_SHINGLES
    texts = documents.select(F.col("doc_id"), F.array_distinct(shingle_hashes(F.col("text"), size)).alias("doc_shingles"))
    # every shingle is looked up by itself, so a document's cost does not grow with the number of items;
    # the outer form keeps the optimiser from computing the shingles once more to see whether there are any
    hits = texts.withColumn("value", F.explode_outer("doc_shingles"))

    def search(block: int) -> DataFrame:
        own = signatures.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block)
        probes = own.withColumn("value", F.explode("signature")).drop("signature")
        # only documents large enough for an item of that size are compared with it
        return (
            hits.join(F.broadcast(probes), "value")
            .where(F.size("doc_shingles") >= F.col("least"))
            .withColumn("n_shared", F.size(F.array_intersect("shingles", "doc_shingles")))
            .where("n_shared >= least")
            .select("doc_id", "item_id", "n_item", "n_shared")
        )

    found = reduce(DataFrame.unionByName, (search(b) for b in range(blocks)))
    return (
        found.groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_shared", "n_item")).alias("best"))
        .select("doc_id", "item_id", "best.n_item", "best.n_shared")
        .withColumn("containment", F.col("n_shared") / F.col("n_item"))
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the corpus, one row per document and item."""
    return find_contained(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
