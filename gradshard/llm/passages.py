"""Remove passages of words that an earlier document already holds.

A first pass counts in a count-min sketch how many documents hold each window of
words.  To keep the sketch small, a window is counted under the least hash of
its seven-word parts, which neighbouring windows share; equal windows have equal
parts, so the count is never too low.  The second pass groups exactly only the
windows estimated as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradshard.llm.bytewords import Words, windows, words
from gradshard.llm.sketch import maybe_repeated, repeated_keys, sliding_min
from gradshard.sources.tables import read_table

PART_WORDS = 7


def _windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window within one text: its first word, text, hash and the key that it is counted under."""
    hashes = windows(found.hashes, size)
    text = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    if not len(hashes):
        return np.zeros(0, int), np.zeros(0, int), hashes, hashes
    starts = np.flatnonzero(text[: len(hashes)] == text[size - 1 :])
    keys = sliding_min(windows(found.hashes, PART_WORDS), size - PART_WORDS + 1)
    return starts, text[starts], hashes[starts], keys[starts]


def remove_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """Remove the words that lie in a window of `size` words which also starts in a document with a smaller id.

    documents: `doc_id` (long), `text`; other columns are ignored.  Returns
    doc_id, n_words, n_removed and `text`, the kept words joined by spaces.
    Windows are judged on the input.  A null or empty text has no words.  Rows
    that repeat a doc_id do not count against each other; a null doc_id takes no
    part and keeps its words.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def keys(batch: pa.RecordBatch) -> np.ndarray:
        _, text, _, key = _windows(words(batch["text"]), size)
        order = np.lexsort((key, text))
        key, text = key[order], text[order]
        return key[np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])])] if len(key) else key

    bitmap = repeated_keys(documents.where("doc_id IS NOT NULL").select("text"), keys)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                _, text, hashes, key = _windows(words(part["text"]), size)
                maybe = maybe_repeated(bitmap.value, key)
                ids, hashes = part["doc_id"].to_numpy()[text[maybe]], hashes[maybe].view(np.int64)
                order = np.lexsort((ids, hashes))
                ids, hashes = ids[order], hashes[order]
                new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])]) if len(ids) else order
                yield pa.RecordBatch.from_arrays([pa.array(hashes[new]), pa.array(ids[new])], names=["hash", "doc_id"])

    found = documents.where("doc_id IS NOT NULL").mapInArrow(candidates, "hash long, doc_id long")
    # sorted by document, so a frequent window streams through its task and is never held
    first = F.first("doc_id").over(Window.partitionBy("hash").orderBy("doc_id"))
    later = found.withColumn("first", first).where("doc_id > first").groupBy("doc_id").agg(F.collect_list("hash").alias("repeated"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield _without(batch.slice(start, 500), size)

    schema = "doc_id long, n_words long, n_removed long, text string"
    return documents.join(later, "doc_id", "left").select("doc_id", "text", "repeated").mapInArrow(remove, schema)


def _without(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """The documents without the windows listed in `repeated`."""
    found = words(part["text"])
    starts, text, hashes, _ = _windows(found, size)
    edges = np.zeros(len(found.hashes) + size + 1, np.int64)
    bounds = np.searchsorted(text, np.arange(len(part) + 1))
    for i, repeated in enumerate(part["repeated"]):
        if repeated.is_valid:
            own = slice(bounds[i], bounds[i + 1])
            hit = starts[own][np.isin(hashes[own].view(np.int64), repeated.values.to_numpy())]
            np.add.at(edges, hit, 1)
            np.add.at(edges, hit + size, -1)
    kept = np.cumsum(edges)[: len(found.hashes)] == 0
    raw, texts, removed = found.data.tobytes(), [], []
    for a, b in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist()):
        own = kept[a:b]
        removed.append(b - a - int(own.sum()))
        if removed[-1]:
            texts.append(b" ".join([raw[s:e] for s, e in zip(found.starts[a:b][own].tolist(), found.ends[a:b][own].tolist())]).decode())
        else:
            texts.append(b" ".join(raw[found.starts[a] : found.ends[b - 1]].split()).decode() if b > a else "")
    columns = [part["doc_id"], pa.array(np.diff(found.offsets), pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])


def corpus_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what every document keeps."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
