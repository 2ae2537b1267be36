"""Remove every byte that lies in a long string which occurs more than once in the corpus.

A sorted array of all suffixes would hold one entry for every byte of text.
Here only suffixes at sampled places are exchanged.  Every string of 400 bytes
is named by its anchor, the 320-byte part with the least hash, so equal strings
have equal anchors at equal places.  Consecutive strings with one anchor form a
cell, about 40 of them.  Cells that occur twice are repeated as a whole; only
where an anchor occurs in different cells are single strings compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradshard.llm.bytewords import mix, randoms, utf8
from gradshard.llm.sketch import maybe_repeated, repeated_keys, sliding_min
from gradshard.session import checkpoint_dir
from gradshard.sources.tables import read_table

ANCHOR_SHARE = 0.8
_BASE = 0x9E3779B97F4A7C15
_BYTES = randoms(256, 7)


class _Hasher:
    """Hashes of strings of a buffer by their ends, in constant time each."""

    def __init__(self, data: np.ndarray) -> None:
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])
        powers[1:] = pow(_BASE, -1, 1 << 64)
        self.inverse = np.multiply.accumulate(powers)

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _cells(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every cell: its text, first string's place in it, number of strings, anchor and hash."""
    data, bounds = utf8(texts)
    anchor, n = int(size * ANCHOR_SHARE), len(data) - size + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    hashed = _Hasher(data)
    parts = hashed(slice(0, len(data) - anchor + 1), slice(anchor, len(data) + 1))
    anchors = sliding_min(parts, size - anchor + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[:n]
    whole = np.arange(n) + size <= bounds[text + 1]
    # the leftmost anchor also changes where the last one drops out and an equal one follows, as in periodic texts
    dropped = parts[: n - 1] == anchors[:-1]
    begins = np.flatnonzero(np.r_[True, dropped | (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])])
    ends = np.r_[begins[1:], n]
    begins, ends = begins[whole[begins]], ends[whole[begins]]
    cell = mix(hashed(begins, ends + size - 1) + (ends - begins).astype(np.uint64))
    return text[begins], begins - bounds[text[begins]], ends - begins, anchors[begins], cell


def _place(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of a place in the corpus."""
    return mix(rows.view(np.uint64) + starts.astype(np.uint64) * randoms(1, 9)[0])


def _written(df: DataFrame) -> DataFrame:
    """The rows, written to a new folder beside the checkpoints: Parquet takes a third of a checkpoint's space."""
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_repeated_strings(documents: DataFrame, size: int = 400) -> DataFrame:
    """Remove the bytes covered by a string of `size` bytes that also starts elsewhere, in any document.

    documents: `doc_id` (long), `text`; other columns are ignored.  Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and `kept`, the
    other bytes joined, which may cut characters in two.  Strings are compared
    on the input, never across documents; overlapping ones count.  A null text
    is empty.  Rows that repeat an id or a whole document count as documents.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    bitmap = repeated_keys(documents.select("text"), lambda batch: _cells(batch["text"], size)[3])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 300):
                part = batch.slice(start, 300)
                text, begin, strings, anchor, cell = _cells(part["text"], size)
                maybe = maybe_repeated(bitmap.value, anchor)
                columns = [part["row"].to_numpy()[text[maybe]], begin[maybe].astype(np.int32), strings[maybe].astype(np.int32), anchor[maybe].view(np.int64), cell[maybe].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "start", "strings", "anchor", "cell"])

    cells = documents.select("row", "text").mapInArrow(find, "row long, start int, strings int, anchor long, cell long")
    distinct = cells.groupBy("anchor", "cell").agg(F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("one"))
    distinct = _written(distinct)
    whole = cells.join(distinct.where("n > 1").select("cell"), "cell").select("row", "start", (F.col("start") + F.col("strings") + (size - 1)).alias("end"))

    # anchors in several cells: their strings are compared one by one, from one place for each cell
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("cells")).where("cells > 1").select("anchor")
    places = distinct.join(mixed, "anchor").select("one.*")
    chosen = repeated_keys(places, lambda batch: np.repeat(_place(batch["row"].to_numpy(), batch["start"].to_numpy()), 2))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 300):
                part = batch.slice(start, 300)
                text, begins, strings, _, _ = _cells(part["text"], size)
                rows = part["row"].to_numpy()
                own = maybe_repeated(chosen.value, _place(rows[text], begins))
                text, begins, strings = text[own], begins[own], strings[own]
                data, bounds = utf8(part["text"])
                starts = np.repeat(begins - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
                text = np.repeat(text, strings)
                absolute = starts + bounds[text]
                columns = [_Hasher(data)(absolute, absolute + size).view(np.int64), rows[text], starts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "row", "start"])

    strings = documents.select("row", "text").mapInArrow(spell, "hash long, row long, start int")
    often = F.count("*").over(Window.partitionBy("hash"))
    single = strings.withColumn("n", often).where("n > 1").select("row", "start", (F.col("start") + size).alias("end"))
    spans = whole.unionByName(single).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return documents.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(_cut, schema)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents without their spans."""
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"]):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            if not spans.is_valid:
                rows.append((doc, len(raw), 0, 0, raw))
                continue
            edges = np.zeros(len(raw) + 1, np.int64)
            np.add.at(edges, spans.values.field("start").to_numpy(), 1)
            np.add.at(edges, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(edges)[:-1] > 0
            runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((doc, len(raw), int(gone.sum()), runs, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def corpus_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Byte counts and a digest of what every document keeps."""
    kept = remove_repeated_strings(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
