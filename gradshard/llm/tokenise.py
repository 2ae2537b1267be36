"""Encode texts into SentencePiece ids and decode them again.

Every distinct word is a lattice: its substrings of up to the longest piece's
length that the piece table holds.  Unigram models take the lattice's
best-scoring path (Viterbi).  Models of the BPE kind define their result by the
order of merges instead, so neighbouring edges are merged best score first,
leftmost on ties; a Viterbi path over their scores would give other ids than
SentencePiece does.

No row leaves its task: a join of word encodings back to the documents would
shuffle more than the corpus itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.sources.tables import read_table

#: Distinct words whose ids a task keeps at a time.
KEPT_WORDS = 1_000_000
_WORD = re.compile("▁*[^▁]+|▁+")


class Pieces(NamedTuple):
    """A model's piece table; its size is fixed by the vocabulary."""

    ids: dict[str, tuple[int, float]]
    texts: list[str]
    byte_ids: list[int]
    unknown: int
    longest: int
    merges: bool
    prefix: bool


def load_pieces(model_file: str) -> Pieces:
    """Read the piece table of a BPE or unigram model that does not normalise its input."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model, processor = proto.ModelProto(), sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    if model.normalizer_spec.name != "identity" or model.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only models that keep the text as it is can be decoded exactly")
    size = processor.get_piece_size()
    texts = [processor.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
    return Pieces(
        ids={texts[i]: (i, processor.get_score(i)) for i in plain},
        texts=texts,
        byte_ids=[processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if processor.is_byte(processor.piece_to_id("<0x00>")) else [],
        unknown=processor.unk_id(),
        longest=max(len(texts[i]) for i in plain),
        merges=model.trainer_spec.model_type == 2,
        prefix=model.normalizer_spec.add_dummy_prefix,
    )


def _lattice(word: str, pieces: Pieces) -> list[dict[int, tuple[int, float]]]:
    """For every start in the word, the pieces that begin there by their end."""
    n, known = len(word), pieces.ids
    return [{j: known[s] for j in range(i + 1, min(n, i + pieces.longest) + 1) if (s := word[i:j]) in known} for i in range(n)]


def _fallback(char: str, pieces: Pieces) -> list[int]:
    return [pieces.byte_ids[b] for b in char.encode()] if pieces.byte_ids else [pieces.unknown]


def _viterbi(word: str, pieces: Pieces) -> list[int]:
    """Ids of the path with the highest sum of scores; unknown characters cost more than any piece."""
    lowest = min(score for _, score in pieces.ids.values()) - 10.0
    best: list[tuple[float, int]] = [(0.0, 0)] + [(float("-inf"), 0)] * len(word)
    for i, here in enumerate(_lattice(word, pieces)):
        for j, score in [*((j, s) for j, (_, s) in here.items()), *([(i + 1, lowest)] if i + 1 not in here else [])]:
            if best[i][0] + score > best[j][0]:
                best[j] = (best[i][0] + score, i)
    cuts = [len(word)]
    while cuts[-1]:
        cuts.append(best[cuts[-1]][1])
    return _ids(word, cuts[::-1], pieces)


def _merged(word: str, pieces: Pieces) -> list[int]:
    """Ids after merging neighbours, best score first and leftmost on ties, until none can be merged.

    Only the lattice's edges over two neighbouring parts are looked up.
    """
    n, known = len(word), pieces.ids
    after, before = list(range(1, n + 2)), list(range(-1, n))
    heap = [(-known[s][1], i, i + 1, i + 2) for i in range(n - 1) if (s := word[i : i + 2]) in known]
    heapify(heap)
    alive = [True] * n
    while heap:
        _, i, mid, end = heappop(heap)
        if not alive[i] or after[i] != mid or mid >= n or after[mid] != end:
            continue
        alive[mid], after[i] = False, end
        if end < n:
            before[end] = i
            if (s := word[i : after[end]]) in known:
                heappush(heap, (-known[s][1], i, end, after[end]))
        if (k := before[i]) >= 0 and (s := word[k:end]) in known:
            heappush(heap, (-known[s][1], k, i, end))
    return _ids(word, [i for i in range(n) if alive[i]] + [n], pieces)


def _ids(word: str, cuts: list[int], pieces: Pieces) -> list[int]:
    out: list[int] = []
    for i, j in pairwise(cuts):
        out += [pieces.ids[word[i:j]][0]] if word[i:j] in pieces.ids else _fallback(word[i:j], pieces)
    return out


class Encoder:
    """Encodes texts one after another and remembers the words it has met."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces, self.words = pieces, {}

    def encode(self, text: str) -> list[int]:
        """The ids that the SentencePiece library gives for the text."""
        if not text:
            return []
        out: list[int] = []
        known = self.words
        for word in _WORD.findall((" " * self.pieces.prefix + text).replace(" ", "▁")):
            ids = known.get(word)
            if ids is None:
                if len(known) >= KEPT_WORDS:
                    known.clear()
                ids = known[word] = (_merged if self.pieces.merges else _viterbi)(word, self.pieces)
            out += ids
        return out


def piece_bytes(pieces: Pieces) -> list[bytes]:
    """What every id stands for in UTF-8."""
    out = [p.replace("▁", " ").encode() for p in pieces.texts]
    for value, i in enumerate(pieces.byte_ids):
        out[i] = bytes([value])
    return out


def decode(ids: list[int], pieces: Pieces, table: list[bytes] | None = None) -> str:
    """The text of the ids; exact but for "▁" itself, which the format reads as a space."""
    table = table or piece_bytes(pieces)
    text = b"".join([table[i] for i in ids]).decode(errors="replace")
    return text[1:] if pieces.prefix and text.startswith(" ") else text


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `decoded` (the text made from the ids again) to the documents.

    A null text has null ids, no tokens and a null `decoded`; an empty one has
    none.  Present columns of these names are replaced.  The model file is read
    once, on the driver, and its piece table is broadcast: its size is that of
    the vocabulary.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    kept = documents.drop("token_ids", "n_tokens", "decoded")
    schema = kept.select("*", F.lit(None).cast("array<int>").alias("token_ids"), F.lit(0).cast("long").alias("n_tokens"), F.lit(None).cast("string").alias("decoded")).schema

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        encoder = Encoder(pieces)
        of_id = piece_bytes(pieces)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [None if t is None else encoder.encode(t) for t in part["text"].to_pylist()]
                texts = [None if i is None else decode(i, pieces, of_id) for i in ids]
                columns = [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array([len(i or ()) for i in ids], pa.int64()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "token_ids", "n_tokens", "decoded"])

    return kept.mapInArrow(encode_batches, schema)


def encode_corpus(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, with whether they decode to the same text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), model_file)
    return encoded.select("doc_id", "token_ids", "n_tokens", F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
