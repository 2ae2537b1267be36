"""A count-min sketch of keys over a corpus, cut down to what two dedup passes need: was a key seen twice?"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gradshard.llm.bytewords import mix

#: Counters of the sketch.  It is broadcast with one bit for each: 32 MB, whatever the input's size.
COUNTERS = 1 << 28
_SLICE = 1 << 20


def _slots(keys: np.ndarray) -> np.ndarray:
    """The counter of every key; mixed once more, as keys that are least hashes crowd at the low end."""
    return mix(keys) >> np.uint64(36)


def repeated_keys(texts: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray]) -> Broadcast[np.ndarray]:
    """Broadcast a bitmap with a 1 for every counter that reached two.

    `keys` gives the hashes of a batch of at most 500 rows, each as often as it
    counts.  Every task counts in its own sketch; the sketches are merged by
    slices.  Keys may share a counter, so a key seen once can be taken for
    repeated, but no repeated key is missed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                slots = np.sort(_slots(keys(batch.slice(start, 500))))
                cuts = np.searchsorted(slots, np.arange(0, COUNTERS + 1, _SLICE).astype(np.uint64))
                own = [(slots[a:b] & np.uint64(_SLICE - 1)).astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(own)), pa.int32()), pa.array(own, pa.binary())], names=["part", "slots"])

    def merge(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = np.zeros(_SLICE, np.int64), [], 0
        for batch in batches:
            for slots in batch["slots"]:
                held.append(np.frombuffer(slots.as_buffer(), np.uint32))
                size += len(held[-1])
                if size > 4 * _SLICE:
                    counts += np.bincount(np.concatenate(held), minlength=_SLICE)
                    held, size = [], 0
        counts += np.bincount(np.concatenate([*held, np.zeros(0, np.uint32)]), minlength=_SLICE)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(counts > 1, bitorder="little").tobytes()], pa.binary())], names=["part", "bits"])

    merged = texts.mapInArrow(count, "part int, slots binary").groupBy("part").applyInArrow(merge, "part int, bits binary")
    bitmap = np.zeros(COUNTERS // 8, np.uint8)
    for part, bits in merged.collect():
        bitmap[part * _SLICE // 8 : (part + 1) * _SLICE // 8] = np.frombuffer(bits, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bitmap)


def maybe_repeated(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have been seen twice."""
    slots = _slots(keys)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """The least of every `size` consecutive values."""
    out, width = x, 1
    while width * 2 <= size:
        out, width = np.minimum(out[:-width], out[width:]), width * 2
    return np.minimum(out[: len(x) - size + 1], out[size - width :]) if width < size else out
