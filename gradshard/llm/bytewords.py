"""Words of Arrow string columns as NumPy arrays of 64-bit hashes.

A word is a maximal run of bytes other than space and the ASCII controls 9 to
13 of a text's UTF-8 form.  Everything works on whole batches at once, so no
Python object is made per word.  Two different words collide with a chance of
about 2**-57; a null text has no words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a batch of texts; `offsets[i]:offsets[i + 1]` are those of text i."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def randoms(n: int, seed: int = 0) -> np.ndarray:
    """The first n values of a fixed pseudo-random sequence, all odd."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * _STEP) | np.uint64(1)


_FACTORS = randoms(1024)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after another, and where each text starts and the last one ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Hash every word of every text; `lower` first lower-cases A to Z."""
    data, bounds = utf8(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    # a text may end in a word while the next begins with one
    cut = bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    begins[cut] = inside[1:-1][cut]
    finish = inside[1:-1] & ~inside[2:]
    finish[cut - 1] = inside[1:-1][cut - 1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finish) + 1
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(data, np.zeros(0, np.uint64), starts, ends, offsets)
    lengths = ends - starts
    letters = data[inside[1:-1]].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    # a longer word repeats the table's factors, each multiplied by one for the round
    letters *= _FACTORS[place & 1023]
    if lengths.max() > 1024:
        letters *= mix((place >> 10).astype(np.uint64)) | np.uint64(1)
    return Words(data, mix(np.add.reduceat(letters, firsts) + lengths.astype(np.uint64)), starts, ends, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive words, also of those that span two texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i, r in enumerate(randoms(size, 1)):
        out += hashes[i : i + n] * r
    return mix(out)
