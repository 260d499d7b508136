"""Words and shingles of Arrow text columns as NumPy arrays.

A batch of texts is handled as one byte array: word borders come from a byte
table, and every word gets a 64-bit polynomial hash from one running sum over
the batch, so no Python object is made per word. Batches are cut into pieces of
a few megabytes, which bounds the memory of a task; a single longer text is a
piece of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_BASE = 0x5851F42D4C957F2D
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v = v ^ (v >> np.uint64(27))
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def byte_table(separators: bytes) -> np.ndarray:
    """True for bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are what stands between white space.
SPACED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, digits and all bytes beyond ASCII.
ALNUM = ~byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))

_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: A 64-bit value of each byte; A-Z count as a-z.
_VALUES = mix((np.arange(1, 257, dtype=np.uint64) * _STEP))[_LOWER]

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


class Words(NamedTuple):
    """Words of n texts: text t has words ``first[t]`` to ``first[t + 1]``."""

    first: np.ndarray
    hashes: np.ndarray
    #: Where each word starts and ends in the bytes, and the running sums behind the hashes.
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def heads(self, size: int) -> np.ndarray:
        """A hash of the first ``size`` bytes of every word; a shorter word counts whole."""
        to = np.minimum(self.ends, self.starts + size)
        return mix((self.sums[to] - self.sums[self.starts]) * _powers[1][self.starts] ^ np.uint64(size))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the n + 1 borders; null counts as empty."""
    texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) \
        if len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[borders[0]:borders[-1]], borders - borders[0]


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts have up to ``limit`` bytes together, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of every text by a table of word bytes; A-Z count as a-z."""
    data, borders = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(borders), dtype=np.int64), np.zeros(0, dtype=np.uint64), none, none, np.zeros(1, dtype=np.uint64))
    inside = table[data]
    filled = borders[:-1][np.diff(borders) > 0]
    before = np.empty(n, dtype=bool)
    before[0], before[1:] = False, inside[:-1]
    before[filled] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(n, dtype=bool)
    after[-1], after[:-1] = False, inside[1:]
    after[filled[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    power, inverse = _power_table(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * power[:n], out=sums[1:])
    return Words(np.searchsorted(starts, borders), mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends, sums)


def join_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring words, whichever text they are in."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = out * _STEP + hashes[k:k + n]
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of every text, in order, and n + 1 borders.

    A text with fewer words than ``size`` has its whole word sequence as one
    shingle; a text without words has none."""
    first = words.first
    counts = np.diff(first)
    runs = join_hashes(words.hashes, size)
    n_out = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    borders = np.concatenate([[0], np.cumsum(n_out)])
    index = np.arange(borders[-1]) + np.repeat(first[:-1] - borders[:-1], n_out)
    short = (counts > 0) & (counts < size)
    out = runs[np.minimum(index, max(0, len(runs) - 1))] if len(runs) else np.zeros(len(index), dtype=np.uint64)
    for t in np.flatnonzero(short):
        out[borders[t]] = join_hashes(words.hashes[first[t]:first[t + 1]], int(counts[t]))[0]
    return out, borders
