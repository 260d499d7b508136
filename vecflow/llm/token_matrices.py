"""Token-id matrices for training, packed by best-fit-decreasing.

Each task gathers its documents' ids up to a fixed number of tokens, places them
longest first into the window with the least room that still takes them, and writes
every filled window as one row. Badly filled windows go back into the next round, so
only the last round of a partition has any. Documents beyond a window's length are cut
into pieces that keep their place in the document: nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.llm import tokens
from vecflow.llm.words import pieces

WINDOW = 2048
ROUND_TOKENS = 1 << 20
#: Windows with more padding than this share are packed again while documents come in.
LOOSE = 0.01
SCHEMA = ("sequence_id long, length int, doc_ids array<long>, doc_starts array<long>, "
          "segment_ends array<int>, position_resets array<int>, ids binary")


class Capacities:
    """Open windows by free room, in a segment tree over 0 to ``size``.

    A node holds how many windows lie in its range, so the least room that still
    takes a piece is found by one walk up and one down."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return a window with the least room of at least ``least``."""
        node = least + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: list[int], size: int = WINDOW) -> list[list[int]]:
    """Windows as lists of positions in ``lengths``; none is over ``size``."""
    windows: list[list[int]] = []
    rooms = Capacities(size)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        room, window = rooms.take(lengths[k]) or (size, len(windows))
        if window == len(windows):
            windows.append([])
        windows[window].append(k)
        rooms.put(room - lengths[k], window)
    return windows


def token_matrices(docs: DataFrame, vocabulary: bytes, end_id: int = 50256) -> DataFrame:
    """One row per window of ``WINDOW`` ids.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``ids`` is the window's row
    of the id matrix (little-endian unsigned 16 bits, padded with ``end_id``), ``length``
    the part that is not padding. ``segment_ends`` are the cumulative segment lengths from
    0, ``position_resets`` the places where positions start at 0 again, padding included.
    ``doc_ids`` and ``doc_starts`` name the document of each segment and the ids that
    stand before it there. A null or empty text is the one id ``end_id``; rows that repeat
    a doc_id or lack one are documents of their own; an empty table gives no rows."""
    if end_id >= 1 << 16 or tokens.encoding(vocabulary).n_vocab > 1 << 16:
        raise ValueError("ids beyond 65,535 do not fit the matrices' 16 bits")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        n_held = 0

        def pack(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, n_held, sequence
            windows = best_fit_decreasing([len(ids) for _, _, ids in held])
            fill = [sum(len(held[k][2]) for k in x) for x in windows]
            order = sorted(range(len(windows)), key=lambda x: -fill[x])
            # at least three quarters leave, whatever their padding, so that rounds make room
            leave = [x for n, x in enumerate(order) if last or 4 * n < 3 * len(order) or fill[x] >= (1 - LOOSE) * WINDOW]
            rows = []
            for x in leave:
                parts = [held[k] for k in windows[x]]
                ends = [0, *np.cumsum([len(ids) for _, _, ids in parts]).tolist()]
                ids = np.full(WINDOW, end_id, dtype="<u2")
                ids[:ends[-1]] = np.concatenate([ids for _, _, ids in parts])
                rows.append({"sequence_id": sequence, "length": ends[-1], "doc_ids": [p[0] for p in parts], "doc_starts": [p[1] for p in parts],
                             "segment_ends": ends, "position_resets": [e for e in ends if e < WINDOW], "ids": ids.tobytes()})
                sequence += 1
            gone = set(leave)
            held = [held[k] for x in order if x not in gone for k in windows[x]]
            n_held = sum(len(ids) for _, _, ids in held)
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW)

        for batch in batches:
            for piece in pieces(batch, "text"):
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), tokens.document_ids(piece.column("text"), vocabulary, end_id)):
                    held += [(doc_id, at, ids[at:at + WINDOW].astype("<u2")) for at in range(0, len(ids), WINDOW)]
                    n_held += len(ids)
                    if n_held >= ROUND_TOKENS:
                        yield from pack(last=False)
        yield from pack(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(build, SCHEMA)


ARROW = pa.schema([("sequence_id", pa.int64()), ("length", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
                   ("segment_ends", pa.list_(pa.int32())), ("position_resets", pa.list_(pa.int32())), ("ids", pa.binary())])


def document_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of id matrices."""
    return token_matrices(spark.read.parquet(f"{folder}/documents.parquet"), tokens.read_vocabulary())
