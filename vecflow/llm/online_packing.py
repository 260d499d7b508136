"""Packing of tokenised documents into training windows in one pass.

Every task keeps a fixed number of windows open. A document goes to the open
window that it fills best. When none has room, the fullest window is topped up with
the head of the document and leaves, so memory stays the same however long the
partition is. What is still open at the end of a partition travels on with its ids
and is packed once more together with the leftovers of other partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.llm import tokens
from vecflow.llm.words import pieces

WINDOW = 2048
OPEN_WINDOWS = 32
#: No piece is cut off a document to fill a gap smaller than this.
LEAST_PIECE = 16
#: Leftovers of so many partitions are packed together.
PARTITIONS_MERGED = 256

FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


class Packer:
    """Open windows of one task. A piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, first_sequence: int, size: int = WINDOW, most_open: int = OPEN_WINDOWS):
        self.next_sequence, self.size, self.most_open = first_sequence, size, most_open
        self.windows: list[list] = []
        self.free: list[int] = []
        self.rows: list[tuple] = []

    def _emit(self, window: list) -> None:
        offset = 0
        for doc_id, start, total, ids in window:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.next_sequence += 1

    def _close(self, k: int) -> None:
        self._emit(self.windows.pop(k))
        self.free.pop(k)

    def add(self, doc_id: int | None, start: int, total: int, ids: np.ndarray) -> None:
        while len(ids) >= self.size:
            self._emit([(doc_id, start, total, ids[:self.size])])
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            n = len(ids)
            fits = [(free, k) for k, free in enumerate(self.free) if free >= n]
            if not fits and len(self.windows) < self.most_open:
                self.windows.append([])
                self.free.append(self.size)
                fits = [(self.size, len(self.free) - 1)]
            free, k = min(fits) if fits else min((free, k) for k, free in enumerate(self.free))
            if fits or free >= LEAST_PIECE:
                self.windows[k].append((doc_id, start, total, ids[:free]))
                self.free[k] -= min(free, n)
                start, ids = start + min(free, n), ids[free:]
            if not fits or not self.free[k]:
                self._close(k)

    def leftovers(self) -> list[tuple]:
        """The pieces of all open windows, with their ids."""
        rows = [(doc_id, start, len(ids), 0, total, None, 0, ids.tobytes()) for window in self.windows for doc_id, start, total, ids in window]
        self.windows, self.free = [], []
        return rows

    def finish(self) -> None:
        """Fill the open windows from one another, fullest first; only the last one stays short."""
        order = sorted(range(len(self.free)), key=self.free.__getitem__)
        rest = [piece for k in order for piece in self.windows[k]]
        self.windows, self.free, self.most_open = [], [], 1
        for piece in rest:
            self.add(*piece)
        while self.windows:
            self._close(0)

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, FIELDS)], names=[n for n, _ in FIELDS])


def pack_documents(docs: DataFrame, vocabulary: bytes, end_id: int = 1) -> DataFrame:
    """Pieces of documents and their places in windows of ``WINDOW`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    piece: doc_id, start (the document's ids before it), length, ids_crc32 (of ``ids``),
    doc_tokens, sequence_id, offset there and ids, the token ids of the piece as
    little-endian 32-bit numbers: a window is its pieces' ids, in the order of offset. A null
    or empty text has one token, ``end_id``. Rows that repeat a doc_id, or lack one, are
    packed as documents of their own. An empty table gives no rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for piece in pieces(batch, "text"):
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), tokens.document_ids(piece.column("text"), vocabulary, end_id)):
                    packer.add(doc_id, 0, len(ids), ids)
                yield packer.taken()
        yield _batch(packer.leftovers())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer((1 << 62) + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            is_open = batch.column("sequence_id").is_null()
            yield batch.filter(pc.invert(is_open))
            for row in batch.filter(is_open).to_pylist():
                packer.add(row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["ids"], dtype=np.uint32))
            yield packer.taken()
        packer.finish()
        yield packer.taken()

    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
    group = F.floor(F.spark_partition_id() / PARTITIONS_MERGED).cast("long")
    routed = packed.withColumn("route", F.when(F.col("sequence_id").isNull(), -1 - group).otherwise(F.col("sequence_id")))
    return routed.repartition("route").drop("route").mapInArrow(merge, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of all documents lie in windows, with a checksum in place of their ids."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokens.read_vocabulary()).drop("ids")
