"""Benchmark passages in documents, by a prefix-filtered set join.

A window is a run of 13 words of a benchmark item, seen as the set of its shingles of
three words. It can only occur where all of its shingles do, so one of them is enough to
look for (the prefix of a containment join), and the rarest one leads to the fewest false
places. How often the shingles occur is counted over all documents first. A place is then
tested by position and length (the whole window has to fit into the text around the
shingle) and at last word by word.

The tasks get the windows in blocks of a fixed number, so what is sent to them does not
grow with the benchmark: a larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.llm import words as w
from vecflow.session import shared_dir

WINDOW = 13
SHINGLE = 3
#: Windows of one pass over the documents, about; each has 120 bytes.
BLOCK_WINDOWS = 100_000
#: A document is contaminated if this many times its hit words reach its words.
HIT_SHARE = 20

FOUND = "array<struct<start: long, end: long>>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in w.pieces(batch, "text"):
            found = w.split_words(piece.column("text"), w.ALNUM)
            ids, windows = [], []
            for item, a, b in zip(piece.column("item_id").to_pylist(), found.first, found.first[1:]):
                for at in range(a, max(b - WINDOW, a) + 1) if a < b else ():
                    ids.append(item)
                    windows.append(found.hashes[at:min(b, at + WINDOW)].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.binary())], names=["item_id", "words"])


class Seeds:
    """Places to look for: shingles of ``size`` words in sorted order, with a quick test that few others pass."""

    def __init__(self, size: int, shingles: np.ndarray):
        self.size, self.shingles = size, shingles
        self.low = np.uint64((1 << max(16, (16 * len(shingles)).bit_length())) - 1)
        self.table = np.zeros(int(self.low) + 1, dtype=bool)
        self.table[shingles & self.low] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where a seed starts, and the seeds' numbers."""
        runs = w.join_hashes(hashes, self.size)
        likely = np.flatnonzero(self.table[runs & self.low])
        at = np.minimum(np.searchsorted(self.shingles, runs[likely]), len(self.shingles) - 1)
        hit = self.shingles[at] == runs[likely]
        return likely[hit], at[hit]


def _count_seeds(docs: DataFrame, seeds: list[Seeds]) -> list[np.ndarray]:
    """How often each shingle occurs in all documents, for seeds of several sizes in one scan."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(len(s.shingles), dtype=np.int64) for s in seeds]
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                hashes = w.split_words(piece.column("text"), w.ALNUM).hashes
                for k, s in enumerate(seeds):
                    total[k] += np.bincount(s.find(hashes)[1], minlength=len(total[k]))
        for k, counts in enumerate(total):
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), k)), pa.array(seen), pa.array(counts[seen])], names=["k", "seed", "n"])

    out = [np.zeros(len(s.shingles), dtype=np.int64) for s in seeds]
    if seeds:
        counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "k long, seed long, n long").groupBy("k", "seed").agg(F.sum("n").alias("n")).toPandas()
        for k, rows in counted.groupby("k"):
            out[k][rows["seed"].to_numpy()] = rows["n"].to_numpy()
    return out


class Group:
    """Windows of the same number of words, each filed under its rarest shingle."""

    def __init__(self, items: np.ndarray, words: np.ndarray):
        self.size = min(SHINGLE, words.shape[1])
        self.items, self.words = items, words
        self.runs = np.stack([w.join_hashes(row, self.size) for row in words])

    def file(self, every: Seeds, rarity: np.ndarray) -> None:
        """File the windows by how often the shingles occur."""
        self.place = rarity[np.searchsorted(every.shingles, self.runs)].argmin(axis=1)
        rarest = self.runs[np.arange(len(self.runs)), self.place]
        order = np.argsort(rarest, kind="stable")
        self.items, self.words, self.place = self.items[order], self.words[order], self.place[order]
        self.seeds = Seeds(self.size, np.unique(rarest))
        self.first = np.searchsorted(rarest[order], self.seeds.shingles)
        self.count = np.diff([*self.first, len(order)])
        del self.runs

    def find(self, found: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word (counted over all texts) and window number of every occurrence."""
        at, seed = self.seeds.find(found.hashes)
        n = self.count[seed]
        window = np.arange(n.sum()) + np.repeat(self.first[seed] - np.concatenate([[0], np.cumsum(n)[:-1]]) if len(n) else n, n)
        at = np.repeat(at, n)
        text = np.searchsorted(found.first, at, side="right") - 1
        start = at - self.place[window]
        size = self.words.shape[1]
        fits = (start >= found.first[text]) & (start + size <= found.first[text + 1])
        text, start, window = text[fits], start[fits], window[fits]
        same = np.ones(len(start), dtype=bool)
        for k in range(size):
            same[same] = found.hashes[start[same] + k] == self.words[window[same], k]
        return text[same], start[same], window[same]


def _file_all(docs: DataFrame, groups: list[Group]) -> None:
    """File the windows of all groups, after one scan that counts their shingles."""
    sizes = sorted({g.size for g in groups})
    every = [Seeds(size, np.unique(np.concatenate([g.runs.ravel() for g in groups if g.size == size]))) for size in sizes]
    rarity = _count_seeds(docs, every)
    for group in groups:
        k = sizes.index(group.size)
        group.file(every[k], rarity[k])


def _merge(spans: list[tuple[int, int]]) -> list[dict]:
    """Sorted spans without overlaps."""
    out: list[dict] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], b)
        else:
            out.append({"start": a, "end": b})
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] | None = None, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all by default), one row per row, with what the benchmark left in ``text``.

    New columns, which take the place of equal names: n_words, hit_spans (first word and
    word after the last, without overlaps), n_hit (words in them), items (sorted ids of
    items with an occurring window), n_items, items_sha256 and contaminated (hit words are
    a twentieth of all or more). An item of fewer than 13 words is one window. Texts that are
    null or empty have no words. Windows of items without an id count as hits, but name no
    item. Repeated documents and items do no harm; without items nothing is hit."""
    made = ["n_words", "hit_spans", "n_hit", "items", "n_items", "items_sha256", "contaminated"]
    keep = [c for c in (keep or docs.columns) if c not in made]
    windows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(_item_windows, "item_id string, words binary")
    n_blocks = max(1, -(-windows.count() // block_windows))
    texts = docs.select(F.col("text").cast("string"))
    state = docs.select(*[F.col(f"`{c}`").alias(f"keep_{k}") for k, c in enumerate(keep)], F.col("text").cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast(FOUND).alias("hit_spans"), F.array().cast("array<string>").alias("items"))
    for n in range(n_blocks):
        last = n == n_blocks - 1
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(n_blocks)) == n).toPandas()
        lengths = rows["words"].str.len().to_numpy() // 8 if len(rows) else np.zeros(0, dtype=np.int64)
        groups = [Group(rows["item_id"].to_numpy(dtype=object)[lengths == size],
                        np.frombuffer(b"".join(rows["words"][lengths == size]), dtype=np.uint64).reshape(-1, size)) for size in np.unique(lengths)]
        _file_all(texts, groups)

        def find(batches: Iterator[pa.RecordBatch], groups: list[Group] = groups, last: bool = last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in w.pieces(batch, "text"):
                    found = w.split_words(piece.column("text"), w.ALNUM)
                    spans, items = piece.column("hit_spans").to_pylist(), piece.column("items").to_pylist()
                    new: dict[int, tuple[set, set]] = {}
                    for group in groups:
                        for text, start, window in zip(*(x.tolist() for x in group.find(found))):
                            own = new.setdefault(text, ({(s["start"], s["end"]) for s in spans[text]}, set(items[text])))
                            own[0].add((start - int(found.first[text]), start - int(found.first[text]) + group.words.shape[1]))
                            if group.items[window] is not None:
                                own[1].add(group.items[window])
                    for text, (places, names) in new.items():
                        spans[text], items[text] = _merge(list(places)), sorted(names)
                    kept = [c for c in piece.schema.names if c.startswith("keep_") or c == "text" and not last]
                    yield pa.RecordBatch.from_arrays(
                        [*(piece.column(c) for c in kept), pa.array(np.diff(found.first)), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))],
                        names=[*kept, "n_words", "hit_spans", "items"])

        kept = [f for f in state.schema if f.name.startswith("keep_") or f.name == "text" and not last]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
        state = state.mapInArrow(find, f"{schema}, n_words long, hit_spans {FOUND}, items array<string>")
        if not last:
            shared_dir(docs.sparkSession)
            state = state.checkpoint()
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return state.withColumn("n_hit", n_hit).select(
        *[F.col(f"keep_{k}").alias(c) for k, c in enumerate(keep)], "n_words", "hit_spans", "n_hit", F.array_sort("items").alias("items"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
