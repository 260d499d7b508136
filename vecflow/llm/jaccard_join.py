"""Documents that share nine tenths of their word triples, by a join in the metric space of Jaccard distances.

One minus the Jaccard similarity of two sets is a metric, so distances to a few pivots tell
which documents can be near each other. Every document belongs to the region of its nearest
pivot. A document at most ``REACH`` from a member of another region is, by the triangle
inequality, at most ``2 * REACH`` further from that region's pivot than from its own: it is
copied there. Every near pair thus meets in a region, and regions are divided again by
pivots of their own until they are small. What remains is compared on full sets.

Pivots tell nothing about unrelated documents: these share no triples, so that all their distances are 1.
They are set aside first. Two sets within reach differ in at most a ninth of the smaller one's elements.
Dealt by hash into more classes than that, they agree in some class entirely, and only
documents that share such a class with another one come to the join.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.llm import words as w
from vecflow.llm.components import components
from vecflow.llm.near_duplicates import Forest
from vecflow.session import run_dir

SHINGLE = 3
SIMILARITY = 90
REACH = 1 - SIMILARITY / 100
#: Elements of the smaller set for each difference that two near sets may have.
PER_DIFFERENCE = 9
#: Pivots of a division, and documents that are compared without one.
PIVOTS, FEW = 8, 24
#: Set elements that one task joins, about.
REGION_ELEMENTS = 2_000_000

#: Smallest set sizes of the bands; sets of a band are dealt into equally many classes.
_BANDS = np.array([9, 18, 27, *(int(36 * 1.4 ** k) for k in range(60))])


def _sets(texts: pa.Array) -> list[np.ndarray]:
    hashes, borders = w.shingles(w.split_words(texts, w.SPACED), SHINGLE)
    return [np.unique(hashes[a:b]) for a, b in itertools.pairwise(borders)]


def _set_key(elements: np.ndarray) -> tuple[int, int]:
    return int(elements.sum()), int(w.mix(elements ^ w._STEP).sum())


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in w.pieces(batch, "text"):
            sets = _sets(piece.column("text"))
            keys = np.array([_set_key(s) for s in sets], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                                             names=["doc_id", "n_shingles", "set_id", "set_more"])


def class_keys(elements: np.ndarray) -> np.ndarray:
    """Keys of a set of distinct hashes; sets within reach of each other that differ share at least one."""
    own = int(np.searchsorted(_BANDS, len(elements), side="right")) - 1
    # a smaller set within reach may be in the band below, and counts there
    lower = own > 0 and len(elements) * SIMILARITY <= 100 * (_BANDS[own] - 1)
    keys = [np.zeros(0, dtype=np.uint64)]
    for band in range(max(0, own - lower), own + 1):
        differences = (int(_BANDS[band + 1]) - 1) // PER_DIFFERENCE
        classes = differences + max(2, differences * 35 // 100)
        # two sets agree in more classes than both leave out together
        left_out = (classes - differences - 1) // 2
        dealt = (w.mix(elements + np.uint64(band)) % np.uint64(classes)).astype(np.int64)
        order = np.argsort(dealt, kind="stable")
        counts = np.bincount(dealt, minlength=classes)
        filled = np.flatnonzero(counts)
        whole = np.add.reduceat(w.mix(elements[order] ^ w._STEP), (np.cumsum(counts) - counts)[filled])
        empty = classes - len(filled)
        weakest = np.argsort(counts[filled], kind="stable")[:max(0, left_out - empty)]
        mark = w.mix(np.uint64(band << 32) + filled.astype(np.uint64))
        keys.append(np.delete(w.mix(whole ^ mark), weakest))
        if empty > left_out:
            # such a set may agree with another one in empty classes alone: one of its least elements is in both then
            keys.append(w.mix(np.sort(w.mix(elements))[:differences + 1] + np.uint64(band + 1)))
    return np.concatenate(keys)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in w.pieces(batch, "text"):
            sets = [s for s in _sets(piece.column("text")) if len(s) >= PER_DIFFERENCE]
            keys = [class_keys(s) for s in sets]
            ids = np.array([_set_key(s)[0] for s in sets], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)), pa.array(np.repeat(ids, [len(k) for k in keys]).view(np.int64))], names=["key", "set_id"])


class Sets:
    """Sets of one region and their Jaccard distances."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, self.elements = np.unique(np.concatenate(sets), return_inverse=True)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.holders = np.bincount(self.elements)
        self.marked = np.zeros(len(self.holders), dtype=bool)
        #: For each element the sets that hold it.
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(self.elements, kind="stable")]
        self.owners_from = np.cumsum(self.holders) - self.holders

    def of(self, one: int) -> np.ndarray:
        return self.elements[self.first[one]:self.first[one + 1]]

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many elements each of the others shares with one."""
        self.marked[self.of(one)] = True
        n = self.sizes[others]
        starts = np.cumsum(n) - n
        both = np.add.reduceat(self.marked[self.elements[_ranges(self.first[others], n)]], starts, dtype=np.int64)
        self.marked[self.of(one)] = False
        return both

    def holders_of_rare(self, one: int) -> np.ndarray:
        """All sets within reach of one, and others: they hold one of any elements that are too many to be missed."""
        mine = self.of(one)
        enough = len(mine) - -(-SIMILARITY * len(mine) // 100) + 1
        rare = mine[np.argsort(self.holders[mine], kind="stable")[:enough]]
        return np.unique(self.owners[_ranges(self.owners_from[rare], self.holders[rare])])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _near(sets: Sets, one: int, others: np.ndarray, both: np.ndarray) -> np.ndarray:
    return others[100 * both >= SIMILARITY * (sets.sizes[one] + sets.sizes[others] - both)]


def divide(distances: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pivot (a row) the documents (columns) that its region gets, and which of them are its own."""
    nearest, home = distances.min(axis=0), distances.argmin(axis=0)
    for k, row in enumerate(distances):
        inside = np.flatnonzero(row <= nearest + 2 * REACH + 1e-9)
        yield inside, home[inside] == k


def join_region(sets: Sets, forest: Forest, members: np.ndarray, own: np.ndarray) -> None:
    """Join all members within reach of each other, of which one at least is the region's own."""
    mine = members[own]
    if not len(mine) or (forest.root[members] == forest.root[members[0]]).all():
        return
    if len(members) > FEW:
        rows, at = [], int(own.argmax())
        for _ in range(min(PIVOTS, len(mine))):
            pivot = members[at]
            both = sets.shared(pivot, members)
            forest.join(pivot, _near(sets, pivot, members, both))
            rows.append(1 - both / (sets.sizes[pivot] + sets.sizes[members] - both))
            # the next pivot is the document furthest from those so far
            at = int(np.where(own, np.min(rows, axis=0), -1).argmax())
        parts = list(divide(np.array(rows)))
        if sum(len(inside) ** 2 for inside, _ in parts) < len(members) ** 2 / 2:
            for inside, home in parts:
                join_region(sets, forest, members[inside], home & own[inside])
            return
    among = np.zeros(len(sets.sizes), dtype=bool)
    among[members] = True
    for one in mine:
        others = sets.holders_of_rare(one)
        others = others[among[others] & (forest.root[others] != forest.root[one])]
        if len(others):
            forest.join(one, _near(sets, one, others, sets.shared(one, others)))


def _join(table: pa.Table) -> pa.Table:
    """Links between the documents of a region, as many as join all that belong together."""
    sets, side, own = Sets(_sets(table.column("text").combine_chunks())), table.column("side").to_numpy(), table.column("own").to_numpy()
    forest = Forest(np.arange(len(side)))
    if (side == 1).all():
        join_region(sets, forest, np.arange(len(side)), own)
    else:
        for one in np.flatnonzero(side == 0):
            others = sets.holders_of_rare(one)
            others = others[(side[others] == 2) & (own[others] | own[one])]
            if len(others):
                forest.join(one, _near(sets, one, others, sets.shared(one, others)))
    return pa.Table.from_batches([forest.rows(table.column("id").to_numpy())])


def _assign(key: tuple, table: pa.Table) -> pa.Table:
    """Regions, by their pivots, of one part of the documents of a large region."""
    sets = Sets(_sets(table.column("text").combine_chunks()))
    ids, is_pivot, own = (table.column(c).to_numpy() for c in ("id", "is_pivot", "own"))
    pivots, members = np.flatnonzero(is_pivot), np.flatnonzero(~is_pivot)
    if not len(members):
        return _REGIONS.empty_table()
    both = np.array([sets.shared(p, members) for p in pivots])
    distances = 1 - both / (sets.sizes[pivots][:, None] + sets.sizes[members] - both)
    rows = [(np.full(len(inside), ids[pivots[k]]), ids[members[inside]], home & own[members[inside]]) for k, (inside, home) in enumerate(divide(distances))]
    pivot, one, mine = (np.concatenate(c) for c in zip(*rows))
    return pa.table([np.full(len(one), key[0].as_py()), pivot, one, mine], schema=_REGIONS)


_REGIONS = pa.schema([("parent", pa.int64()), ("pivot", pa.int64()), ("id", pa.int64()), ("own", pa.bool_())])


def _small_regions(regions: DataFrame, texts: DataFrame, most: int, folder: str) -> DataFrame:
    """Divide regions (region, id, own, n_shingles) of over ``most`` elements until none is left that pivots can divide."""
    spark, done, turn = regions.sparkSession, [], 0

    def measured(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("region").agg(F.sum("n_shingles").alias("elements")), "region")

    regions = measured(regions)
    while True:
        regions.write.parquet(f"{folder}/{turn}")
        regions = spark.read.parquet(f"{folder}/{turn}")
        # pivots that leave a region nearly as it was will not divide it next time either
        stuck = F.col("elements") > 0.8 * F.col("parent_elements") if turn else F.lit(False)
        large = regions.where((F.col("elements") > most) & ~stuck)
        done.append(regions.where((F.col("elements") <= most) | stuck).select("region", "id", "own", "n_shingles", "elements"))
        if large.isEmpty():
            break
        draw = F.xxhash64("id", F.lit(turn))
        pivots = large.where("own").groupBy("region", F.pmod(draw, F.lit(PIVOTS)).alias("bucket")).agg(F.min_by("id", draw).alias("id"), F.first("elements").alias("elements"))
        parts = F.ceil(F.col("elements") / most).cast("int")
        rows = large.select("region", "id", "own", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), F.lit(False).alias("is_pivot")) \
            .unionByName(pivots.select("region", "id", F.lit(False).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("is_pivot")))
        found = rows.join(texts, "id").groupBy("region", "part").applyInArrow(_assign, "parent long, pivot long, id long, own boolean")
        sizes = large.select("id", "n_shingles").distinct()
        parents = large.select(F.col("region").alias("parent"), F.col("elements").alias("parent_elements")).distinct()
        regions = measured(found.withColumn("region", F.xxhash64("parent", "pivot", F.lit(turn))).join(sizes, "id")).join(parents, "parent").drop("parent", "pivot")
        turn += 1
    for more in done[1:]:
        done[0] = done[0].unionByName(more)
    return done[0]


def similar_documents(docs: DataFrame, region_elements: int = REGION_ELEMENTS) -> DataFrame:
    """Groups of documents that links of at least 90 % shared word triples hold together.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, n_shingles and component_id, the smallest doc_id that links reach. Texts that are
    null or without words are linked with nothing. A row without doc_id gets the component of
    equal texts, or null if there is none. Rows that repeat a doc_id count as texts of one
    document. An empty table gives an empty result. One task joins about ``region_elements``
    set elements."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "jaccard")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prints = written(docs.mapInArrow(_fingerprint, "doc_id long, n_shingles long, set_id long, set_more long"), "sets")
    classes = prints.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "set_more").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"))

    filed = docs.where("text is not null").mapInArrow(_file, "key long, set_id long")
    shared = written(filed.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a < last").select("key", "a"), "shared")
    related = components(filed.join(shared, "key").where("a != set_id").select("a", F.col("set_id").alias("b")).distinct())

    members = written(classes.join(related.toDF("set_id", "region"), "set_id").select("region", "id", F.lit(True).alias("own"), "n_shingles"), "members")
    # a repeated doc_id may have texts without words too
    texts = written(docs.toDF("id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).join(members.select("id"), "id", "left_semi"), "texts")
    regions = _small_regions(members, texts, region_elements, f"{folder}/regions")
    # a region that pivots cannot divide meets in pairs of blocks
    blocks = F.ceil(F.col("elements") / region_elements).cast("int")
    paired = regions.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select("region", "id", "own", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                F.when(F.col("block") == F.col("other"), 1).when(F.col("block") < F.col("other"), 0).otherwise(2).alias("side"))
    links = written(paired.join(texts, "id").groupBy("region", "i", "j").applyInArrow(_join, "a long, b long"), "links")

    found = classes.join(components(links), "id", "left").select("set_id", "set_more", F.coalesce("component", "id").alias("component"))
    return prints.join(found, ["set_id", "set_more"], "left") \
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their word triples."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
