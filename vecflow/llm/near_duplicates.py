"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

Every distinct shingle set gets a signature of 64 MinHash values of 16 bits. Two
signatures that differ in at most ``DISTANCE`` values are sure to meet: with the
signature split into chunks, and the errors allowed in the chunks adding up to
``DISTANCE - chunks + 1``, some chunk of the two has no more errors than it allows
(pigeonhole). So each signature is filed under every way to leave out the allowed
errors of each chunk. At the similarity threshold itself two documents exceed the
distance about once in thirty thousand pairs, and ever more rarely above it.

No pairs are written out. In each file of the index the members are compared with the
smallest and the largest id, then only members that are not joined yet with each other. This gives groups
of documents with near signatures. Their texts are brought together, each text once, and
their full shingle sets decide: as many links are reported as join what belongs together.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.llm import words as w
from vecflow.llm.components import components
from vecflow.session import shared_dir

SHINGLE = 5
SIMILARITY = 75
POSITIONS = 64
CHUNK = 4
DISTANCE = 30
#: Signatures of one block of a file, and shingles of one block of documents, about.
BLOCK = 1024
BLOCK_SHINGLES = 2_000_000

_FACTORS = w.mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = w.mix(np.arange(1001, POSITIONS + 1001, dtype=np.uint64))


def allowed_errors(distance: int = DISTANCE, chunks: int = POSITIONS // CHUNK) -> list[int]:
    """Errors allowed in each chunk, -1 where a chunk need not be looked at."""
    each, more = divmod(distance - chunks + 1, chunks)
    return [each + 1] * more + [each] * (chunks - more)


def signatures(hashes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """One row of 16-bit MinHash values for every non-empty set; zeros for an empty one."""
    out = np.zeros((len(borders) - 1, POSITIONS), dtype=np.uint16)
    filled = np.flatnonzero(np.diff(borders))
    if len(filled):
        for k in range(POSITIONS):
            least = np.minimum.reduceat(hashes * _FACTORS[k] + _SHIFTS[k], borders[filled])
            out[filled, k] = (w.mix(least) >> np.uint64(48)).astype(np.uint16)
    return out


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in w.pieces(batch, "text"):
            hashes, borders = w.shingles(w.split_words(piece.column("text"), w.SPACED), SHINGLE)
            counts, keys = [], []
            for a, b in itertools.pairwise(borders):
                once = np.unique(hashes[a:b])
                counts.append(len(once))
                keys.append(np.array([once.sum(), w.mix(once ^ w._STEP).sum()], dtype=np.uint64).tobytes())
            rows = signatures(hashes, borders)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([r.tobytes() for r in rows], pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "signature"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, size and key of the set of distinct shingles, and its signature."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _fingerprint, "doc_id long, n_shingles long, set_key binary, signature binary")


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ways = [(c, kept) for c, errors in enumerate(allowed_errors()) if errors >= 0
            for kept in itertools.combinations(range(CHUNK), CHUNK - errors)]
    for batch in batches:
        data, _ = w.text_bytes(batch.column("signature"))
        values = data.view(np.uint16).reshape(-1, POSITIONS).astype(np.uint64)
        ids = batch.column("id").to_numpy()
        for at in range(0, len(ids), 2048):
            part = values[at:at + 2048]
            keys = np.empty((len(ways), len(part)), dtype=np.uint64)
            for n, (chunk, kept) in enumerate(ways):
                key = np.full(len(part), n, dtype=np.uint64)
                for k in kept:
                    key = w.mix(key * w._STEP + part[:, chunk * CHUNK + k])
                keys[n] = key
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(ids[at:at + 2048], len(ways)))], names=["key", "id"])


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both signatures, those within the distance."""
    for batch in batches:
        one, two = (w.text_bytes(batch.column(c))[0].view(np.uint16).reshape(-1, POSITIONS) for c in ("sa", "sb"))
        near = (one != two).sum(axis=1) <= DISTANCE
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(near)) for c in ("a", "b")], names=["a", "b"])


def _runs(batches: Iterator[pa.RecordBatch], marks: list[str]) -> Iterator[pa.Table]:
    """Neighbouring rows with the same marks, also across batches."""
    run: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(c).to_numpy() for c in marks])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for a, b in itertools.pairwise(cuts):
            if run and tuple(values[:, a]) != last:
                yield pa.Table.from_batches(run).combine_chunks()
                run = []
            run.append(batch.slice(a, b - a))
            last = tuple(values[:, a])
    if run:
        yield pa.Table.from_batches(run).combine_chunks()


class Forest:
    """Joined members of a run: ``root`` names each one's component."""

    def __init__(self, root: np.ndarray):
        self.root, self.edges = root.copy(), []

    def join(self, one: int, others: np.ndarray) -> None:
        """Join members to one; a component is joined once, whatever the number of links."""
        roots, first = np.unique(self.root[others], return_index=True)
        own = self.root[one]
        self.edges += [(one, others[k]) for r, k in zip(roots, first) if r != own]
        self.root[np.isin(self.root, roots)] = own

    def rows(self, ids: np.ndarray) -> pa.RecordBatch:
        pairs = ids[np.array(self.edges, dtype=np.int64).reshape(-1, 2)]
        return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1, initial=np.iinfo(np.int64).max)), pa.array(pairs.max(axis=1, initial=np.iinfo(np.int64).min))], names=["a", "b"])


def _sides(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Each row once for every pair of blocks that its own block is in.

    A group of rows is cut into ``blocks`` blocks, and each pair of blocks (i, j) is a run of
    its own, so that a crowded group is spread over many tasks. ``side`` is 0 in block i, 2 in
    block j and 1 where a block meets itself."""
    dealt = rows.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)))
    own, other = F.col("own"), F.col("other")
    return dealt.withColumn("i", F.least(own, other)).withColumn("j", F.greatest(own, other)) \
        .withColumn("side", F.when(own == other, 1).when(own < other, 0).otherwise(2)).drop("own", "other", blocks)


def _join_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the components of a file whose signatures are within the distance."""
    for run in _runs(batches, ["key", "i", "j"]):
        ids, parts, side = (run.column(c).to_numpy() for c in ("id", "component", "side"))
        values = w.text_bytes(run.column("signature").combine_chunks())[0].view(np.uint16).reshape(-1, POSITIONS)
        forest = Forest(parts)
        for r in np.flatnonzero(side <= 1):
            others = np.flatnonzero((side >= 1) & (forest.root != forest.root[r]))
            forest.join(r, others[(values[others] != values[r]).sum(axis=1) <= DISTANCE])
        yield forest.rows(ids)


def _join_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of documents whose full shingle sets are similar enough, as many as join them all.

    Documents that share most with the others go first: they join most of a group of edited
    copies at once, and what is joined is not compared again."""
    for run in _runs(batches, ["component", "i", "j"]):
        side = run.column("side").to_numpy()
        hashes, borders = w.shingles(w.split_words(run.column("text").combine_chunks(), w.SPACED), SHINGLE)
        sets = [np.unique(hashes[a:b]) for a, b in itertools.pairwise(borders)]
        sizes = np.array([len(x) for x in sets])
        known, index = np.unique(np.concatenate(sets), return_inverse=True)
        first = np.concatenate([[0], np.cumsum(sizes)])
        spread = np.add.reduceat(np.bincount(index)[index], first[:-1]) / sizes
        marked = np.zeros(len(known), dtype=bool)
        forest = Forest(np.arange(len(sets)))
        for r in np.argsort(-spread, kind="stable"):
            if side[r] == 2:
                continue
            others = np.flatnonzero((side >= 1) & (forest.root != forest.root[r]) & (100 * np.minimum(sizes, sizes[r]) >= SIMILARITY * np.maximum(sizes, sizes[r])))
            if len(others):
                marked[index[first[r]:first[r + 1]]] = True
                n = sizes[others]
                starts = np.cumsum(n) - n
                both = np.add.reduceat(marked[index[np.arange(n.sum()) + np.repeat(first[others] - starts, n)]], starts, dtype=np.int64)
                marked[index[first[r]:first[r + 1]]] = False
                forest.join(r, others[100 * both >= SIMILARITY * (sizes[r] + n - both)])
        yield forest.rows(run.column("id").to_numpy())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents that links of at least 75 % shared shingles hold together.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (true for that document). Texts that are null or without words
    are linked with nothing. A row without doc_id gets the component of equal
    texts, or null and kept if there is none. Rows that repeat a doc_id are one
    document and are kept or not together. An empty table gives an empty result."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs).checkpoint()
    classes = prints.where("n_shingles > 0 and doc_id is not null").groupBy("set_key") \
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")).checkpoint()

    filed = classes.select("id", "signature").mapInArrow(_index_keys, "key long, id long")
    shared = filed.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    members = filed.join(shared, "key").checkpoint()

    stars = members.where("id != lead").select(F.col("lead").alias("a"), F.col("id").alias("b")) \
        .unionByName(members.where("id != last").select(F.col("id").alias("a"), F.col("last").alias("b"))).distinct()
    signed = classes.select(F.col("id").alias("a"), F.col("signature").alias("sa"))
    near = stars.join(signed, "a").join(signed.toDF("b", "sb"), "b").mapInArrow(_near_pairs, "a long, b long").checkpoint()
    labelled = members.select("key", "id").join(components(near), "id", "left").withColumn("component", F.coalesce("component", "id"))
    # near copies meet in many files with the same members: one file of each set is enough
    members_hash = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"hash{k}") for k in (0, 1)]
    mixed = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"), *members_hash) \
        .where("x < y").groupBy("n", "hash0", "hash1").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    more = _sides(labelled.join(mixed, "key"), "key", "blocks").join(classes.select("id", "signature"), "id").repartition("key", "i", "j") \
        .sortWithinPartitions("key", "i", "j").mapInArrow(_join_near, "a long, b long")
    close = components(near.unionByName(more.distinct().checkpoint()))

    sized = classes.join(close, "id").select("id", "component", "n_shingles")
    sizes = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).where(F.col("id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    links = _sides(texts.join(sized.join(sizes, "component").drop("n_shingles"), "id"), "component", "blocks") \
        .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(_join_similar, "a long, b long").checkpoint()
    final = classes.select("set_key", "id").join(components(links), "id", "left").select("set_key", F.coalesce("component", "id").alias("group_id"))
    out = prints.join(final, "set_key", "left")
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("group_id")), F.when(F.col("n_shingles") == 0, F.col("doc_id")))
    return out.select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
