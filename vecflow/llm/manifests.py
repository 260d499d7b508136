"""A Merkle manifest of a document table: digests, proofs and their verification.

Every document is a leaf. The leaves of a source form a tree in which each parent hashes
up to three neighbours; the roots of all sources form one more such tree. Both directions
are time-forward processing: nodes are visited in the order of their labels (level, place),
and what a node has to tell another one waits in a priority queue under that node's label.
Upwards children send digests to their parent; downwards, in reversed order, parents send
each child the siblings on its way to the root, which end its proof.

The queue has two parts. A task keeps that of one block, the neighbours below one node
``HEIGHT`` levels up, in memory. What crosses blocks is a table, which Spark sorts by label
before the next sweep. A source of any size is thus spread over many tasks.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.session import run_dir

ARITY = 3
#: Levels that one sweep climbs; a block has up to 3 ** 7 = 2187 nodes.
HEIGHT = 7

_NODE = "tree long, place long, n long, digest string"
_MESSAGE = "tree long, block long, before array<string>, after array<string>, subroot string"
_PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column | str = "text") -> Column:
    """Digest of a document's row; each field counts with its length, so that no two rows read alike."""
    return F.sha2(F.concat(*(_field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")), _field(F.col(text) if isinstance(text, str) else text)), 256)


def _ranked(rows: DataFrame, order: list[str], target: str) -> DataFrame:
    """The rows with ``rank``, their number in ``order`` from 0, without bringing them to one task."""
    spark = rows.sparkSession
    keys = [F.col(c).asc_nulls_first() for c in order]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("slot", F.monotonically_increasing_id()).write.parquet(target)
    placed = spark.read.parquet(target).withColumn("part", F.shiftright("slot", 33))
    # one row per partition of the sort
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy("part").count().collect())
    before = itertools.accumulate((n for _, n in sizes), initial=0)
    bases = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part long, base long")
    return placed.join(F.broadcast(bases), "part").withColumn("rank", F.col("base") + F.col("slot") - F.shiftleft("part", 33)).drop("part", "base", "slot")


def _levels(n: int, height: int) -> int:
    """Levels from a block of a row of n nodes to its top: all that a small row has, else ``height``."""
    return next(h for h in range(height + 1) if ARITY ** h >= n or h == height)


def _climb(digests: list[str], height: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Digest of the node ``height`` levels above a block, and the children of each node in between."""
    queue = [(1, k // ARITY, k, d) for k, d in enumerate(digests)]
    families = []
    while queue[0][0] <= height:
        level, parent = queue[0][:2]
        run = []
        while queue and queue[0][:2] == (level, parent):
            run.append(heapq.heappop(queue)[3])
        families.append((level, parent, run))
        heapq.heappush(queue, (level + 1, parent // ARITY, parent, _hash("".join(run))))
    return queue[0][3], families


def _ways(digests: list[str], height: int, way: tuple) -> list[tuple]:
    """For each node of a block the siblings (before, after) on every level up to the root, given those of the block's top."""
    waiting = {(height, 0): way}
    for level, parent, run in reversed(_climb(digests, height)[1]):
        rest = waiting.pop((level, parent))
        for k in range(len(run)):
            waiting[level - 1, parent * ARITY + k] = (("".join(run[:k]), "".join(run[k + 1:])), *rest)
    return [waiting[0, k] for k in range(len(digests))]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in itertools.groupby(rows, key=lambda r: (r["tree"], r["block"])):
        yield list(block)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def _grouped(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, size)):
        yield _batch(part, schema)


def _rise(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("n", pa.int64()), ("digest", pa.string())])
    yield from _grouped(((b[0]["tree"], b[0]["block"], -(-b[0]["n"] // ARITY ** height), _climb([r["digest"] for r in b], _levels(b[0]["n"], height))[0]) for b in _blocks(batches)), schema)


def _by_block(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY ** height))


def _rows_up(nodes: DataFrame, height: int, folder: str) -> list[DataFrame]:
    """The nodes, and every ``height`` levels the row above them, up to one node for each tree."""
    rows = [nodes]
    while (rows[-1].agg(F.max("n")).first()[0] or 0) > 1:
        blocks = _by_block(rows[-1].select("tree", "place", "n", "digest"), height).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
        blocks.mapInArrow(partial(_rise, height=height), _NODE).write.parquet(f"{folder}{len(rows)}")
        rows.append(nodes.sparkSession.read.parquet(f"{folder}{len(rows)}"))
    return rows


def _messages_and_nodes(messages: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
    """Every block's message, followed by its nodes."""
    return _by_block(nodes, height).unionByName(messages, allowMissingColumns=True).repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("place").asc_nulls_first())


def _nodes_with_ways(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[tuple[dict, dict, tuple]]:
    for message, *block in _blocks(batches):
        for node, way in zip(block, _ways([r["digest"] for r in block], _levels(block[0]["n"], height), tuple(zip(message["before"], message["after"])))):
            yield message, node, way


def _fall(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string())), ("subroot", pa.string())])
    yield from _grouped(((node["tree"], node["place"], [b for b, _ in way], [a for _, a in way], message["subroot"]) for message, node, way in _nodes_with_ways(batches, height)), schema)


def _prove(batches: Iterator[pa.RecordBatch], height: int, root: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.string()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")), ("verified", pa.bool_())])

    def proofs() -> Iterator[tuple]:
        for message, node, way in _nodes_with_ways(batches, height):
            folded = node["received"]
            for before, after in way:
                folded = _hash(before + folded + after)
            yield node["doc_id"], node["digest"], message["subroot"], root, _hash("".join(map("".join, way))), folded, folded == root

    yield from _grouped(proofs(), schema)


def merkle_manifest(docs: DataFrame, received: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Digest, roots and inclusion proof of every document.

    Takes doc_id, source, lang, n_chars and text; other columns are ignored. ``received`` is
    the text as it arrived, by default the text itself; a document is ``verified`` if its
    digest with that text leads to the root by the original siblings. One sweep climbs
    ``height`` levels. ``proof_sha256`` is the
    digest of those siblings, from the leaf upwards. Any column may be null; a null source is
    a source of its own and comes first. Rows that repeat a doc_id within a source are leaves of
    their own, ordered by digest. An empty table has no rows and no root."""
    spark = docs.sparkSession
    folder = run_dir(spark, "manifest")
    received = F.col("text") if received is None else received
    docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), leaf_digest().alias("digest"), leaf_digest(received).alias("received")) \
        .write.parquet(f"{folder}/digests")
    ranked = _ranked(spark.read.parquet(f"{folder}/digests"), ["source", "doc_id", "digest"], f"{folder}/sorted")
    trees = ranked.groupBy(F.col("source").alias("name")).agg(F.min("rank").alias("tree"), F.count("*").alias("n"))
    leaves = ranked.join(trees, F.col("source").eqNullSafe(F.col("name"))).select("tree", (F.col("rank") - F.col("tree")).alias("place"), "n", "digest", "doc_id", "received")
    rows = _rows_up(leaves, height, f"{folder}/row")

    subroots = _ranked(rows[-1].select("tree", "digest"), ["tree"], f"{folder}/subroots")
    tops = _rows_up(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("rank").alias("place"), F.lit(subroots.count()).cast("long").alias("n"), "digest"), height, f"{folder}/top")
    root = next((r["digest"] for r in tops[-1].select("digest").take(1)), "")

    none = F.array().cast("array<string>")
    messages = spark.range(1).select(F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("block"), none.alias("before"), none.alias("after"), F.lit("").alias("subroot"))
    for nodes in reversed(tops):
        messages = _messages_and_nodes(messages, nodes, height).mapInArrow(partial(_fall, height=height), _MESSAGE) if root else messages.limit(0)
    messages = subroots.join(messages.select(F.col("block").alias("rank"), "before", "after"), "rank") \
        .select("tree", F.lit(0).cast("long").alias("block"), "before", "after", F.col("digest").alias("subroot"))
    for nodes in reversed(rows[1:]):
        messages = _messages_and_nodes(messages, nodes, height).mapInArrow(partial(_fall, height=height), _MESSAGE)
    return _messages_and_nodes(messages, leaves, height).mapInArrow(partial(_prove, height=height, root=root), _PROOF)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which every second one, by a hash of its id, lost its line breaks."""
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return merkle_manifest(spark.read.parquet(f"{folder}/documents.parquet"), F.when(lost, F.translate("text", "\n", "")).otherwise(F.col("text")))
