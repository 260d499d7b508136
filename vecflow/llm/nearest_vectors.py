"""Approximate nearest neighbours by cosine, with a forest of hash prefixes.

Every tree of the forest gives a vector a string of 32 bits, the sides of 32 random
planes it lies on, and holds the strings in sorted order. A query goes down all trees to
the longest prefix, of one length in all of them, that enough vectors share. Only those are
compared exactly.

The indexed vectors are split into blocks of a fixed number, each with a forest of its
own, and the queries visit all blocks; a block's best few per query are all that is
gathered. Nothing is left out of the index and no bucket has a limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS = 32
TREES = 64
#: How many places in the trees the prefixes have to cover, as a share of the block. Nearest
#: vectors at 65 degrees, hardly nearer than the rest, are found in nine of ten cases.
SHARE = 0.6
#: One tree's prefix has to cover so many vectors, or all there are.
LEAST = 256
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


class Forest:
    """Sorted hash strings of one block's vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).normal(size=(TREES, vectors.shape[1], BITS))
        self.trees = []
        for hashes in self.hash(vectors):
            order = np.argsort(hashes, kind="stable")
            self.trees.append((hashes[order], order))

    def hash(self, vectors: np.ndarray):
        values = np.int64(1) << np.arange(BITS - 1, -1, -1)
        for planes in self.planes:
            yield (vectors @ planes > 0) @ values

    def candidates(self, queries: np.ndarray):
        """For each query the numbers of the vectors to compare with."""
        hashes = list(self.hash(queries))

        places = np.zeros((TREES, 2, len(queries)), dtype=np.int64)

        def covered(depth: np.ndarray) -> np.ndarray:
            """How many ``places`` of each tree share the first ``depth`` bits of each query."""
            rest = BITS - depth
            for t, (known, _) in enumerate(self.trees):
                low = hashes[t] >> rest << rest
                places[t] = np.searchsorted(known, [low, low + (1 << rest)])
            return places[:, 1] - places[:, 0]

        # a shorter prefix covers all that a longer one does, so the longest that covers enough is found by halving
        depth, step = np.zeros(len(queries), dtype=np.int64), BITS
        while step:
            longer = np.minimum(depth + step, BITS)
            rows = covered(longer)
            enough = (rows.sum(axis=0) >= SHARE * len(self.vectors)) & (rows.max(axis=0) >= min(LEAST, len(self.vectors)))
            depth, step = np.where(enough, longer, depth), step // 2
        covered(depth)
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), dtype=bool)
            for t, (_, order) in enumerate(self.trees):
                found[order[places[t, 0, q]:places[t, 1, q]]] = True
            yield np.flatnonzero(found)


def _search(k: int):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        rows: list[list] = [[], [], []]
        if queries.num_rows and block.num_rows:
            asked, vectors = _matrix(queries), _matrix(block)
            ids, own = block.column("id").to_numpy(), queries.column("id").to_numpy()
            sizes = np.sqrt((vectors * vectors).sum(axis=1))
            units = vectors / sizes[:, None]
            for q, near in enumerate(Forest(units).candidates(asked)):
                near = near[ids[near] != own[q]]
                close = units[near] @ asked[q]
                if len(near) > k:  # all that can be among the first k after exact scoring
                    least = np.partition(close, -k)[-k]
                    near = near[close >= least - 1e-9 * np.abs(close).max()]
                score = (vectors[near] * asked[q]).sum(axis=1) / (sizes[near] * np.sqrt((asked[q] * asked[q]).sum()))
                first = np.lexsort((ids[near], -score))[:k]
                for column, values in zip(rows, (np.full(len(first), own[q]), ids[near][first], score[first])):
                    column.append(values)
        return pa.table({name: pa.array(np.concatenate(column) if column else [], kind)
                         for name, column, kind in zip(("query_id", "vec_id", "score"), rows, (pa.int64(), pa.int64(), pa.float64()))})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` for each of ``queries``, both with vec_id and embedding.

    Returns query_id, rank (from 1), vec_id and score, the exact cosine; of equal scores the
    smaller vec_id comes first. A query's own id is no answer. Rows without vec_id take no
    part, nor do vectors that are null, empty, zero or hold a null, NaN or infinity. Vectors
    meet others of their length only. Rows that repeat a vec_id count once. Other columns are ignored."""
    def sound(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return rows.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)) \
            .select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), F.size("embedding").alias("dim")).dropDuplicates(["id"])

    indexed, asked = sound(vectors), sound(queries)
    blocks = max(1, -(-indexed.count() // BLOCK_VECTORS))
    chunks = max(1, -(-asked.count() // BLOCK_QUERIES))
    part = lambda n: F.pmod(F.xxhash64("id", F.lit("part")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("chunk", part(chunks)).withColumn("block", every(blocks))
    right = indexed.withColumn("block", part(blocks)).withColumn("chunk", every(chunks))
    found = left.groupBy("dim", "block", "chunk").cogroup(right.groupBy("dim", "block", "chunk")).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
