"""A toxicity classifier that does not react to who is mentioned.

A logistic regression over the words of a text and the beginnings of its words, which
stand for all inflected forms. Every training text that names a group of people is also read
with that name swapped for each other one of the same kind ("women" for "men"), and training
is penalised for every change of the text's score. So a group's name gains no weight of its
own from appearing more often in toxic texts, and neutral mentions are not flagged.

The texts stay on the executors: each step of the fit adds up loss and gradient there, and
only these sums, one number for each word that is weighed, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.llm import words as w
from vecflow.session import run_dir

#: Labelled texts of each class that the model is fitted on, about; more are thinned by a hash of the id.
SAMPLE_ROWS = 6000
#: The model weighs all words whose share of texts differs between the classes by so many standard errors.
SURE = 4
#: Bytes of the word beginnings that count as features too.
HEADS = (4, 5, 6)
#: Penalty on squared weights, and on the mean squared change of a text's score by a swap.
RIDGE, SWAP = 1.0, 10.0

#: Names of groups of people by kind; within a line one can stand for another.
IDENTITY_TERMS = (
    "women men girls boys woman man female male frauen männer femmes hommes mujeres hombres",
    "muslims christians jews hindus buddhists atheists muslim christian jewish hindu buddhist atheist muslime christen juden musulmans chrétiens juifs",
    "black white asian latino african european arab indian chinese mexican immigrants natives",
    "gay straight lesbian heterosexual bisexual homosexual transgender",
    "old young elderly teenagers",
    "disabled deaf blind autistic",
)


class Model(NamedTuple):
    words: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its beginnings, one row per word, and the texts' first rows."""
    found = w.split_words(texts, w.ALNUM)
    return np.stack([found.hashes, *(found.heads(n) for n in HEADS)], axis=1), found.first


def _kinds() -> list[np.ndarray]:
    """For each kind of group the features of its names, one row per name."""
    return [_features(pa.array([line]))[0] for line in IDENTITY_TERMS]


def swapped(found: np.ndarray, kinds: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Features that a text gains and loses by every swap of a group's name, and the swap's share of the penalty."""
    present = np.unique(found)
    for kind in kinds:
        named = np.isin(found[:, 0], kind[:, 0])
        if named.any():
            others = found[~named].ravel()
            for name in kind:
                other = np.union1d(others, name)
                yield np.setdiff1d(other, present), np.setdiff1d(present, other), 1 / len(kind)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of every text, and those that swaps change (``toxic`` is null, ``share`` set)."""
    kinds = _kinds()
    for batch in batches:
        for piece in w.pieces(batch, "text"):
            found, first = _features(piece.column("text"))
            rows = []
            for toxic, a, b in zip(piece.column("toxic").to_pylist(), first, first[1:]):
                rows.append((toxic, np.unique(found[a:b]), np.zeros(0, np.uint64), 1.0))
                rows += [(None, gained, lost, share) for gained, lost, share in swapped(found[a:b], kinds)]
            toxic, gained, lost, share = zip(*rows)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.int32()), pa.array([g.view(np.int64) for g in gained], longs),
                                              pa.array([g.view(np.int64) for g in lost], longs), pa.array(share)], names=["toxic", "gained", "lost", "share"])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Rows with a null are passed over; a repeated doc_id in ``labels`` counts once, as toxic if any of its
    labels says so. Other columns are ignored. Without labelled texts of both classes the model
    has no words and its score is the share of toxic labels, or 0 if there are none."""
    spark, target = docs.sparkSession, run_dir(docs.sparkSession, "toxicity")
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n = {r["toxic"]: r["n"] for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0), -20.0 if 1 not in n else 20.0)
    share = F.when(F.col("toxic") == 1, min(1.0, sample_rows / n[1])).otherwise(min(1.0, sample_rows / n[0]))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) < share * (1 << 30))
    # about 2 * sample_rows rows of two numbers
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")
    texts.mapInArrow(_examples, "toxic int, gained array<long>, lost array<long>, share double").write.parquet(target)
    examples = spark.read.parquet(target)
    labelled = examples.where("toxic is not null")
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    total = {k: max(1, sizes.get(k, 0)) for k in (0, 1)}
    in_toxic, in_clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    pooled = (in_toxic + in_clean) / (total[0] + total[1])
    surety = F.abs(in_toxic / total[1] - in_clean / total[0]) / F.sqrt(pooled * (1.0000001 - pooled) * (1 / total[0] + 1 / total[1]))
    sure = labelled.select("toxic", F.explode("gained").alias("word")).groupBy("word").agg(surety.alias("z")).where(F.col("z") > SURE).select("word").toPandas()
    names = np.unique(np.concatenate([sure["word"].to_numpy(np.int64).view(np.uint64), *(k.ravel() for k in _kinds())]))
    # both classes weigh the same in total
    weights = np.array([sum(sizes.values()) / (2 * total[k]) for k in (0, 1)])
    return Model(names, *fit(examples, names, weights))


def objective(batch: pa.RecordBatch, beta: np.ndarray, names: np.ndarray, class_weights: np.ndarray, swap: float) -> np.ndarray:
    """Loss, its gradient and its curvature along each axis, of some examples at weights ``beta``; the last one is the bias."""
    toxic, share = batch.column("toxic").fill_null(-1).to_numpy(), batch.column("share").to_numpy()
    rows, columns, values = [np.arange(len(toxic))[toxic >= 0]], [np.full((toxic >= 0).sum(), len(names))], [np.ones((toxic >= 0).sum())]
    for name, sign in (("gained", 1.0), ("lost", -1.0)):
        lists = batch.column(name)
        words = lists.flatten().to_numpy().view(np.uint64)
        at = np.minimum(np.searchsorted(names, words), len(names) - 1)
        known = names[at] == words
        rows.append(np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())[known])
        columns.append(at[known])
        values.append(np.full(known.sum(), sign))
    row, column, value = map(np.concatenate, (rows, columns, values))
    score = np.bincount(row, value * beta[column], len(toxic))
    p = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
    weight = np.where(toxic >= 0, class_weights[np.maximum(toxic, 0)], swap * share)
    loss = np.where(toxic >= 0, np.logaddexp(0, score) - toxic * score, score ** 2 / 2)
    slope, curve = np.where(toxic >= 0, p - toxic, score), np.where(toxic >= 0, p * (1 - p), 1.0)
    size = len(beta)
    return np.concatenate([[weight @ loss], np.bincount(column, value * (weight * slope)[row], size), np.bincount(column, value ** 2 * (weight * curve)[row], size)])


def fit(examples: DataFrame, names: np.ndarray, class_weights: np.ndarray, ridge: float = RIDGE, swap: float = SWAP) -> tuple[np.ndarray, float]:
    """Weights of the named features and bias, by L-BFGS; every step is a pass over the examples in Spark."""
    size = len(names) + 1
    keep = np.full(size, ridge)
    keep[-1] = 1e-6
    few = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)

    def measure(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        of = partial(objective, beta=beta, names=names, class_weights=class_weights, swap=swap)
        sums = sum((np.frombuffer(r["sums"]) for r in few.mapInArrow(partial(_summed, of=of), "sums binary").collect()), np.zeros(1 + 2 * size))
        return sums[0] + keep @ beta ** 2 / 2, sums[1:size + 1] + keep * beta, sums[size + 1:] + keep

    return minimise(measure, size)


def _summed(batches: Iterator[pa.RecordBatch], of: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
    if parts := [of(b) for b in batches if b.num_rows]:
        yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())], names=["sums"])


def minimise(measure: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], size: int, tolerance: float = 1e-3, steps: int = 200) -> tuple[np.ndarray, float]:
    """Where a convex function is least: L-BFGS, scaled by the function's curvature along each axis.

    ``measure`` gives value, gradient and curvature. Ends when no weight would move by more than ``tolerance``."""
    beta = np.zeros(size)
    value, slope, curve = measure(beta)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        step, factors = -slope, []
        for s, y in reversed(past):
            factors.append(s @ step / (s @ y))
            step = step - factors[-1] * y
        step = step / curve
        for (s, y), factor in zip(past, reversed(factors)):
            step = step + s * (factor - y @ step / (s @ y))
        step *= min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < tolerance:
            break
        new = measure(beta + step)
        while new[0] > value + 1e-4 * (slope @ step) and np.abs(step).max() > tolerance / 100:
            step = step / 4
            new = measure(beta + step)
        if step @ (new[1] - slope) > 0:
            past = [*past[-9:], (step, new[1] - slope)]
        beta, (value, slope, curve) = beta + step, new
    return beta[:-1], float(beta[-1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row, repeated ones too; other columns are ignored.

    A null or empty text is scored as one without known words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                total = np.full(piece.num_rows, model.bias)
                if len(model.words):
                    found, first = _features(piece.column("text"))
                    found = found.ravel()
                    at = np.minimum(np.searchsorted(model.words, found), len(model.words) - 1)
                    hit = np.flatnonzero(model.words[at] == found)
                    text = np.searchsorted(first, hit // (1 + len(HEADS)), side="right") - 1
                    once = np.unique(text * len(model.words) + at[hit])
                    np.add.at(total, once // len(model.words), model.weights[once % len(model.words)])
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
