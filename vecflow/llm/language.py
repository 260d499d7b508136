"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes with the counts of the
bytes that followed. A byte that a context has not seen is coded with an escape and then
by the next shorter context, down to a uniform code. The counts are frozen after
training, so the code length of every (context, byte) is a table entry and a text's
length in a language is a sum of look-ups. The shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.llm.words import pieces, text_bytes

#: Labelled documents of each language that are counted, about; a longer list is thinned by a hash of the row's id.
SAMPLE_ROWS = 2000
#: Contexts kept at each length, at most; the more frequent stay.
CONTEXTS = 20_000
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Model(NamedTuple):
    languages: list[str]
    #: Class of each byte; bytes that training never saw share the last one.
    classes: np.ndarray
    #: Row of ``states`` for the last two bytes, and state for a row and the byte before them.
    rows: np.ndarray
    states: np.ndarray
    #: Bits for each language, and for each state and class of the next byte.
    bits: np.ndarray
    width: int


def _contexts(data: np.ndarray, borders: np.ndarray) -> list[np.ndarray]:
    """The last, second last and third last byte before every byte; 0 before a text's start."""
    out = []
    starts = borders[:-1][np.diff(borders) > 0]
    for back in (1, 2, 3):
        before = np.zeros(len(data), dtype=np.uint8)
        before[back:] = data[:-back]
        for k in range(back):
            at = starts + k
            before[at[at < len(data)]] = 0
        out.append(before)
    # a text of one or two bytes has cleared bytes of the next text, whose own contexts there are 0 anyway
    return out


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            languages = np.array(piece.column("lang").to_pylist())
            for language in np.unique(languages):
                data, borders = text_bytes(piece.column("text").filter(pa.array(languages == language)))
                data = _LOWER[data]
                x1, x2, x3 = (x.astype(np.uint32) for x in _contexts(data, borders))
                grams, counts = np.unique(x3 << 24 | x2 << 16 | x1 << 8 | data, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([str(language)] * len(grams)), pa.array(grams, pa.int64()), pa.array(counts, pa.int64())],
                                                 names=["lang", "gram", "n"])


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from rows with ``doc_id``, ``text`` and ``lang``; rows without text or lang are passed over."""
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model([], *[np.zeros(0)] * 4, 0)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_rows / n))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    counted = rows.where(drawn).mapInArrow(_count_bytes, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return build(sorted(sizes), counted["lang"].to_numpy(), counted["gram"].to_numpy().astype(np.uint32), counted["n"].to_numpy().astype(float))


def build(languages: list[str], lang: np.ndarray, grams: np.ndarray, n: np.ndarray) -> Model:
    """The model of counted four-byte strings: three bytes of context and the next one."""
    which = np.searchsorted(languages, lang.astype(str))
    seen = np.unique(grams & 255)
    classes = np.full(256, len(seen), dtype=np.int64)
    classes[seen] = np.arange(len(seen))
    width = len(seen) + 1
    least = max(2.0, n.sum() / CONTEXTS)
    kept = [np.zeros(1, dtype=np.uint32)]
    for order in (1, 2, 3):
        context = (grams >> 8) & np.uint32((1 << 8 * order) - 1)
        values, inverse = np.unique(context, return_inverse=True)
        kept.append(values[np.bincount(inverse, n) >= least])
    firsts = np.cumsum([0, *map(len, kept)])
    bits = np.empty((len(languages), firsts[-1], width), dtype=np.float32)
    state = {0: {0: 0}}
    for order, contexts in enumerate(kept):
        counts = np.zeros((len(languages), len(contexts), width))
        context = (grams >> 8) & np.uint32((1 << 8 * order) - 1)
        at = np.minimum(np.searchsorted(contexts, context), max(0, len(contexts) - 1))
        hit = contexts[at] == context if len(contexts) else np.zeros(len(context), dtype=bool)
        np.add.at(counts, (which[hit], at[hit], classes[grams[hit] & 255]), n[hit])
        if order:
            state[order] = {int(c): int(firsts[order]) + k for k, c in enumerate(contexts)}
            shorter = [state[order - 1][int(c) & ((1 << 8 * (order - 1)) - 1)] for c in contexts]
            below = bits[:, shorter, :].astype(float)
        else:
            below = np.full((len(languages), 1, width), 8.0)
        total, kinds = counts.sum(axis=2, keepdims=True), (counts > 0).sum(axis=2, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            coded = np.where(counts > 0, -np.log2(counts / (total + kinds)), below - np.log2(kinds / (total + kinds)))
        bits[:, firsts[order]:firsts[order + 1]] = np.where(total > 0, coded, below)
    # rows 0 to 255 stand for the last byte alone, where no context of two bytes was kept
    rows = np.tile(np.arange(256), 256)
    table = [np.full(256, state[1].get(x, 0)) for x in range(256)]
    for context, own in state[2].items():
        rows[context] = len(table)
        table.append(np.full(256, own))
    for context, own in state[3].items():
        table[rows[context & 0xFFFF]][context >> 16] = own
    return Model(languages, classes, rows, np.concatenate(table), bits.reshape(len(languages), -1), width)


def code_lengths(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each text in each language, and its bytes."""
    data, borders = text_bytes(texts)
    data = _LOWER[data]
    sizes = np.diff(borders)
    out = np.zeros((len(model.languages), len(texts)))
    if len(data):
        x1, x2, x3 = _contexts(data, borders)
        state = model.states[model.rows[x2.astype(np.int64) << 8 | x1] << 8 | x3]
        entry = state * model.width + model.classes[data]
        for k in range(len(model.languages)):
            out[k, sizes > 0] = np.add.reduceat(model.bits[k][entry], borders[:-1][sizes > 0], dtype=np.float64)
    return out, sizes


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` with lang_pred, lang_score and bits_per_byte.

    ``lang_pred`` is the language with the shortest code (of equal ones the first by
    name), ``lang_score`` its probability if all languages are as likely beforehand.
    A text that is null, empty or without a letter is ``und`` with score 0, as is
    every text if the model knows no language. Only ``text`` is looked at."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "_text"):
                bits, sizes = code_lengths(model, piece.column("_text"))
                best = bits.argmin(axis=0)
                least = bits.min(axis=0)
                score = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=0)
                columns = [piece.column(n) for n in keep]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([model.languages[k] for k in best]), pa.array(score), pa.array(least / np.maximum(sizes, 1))],
                                                 names=[*keep, *made])

    made = ["lang_pred", "lang_score", "bits_per_byte"]
    keep = [c for c in docs.columns if c not in made]
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rest = docs.select(*[F.col(f"`{c}`") for c in keep])
    if not model.languages:
        return rest.select("*", F.lit(UNDETERMINED).alias(made[0]), F.lit(0.0).alias(made[1]), F.lit(0.0).alias(made[2]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema) + ", lang_pred string, lang_score double, bits_per_byte double"
    found = rest.withColumn("_text", F.col("text")).mapInArrow(predict, schema)
    return found.withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED)) \
        .withColumn("lang_score", F.when(lettered, F.col("lang_score")).otherwise(0.0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds of documents outside the held-out part."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "bits_per_byte")
