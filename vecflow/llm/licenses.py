"""License notices in texts, also misspelt ones.

A notice may be off by a few letters. Its phrase is split into one more part than errors
are allowed, so at least one part stands in the text as it is (pigeonhole). Those exact
parts are looked up first, and only around them does the regex library's bounded-error
matching decide, which also tells the span and the number of errors.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.llm.words import pieces

#: Phrase, label and errors allowed. An exact place of one of the first four is a base place.
NOTICES = (
    ("gnu general public license", "gpl", 3),
    ("apache license", "apache", 1),
    ("cc by", "cc-by", 0),
    ("mit license", "mit", 1),
    ("gnu lesser general public license", "lgpl", 3),
    ("mozilla public license", "mpl", 2),
    ("eclipse public license", "epl", 2),
    ("creative commons attribution", "cc-by", 3),
    ("permission is hereby granted free of charge", "mit", 4),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("dedicated to the public domain", "public-domain", 3),
)
BASE = 4

_WORD = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD else 32 for b in range(256))

NOTICE = "struct<label: string, base: boolean, word: long, errors: int, text: string>"


def _parts(phrase: bytes, errors: int) -> list[tuple[int, bytes]]:
    """The phrase, with the spaces around it, in ``errors`` + 1 parts, and where they start."""
    cuts = [len(phrase) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


_SEARCHES = [(f" {phrase} ".encode(), label, errors, k < BASE, _parts(f" {phrase} ".encode(), errors),
              regex.compile(b"(?b) (?:%s){e<=%d} " % (phrase.encode(), errors))) for k, (phrase, label, errors) in enumerate(NOTICES)]


def search(texts: list[bytes]) -> tuple[list[int], list[list[dict]]]:
    """Number of words and notices of each text."""
    plain, counts, borders = [], [], [0]
    for text in texts:
        words = text.translate(_PLAIN).split()
        counts.append(len(words))
        plain.append(b" %s " % b" ".join(words))
        borders.append(borders[-1] + len(plain[-1]))
    joined = b"".join(plain)
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    found: list[dict] = [{} for _ in texts]
    for phrase, label, errors, base, parts, pattern in _SEARCHES:
        for offset, part in parts:
            at = joined.find(part)
            while at >= 0:
                text = bisect.bisect_right(borders, at) - 1
                low, high = borders[text], borders[text + 1]
                start = at - offset
                if start >= low and joined.startswith(phrase, start) and start + len(phrase) <= high:
                    span, wrong = (start, start + len(phrase)), 0
                elif errors and (m := pattern.search(joined, max(low, start - errors), min(high, start + len(phrase) + errors))):
                    span, wrong = m.span(), sum(m.fuzzy_counts)
                else:
                    span = None
                if span:
                    found[text].setdefault((label, span[0]), {
                        "label": label, "base": base and not wrong, "word": int(np.subtract(*np.searchsorted(spaces, (span[0], low)))), "errors": wrong,
                        "text": joined[span[0] + 1:span[1] - 1].decode(errors="replace")})
                at = joined.find(part, at + 1)
    return counts, [sorted(x.values(), key=lambda n: (n["word"], n["label"])) for x in found]


def find_notices(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and notices of every row, other columns dropped.

    A notice has its label, whether it is a base place, its first word (counted from 0), its
    errors and its words. Case, punctuation and line breaks do not matter. A null or empty
    text has no words and no notices; repeated rows and rows without doc_id stay as they are."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("base", pa.bool_()), ("word", pa.int64()), ("errors", pa.int32()), ("text", pa.string())]))
        for batch in batches:
            for piece in pieces(batch, "text"):
                counts, notices = search([x or b"" for x in piece.column("text").cast(pa.binary()).to_pylist()])
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(counts, pa.int64()), pa.array(notices, kind)], names=["doc_id", "n_words", "notices"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, n_words long, notices array<{NOTICE}>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, and how surely its best notice is one."""
    base = F.filter("notices", lambda n: n["base"])
    words = F.transform(base, lambda n: n["word"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    surest = F.array_max(F.transform("notices", lambda n: 1 - n["errors"] / F.greatest(F.length(n["text"]), n["errors"] + 1)))
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"), F.coalesce(surest, F.lit(0.0)).cast("double").alias("score"))
