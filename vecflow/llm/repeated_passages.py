"""Byte strings that a document with a smaller id has too, cut out by suffix sorting.

Suffixes are sorted by the difference-cover algorithm: those at two of every three places
are sorted by their first three letters, named, and sorted fully by recursion on the
names; the rest follow from them and are merged in. Equal strings are then neighbours.

The suffixes are dealt to tasks by content. The least hash among the 20-byte grams of a
50-byte string is the same wherever the string stands, so equal strings always meet. That
also shows beforehand what cannot repeat: neighbouring strings with the same least gram
form a stretch, and only stretches whose gram occurs in several documents, in different
surroundings, are sorted at all. Stretches that are equal as a whole need no sorting.

A gram with more text than one task should sort, such as a common line in ever new
surroundings, is crowded. Its strings are dealt out again one by one, by a hash of all their
bytes, and the smallest document of each is found by a grouped minimum, which no number of
equal strings makes large.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecflow.llm import words as w
from vecflow.session import shared_dir

LENGTH = 50
GRAM = 20
#: Text for one group of grams that is looked at together.
GROUP_BYTES = 16 << 20
#: Stretches compared at a time.
COMPARED = 1 << 21
#: Letters of one gram that are sorted together at most; a gram with more is crowded.
SORT_BYTES = 1 << 20

_VALUES = w.mix(np.arange(1, 257, dtype=np.uint64) * w._STEP)


def _codes(*columns: np.ndarray) -> np.ndarray:
    """Numbers in the order of the rows of several columns."""
    out = columns[0]
    for column in columns[1:]:
        top = int(column.max(initial=0)) + 1
        if int(out.max(initial=0)) >= (1 << 62) // top:
            out = np.unique(out, return_inverse=True)[1]
        out = out * top + column
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in sorted order; letters are positive integers."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda k: text[k:].tolist()), dtype=np.int64)
    t = np.concatenate([text.astype(np.int64), np.zeros(3, dtype=np.int64)])
    # where n % 3 = 1, an empty suffix keeps the two parts of the recursion apart
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    distinct, names = np.unique(_codes(t[sampled], t[sampled + 1], t[sampled + 2]), return_inverse=True)
    order = np.argsort(names) if len(distinct) == len(names) else suffix_array(names + 1)
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    order = sampled[order]
    order = order[order < n]
    by_one = _codes(t[:n], rank[1:n + 1])
    by_two = _codes(t[:n], t[1:n + 1], rank[2:n + 2])
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one[rest])]
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(len(order))
    place[rest] = np.arange(len(rest))
    for part, code in ((order[order % 3 == 1], by_one), (order[order % 3 == 2], by_two)):
        place[part] += np.searchsorted(code[rest], code[part])
        place[rest] += np.searchsorted(code[part], code[rest])
    out = np.empty(n, dtype=np.int64)
    out[place] = np.arange(n)
    return out


def _stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring strings with the same least gram: that gram's hash, a hash of all
    their bytes, the first string's place and their number."""
    n = len(data)
    power, inverse = w._power_table(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * power[:n], out=sums[1:])
    least = w.mix((sums[GRAM:] - sums[:n + 1 - GRAM]) * inverse[:n + 1 - GRAM])
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(start, len(least)))
    whole = w.mix((sums[start + count + LENGTH - 1] - sums[start]) * inverse[start] + count.astype(np.uint64))
    return least[start], whole, start, count


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: the upper bytes of small
    numbers lie together and shrink to nothing in a compressed shuffle."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _deal(groups: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                data, borders = w.text_bytes(piece.column("text"))
                found = []
                for doc, a, b in zip(piece.column("doc_id").to_pylist(), borders, borders[1:]):
                    if b - a >= LENGTH:
                        gram, whole, start, count = _stretches(data[a:b])
                        found.append((gram, whole, np.full(len(start), doc), start, count))
                if not found:
                    continue
                gram, whole, doc, start, count = map(np.concatenate, zip(*found))
                group = (gram >> np.uint64(32)) % np.uint64(groups)
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                columns = {"gram": gram.astype(np.uint32), "whole": whole, "doc": doc.astype(np.int64), "start": start, "count": count}
                rows = [{"group_id": g, **{name: _planes(values[o]) for name, values in columns.items()}}
                        for g, o in ((g, order[a:b]) for g, (a, b) in enumerate(itertools.pairwise(cuts)) if a < b)]
                yield pa.RecordBatch.from_pylist(rows, schema=DEALT)

    return deal


DEALT = pa.schema([("group_id", pa.int64()), *((name, pa.binary()) for name in ("gram", "whole", "doc", "start", "count"))])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is known of each repeated stretch without its text: all of it stands in a
    smaller document (``gram`` null), or it has to be sorted with others of its gram, or
    looked at string by string where the gram is crowded. Of a group too large to be compared
    at once, all that does not repeat within its part counts as crowded."""
    def judge(rows: list[dict], parted: bool) -> Iterator[pa.RecordBatch]:
        read = lambda name, kind: np.concatenate([_from_planes(r[name], kind) for r in rows])
        gram, whole, doc, start, count = (read(*x) for x in (("gram", np.uint32), ("whole", np.uint64), ("doc", np.int64), ("start", np.int64), ("count", np.int64)))
        order = np.lexsort((doc, whole, gram))
        gram, whole, doc, start, count = (x[order] for x in (gram, whole, doc, start, count))
        new_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
        new_whole = new_gram | np.concatenate([[True], whole[1:] != whole[:-1]])
        grams, wholes = np.flatnonzero(new_gram), np.flatnonzero(new_whole)
        repeats = doc > np.repeat(doc[wholes], np.diff(np.append(wholes, len(doc))))
        several = (np.minimum.reduceat(doc, grams) < np.maximum.reduceat(doc, grams)) & (np.add.reduceat(new_whole.astype(np.int64), grams) > 1)
        unsure = ~repeats & (parted | np.repeat(several, np.diff(np.append(grams, len(doc)))))
        letters = np.add.reduceat(np.where(unsure, count + LENGTH - 1, 0), grams)
        crowded = unsure & (parted | np.repeat(letters > SORT_BYTES, np.diff(np.append(grams, len(doc)))))
        take = np.flatnonzero(repeats | unsure)
        key = gram[take].astype(np.int64) + (rows[0]["group_id"] << 32)
        for a in range(0, len(take), 50_000):
            t = take[a:a + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(doc[t]), pa.array(start[t]), pa.array(count[t]), pa.array(key[a:a + 50_000], mask=repeats[t]), pa.array(crowded[t])],
                                             names=["doc_id", "start", "count", "gram", "crowded"])

    rows = (r for batch in batches for r in batch.to_pylist())
    for _, group in itertools.groupby(rows, key=lambda r: r["group_id"]):
        held, size, parted = [], 0, False
        for row in group:
            if size > COMPARED:
                yield from judge(held, True)
                held, size, parted = [], 0, True
            held.append(row)
            size += len(row["start"]) // 8
        yield from judge(held, parted)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of stretches."""
    for batch in batches:
        for piece in w.pieces(batch, "text"):
            rows = []
            for doc, text, stretches in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist(), piece.column("stretches").to_pylist()):
                data = text.encode()
                rows += [(s["gram"], doc, s["start"], data[s["start"]:s["start"] + s["count"] + LENGTH - 1]) for s in stretches]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             names=["gram", "doc_id", "start", "part"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash and the place of every string of stretches."""
    for batch in batches:
        for piece in w.pieces(batch, "part"):
            data, borders = w.text_bytes(piece.column("part"))
            n = len(data)
            power, inverse = w._power_table(n + 1)
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(_VALUES[data] * power[:n], out=sums[1:])
            row = np.repeat(np.arange(len(piece)), np.diff(borders))
            at = np.flatnonzero(np.arange(n) + LENGTH <= borders[1:][row])
            row = row[at]
            gram, doc, start = (piece.column(c).to_numpy()[row] for c in ("gram", "doc_id", "start"))
            string = w.mix((sums[at + LENGTH] - sums[at]) * inverse[at]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (gram, string, doc, start + at - borders[row])], names=["gram", "string", "doc_id", "start"])


def _find_strings(parts: DataFrame) -> DataFrame:
    """Runs of strings that a smaller document has too, for stretches of crowded grams."""
    strings = parts.mapInArrow(_strings, "gram long, string long, doc_id long, start long")
    several = strings.groupBy("gram", "string").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")).where("lowest < highest")
    places = strings.join(several, ["gram", "string"]).where("doc_id > lowest")
    run = F.col("start") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("start"))
    return places.select("doc_id", "start", run.alias("run")).groupBy("doc_id", "run") \
        .agg(F.min("start").alias("start"), (F.max("start") - F.min("start") + 1).alias("count")).drop("run")


def repeated_strings(parts: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each part the places of its strings that a part of a smaller document has too."""
    sizes = np.array([len(p) for p in parts])
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = np.frombuffer(b"\0".join(parts) + b"\0" * (LENGTH + 8), dtype=np.uint8)
    n = int(first[-1])
    # a border is a letter of its own, before all bytes
    letters = text[:n].astype(np.int64) + 2
    letters[first[1:] - 1] = 1
    order = suffix_array(letters)
    part = np.repeat(np.arange(len(parts)), sizes + 1)
    whole = np.arange(n) + LENGTH < first[1:][part]
    order = order[whole[order]]
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    packed = np.ascontiguousarray(eight).view(np.uint64).ravel()
    for k in (*range(0, LENGTH - 7, 8), LENGTH - 8):
        same &= packed[order[1:] + k] == packed[order[:-1] + k]
    starts = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else np.zeros(0, dtype=np.int64)
    owner = docs[part[order]]
    least = np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, len(order)))) if len(order) else owner
    hits = np.sort(order[owner > least])
    return [h - f for h, f in zip(np.split(hits, np.searchsorted(hits, first[1:-1])), first)]


def _sort_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of stretches that come in the order of their grams."""
    def judged(rows: list[tuple]) -> pa.RecordBatch:
        out = [[], [], []]
        for (_, doc, start, _), places in zip(rows, repeated_strings([r[3] for r in rows], np.array([r[1] for r in rows]))):
            for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else ():
                for column, value in zip(out, (doc, start + int(run[0]), len(run))):
                    column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["doc_id", "start", "count"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("gram", "doc_id", "start", "part"))):
            if size > SORT_BYTES and row[0] != held[-1][0]:
                yield judged(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield judged(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in w.pieces(batch, "text"):
            rows = []
            for text, stretches in zip(piece.column("text").to_pylist(), piece.column("stretches").to_pylist()):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                for s in stretches or ():
                    change[min(s["start"], len(data))] += 1
                    change[min(s["start"] + s["count"] + LENGTH - 1, len(data))] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row without the bytes of 50-byte strings that a smaller doc_id has too.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, n_bytes,
    n_removed, n_spans (longest removed runs), kept_sha256 and kept (the remaining bytes,
    which need not be whole characters). A null text is empty. A row without doc_id neither
    loses bytes nor takes them from others; rows that repeat a doc_id are one document."""
    shared_dir(docs.sparkSession)
    every = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = every.where("doc_id is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    dealt = named.mapInArrow(_deal(groups), "group_id long, gram binary, whole binary, doc binary, start binary, count binary")
    known = dealt.repartition("group_id").sortWithinPartitions("group_id").mapInArrow(_compare, "doc_id long, start long, count long, gram long, crowded boolean").checkpoint()

    # all joins take the same rows under new names, so that Spark shuffles the texts once
    texts = named.select(F.col("doc_id").alias("id"), F.col("text").alias("body"))
    back = ["id as doc_id", "body as text", "stretches"]

    def parts(stretches: DataFrame) -> DataFrame:
        of = stretches.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "count", "gram")).alias("stretches"))
        return texts.join(of, "id").selectExpr(*back).mapInArrow(_cut_out, "gram long, doc_id long, start long, part binary")

    found = parts(known.where("gram is not null and not crowded")).repartition("gram").sortWithinPartitions("gram").mapInArrow(_sort_stretches, "doc_id long, start long, count long")
    crowded = known.where("crowded")
    if not crowded.isEmpty():
        found = found.unionByName(_find_strings(parts(crowded)))
    repeats = known.where("gram is null").drop("gram", "crowded").unionByName(found).groupBy(F.col("doc_id").alias("id")) \
        .agg(F.collect_list(F.struct("start", "count")).alias("stretches"))
    unnamed = every.where("doc_id is null").withColumn("stretches", F.lit(None).cast("array<struct<start: long, count: long>>"))
    return texts.join(repeats, "id", "left").selectExpr(*back).unionByName(unnamed).mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What earlier documents repeat of every document."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
