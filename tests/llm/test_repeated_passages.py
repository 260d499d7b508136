import hashlib
import random

import numpy as np
import pyarrow as pa

from vecflow.llm import repeated_passages
from vecflow.llm.repeated_passages import document_repeats, remove_repeated_passages, suffix_array


def brute_force(rows):
    first = {}
    for doc, text in sorted(((d, (t or "").encode()) for d, t in rows), key=lambda r: r[0]):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], doc)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc, len(data), sum(gone), sum(a < b for a, b in zip(b"\0" + gone, gone)), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_suffix_array():
    rng = random.Random(8)
    for _ in range(300):
        text = rng.choices(range(1, rng.choice([2, 3, 9])), k=rng.randint(0, 60))
        assert suffix_array(np.array(text, dtype=np.int64)).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_matches_brute_force(spark):
    rng = random.Random(9)
    words = ["été ", "alpha ", "be ", "gamma, ", "d", "\n"]
    text = lambda n: "".join(rng.choices(words, k=n))
    shared = [text(n) for n in (12, 15, 40, 80)]
    rows = [(n, "".join(rng.choice([text(rng.randint(1, 30)), rng.choice(shared)[rng.randint(0, 9):]]) for _ in range(rng.randint(1, 8)))) for n in range(150)]
    rows += [(200, None), (201, ""), (202, "x" * 49), (203, "x" * 300), (204, "y" + "x" * 120 + "z"), (205, "x" * 50), (206, rows[3][1]), (207, rows[3][1]), (1000, text(30_000) + shared[3])]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(n, t, 1) for n, t in rows], "doc_id long, text string, start int").repartition(3)
    assert sorted(map(tuple, remove_repeated_passages(frame).drop("kept").collect())) == brute_force(rows)


def test_odd_rows(spark):
    text = "one passage that is just a little longer than fifty bytes"
    frame = spark.createDataFrame([(None, text), (2, text), (2, text), (3, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(frame).collect()) == [(0, 0), (2, 0), (2, 0), (3, len(text))]
    assert remove_repeated_passages(frame.limit(0)).collect() == []


def test_every_document(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_repeats(spark, small_dir).collect())) == brute_force(rows)


def common_line(n):
    """Documents with one line in ever new surroundings."""
    rng = random.Random(10)
    around = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(20, 40)))
    return [(k, f"{around()}\nThis line of sixty bytes stands in every document, each time.\n{around()}") for k in range(n)]


def to_compare(rows):
    docs = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})
    return list(repeated_passages._deal(1)([docs]))


def test_no_gram_is_sorted_beyond_the_bound():
    letters = {}
    for batch in repeated_passages._compare(to_compare(common_line(20_000))):
        for r in batch.to_pylist():
            if r["gram"] is not None and not r.get("crowded"):
                letters[r["gram"]] = letters.get(r["gram"], 0) + r["count"] + 49
    assert max(letters.values(), default=0) <= repeated_passages.SORT_BYTES


def test_large_groups_are_compared_in_parts(monkeypatch):
    rows = common_line(20_000)
    monkeypatch.setattr(repeated_passages, "COMPARED", 20_000)
    found = [r for batch in repeated_passages._compare(to_compare(rows)) for r in batch.to_pylist()]
    assert all(r["crowded"] or r["gram"] is None for r in found)
    assert {r["doc_id"] for r in found} == {k for k, _ in rows}


def test_a_common_line_in_new_surroundings(spark):
    rows = common_line(20_000) + [(20_000, "x" * 300), (20_001, "x" * 90)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, remove_repeated_passages(frame).drop("kept").collect())) == brute_force(rows)
