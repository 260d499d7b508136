import hashlib
import random
import re

from vecflow.llm.decontamination import document_contamination, find_passages


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def brute_force(text, items):
    own, hit, names = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(13, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                if item is not None:
                    names.add(str(item))
    return len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own)


def test_matches_brute_force(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choices(["a", "b", "été", "Word", "7x", "the"], k=n))
    items = [(n, text(rng.choice([13, 14, 30, 60]))) for n in range(12)] + [(20, "short one"), (20, "tiny"), (None, text(20)), (21, None), (22, ""), (3, text(15)), (23, "x, y! z w")]
    docs = [(n, " ".join(rng.choice([text(rng.randint(1, 40)), (rng.choice(items)[1] or "")[rng.randint(0, 9):]]) for _ in range(rng.randint(1, 9)))) for n in range(150)]
    docs += [(200, None), (201, ""), (202, "Short-ONE"), (202, "Short-ONE"), (None, "tiny"), (203, "filler " * 40_000 + items[4][1]), (204, "one short"), (205, "x y Z"), (206, "w")]
    frame = spark.createDataFrame([(n, x, 0, "k") for n, x in docs], "doc_id long, text string, n_hit int, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = [brute_force(t, items) for _, t in docs]
    for block in (100_000, 150):
        got = find_passages(frame, benchmark, ["doc_id", "n_hit"], block).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
        assert [tuple(r) for r in got] == [(n, *x) for (n, _), x in zip(docs, expected)]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in find_passages(docs, none).collect()] == [(2, 0, False)]
    assert find_passages(docs.limit(0), none).collect() == []


def test_every_document_is_judged(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, document_contamination(spark, small_dir).collect())) == sorted((n, *brute_force(t, items)) for n, t in docs)
