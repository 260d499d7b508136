import itertools
import random
import re

from vecflow.llm.near_duplicates import allowed_errors, near_duplicates


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (i, len(sets[i]), find(i), find(i) == i) for i in sets}


def test_allowed_errors_cover_the_distance():
    errors = allowed_errors(30, 16)
    assert sum(e + 1 for e in errors) == 31


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(400)]
    rows, n = [], 0
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 60, 300]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((n, " ".join(copy)))
            n += 1
    passage = rng.choices(vocabulary, k=60)
    for _ in range(40):
        rows.append((n, " ".join(rng.choices(vocabulary, k=20) + passage + rng.choices(vocabulary, k=20))))
        n += 1
    rows += [(n, None), (n + 1, ""), (n + 2, " \t"), (n + 3, "One two"), (n + 4, "one\ntwo "), (n + 5, "two one"), (n + 6, "x " * 30000)]
    rng.shuffle(rows)
    got = near_duplicates(spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component_id long")).collect()
    assert {r.doc_id: tuple(r) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_odd_rows(spark):
    text = "a b c d e f g"
    got = near_duplicates(spark.createDataFrame([(None, text), (3, text), (3, text), (5, text), (None, "alone here")], "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (5, 3, 3, False), (None, 1, None, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_id_with_an_empty_text(spark):
    text = " ".join(f"w{n}" for n in range(40))
    rows = [(1, text), (2, text + " more"), (1, None), (1, " \n"), (3, "")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 0, 1, True), (1, 0, 1, True), (1, 36, 1, True), (2, 37, 1, False), (3, 0, 3, True)]
