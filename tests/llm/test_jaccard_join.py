import itertools
import random
import re

import numpy as np
import pytest

from vecflow.llm.jaccard_join import Forest, Sets, class_keys, join_region, similar_documents


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(sets):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 90 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in sets}


def test_near_sets_share_a_key():
    """Pairs at the threshold itself, of all sizes."""
    rng = np.random.default_rng(1)
    for size in [*range(9, 80), 100, 141, 500, 3000]:
        for _ in range(30):
            universe = rng.integers(0, 2 ** 63, size + size // 9, dtype=np.uint64)
            lost = rng.integers(0, size // 9 + 1)
            # the two share ``size - lost`` elements, and each has some of its own
            union = (size - lost) * 10 // 9
            one, two = universe[:size], np.concatenate([universe[:size - lost], universe[size:size + max(0, union - size)]])
            both, either = len(np.intersect1d(one, two)), len(np.union1d(one, two))
            if 100 * both >= 90 * either and both < either:
                assert len(np.intersect1d(class_keys(np.unique(one)), class_keys(np.unique(two)))), (size, lost)


def rows_of_every_kind():
    """Made-up words: edited copies in chains, short texts, and pages that share a template or a passage."""
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(3000)]
    rows = []
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.choice([5, 11, 13, 30, 60, 200, 600]))
        for _ in range(rng.choice([1, 3, 15])):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    template = rng.choices(vocabulary, k=150)
    rows += [" ".join(template + rng.choices(vocabulary, k=rng.choice([3, 14, 40]))) for _ in range(150)]
    rows += [None, "", " \t", "One two", "one\ntwo ", "two one", "x " * 30000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("elements", [2_000_000, 3_000])
def test_matches_brute_force(spark, elements):
    rows = rows_of_every_kind()
    sets = {i: shingle_set(t) for i, t in rows}
    wanted = brute_force(sets)
    got = similar_documents(spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, region string"), elements).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), wanted[i]) for i in sets} and len(got) == len(rows)


def test_regions_lose_no_link():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(12):
        base = rng.integers(0, 4000, 120)
        for _ in range(40):
            base = np.where(rng.random(120) < 0.03, rng.integers(0, 4000, 120), base)
            sets.append(np.unique(base).astype(np.uint64))
    forest = Forest(np.arange(len(sets)))
    join_region(Sets(sets), forest, np.arange(len(sets)), np.ones(len(sets), dtype=bool))
    wanted = brute_force({n: set(s.tolist()) for n, s in enumerate(sets)})
    assert len(set(zip(forest.root, wanted.values()))) == len(set(wanted.values())) == len(set(forest.root))


def test_odd_rows(spark):
    text = "a b c d e f g"
    got = similar_documents(spark.createDataFrame([(None, text), (3, text), (3, None), (5, text), (None, "alone here"), (None, None)], "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, 5, 3), (3, 5, 3), (3, 0, 3), (5, 5, 3), (None, 1, None), (None, 0, None)], key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_id_without_words(spark):
    """Made-up near copies; the first one's id comes again with nothing in its text."""
    text = " ".join(f"w{n}" for n in range(60))
    rows = [(1, text), (2, text + " more"), (1, None), (1, " "), (2, "")]
    assert {r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.n_shingles} == {1}
