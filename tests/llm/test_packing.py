import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vecflow.llm import tokens
from vecflow.llm.online_packing import pack_documents
from vecflow.llm.token_matrices import best_fit_decreasing, token_matrices

ODD = [None, "", " ", "a", "don't  stop\n\n now \t", "été 12345 　x\x1c\x85 y", "x" * 5000, "word " * 9000, "<|endoftext|> text", "日本語 テスト 🎉🎉"]
LONG_SPACES = ["a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "x\x1c" + "\u3000" * 1_200_000 + "\x1c y" + " \n" * 60_000 + "\nz  ", " " * 100_000 + "1" + "\t" * 100_001]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + LONG_SPACES + [" ".join(rng.choices(["alpha", "beta,", "gamma\n", "Delta", "17"], k=int(rng.paretovariate(0.9) * 20) % 6000)) for _ in range(300)]


@pytest.fixture(scope="module")
def expected(texts):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return [t.encode(x or "", add_special_tokens=False).ids for x in texts]


def table(spark, texts, parts):
    return spark.createDataFrame([(n, x, n) for n, x in enumerate(texts)], "doc_id long, text string, start long").repartition(parts)


def test_online_packing_holds_every_id_once(spark, texts, expected):
    rows = pack_documents(table(spark, texts, 3), tokens.read_vocabulary()).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for n, ids in enumerate(expected):
        ids, at = np.array([*ids, 1], dtype="<u4"), 0
        for r in sorted(by_doc[n], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    total = sum(len(x) + 1 for x in expected)
    assert len(by_sequence) * 2048 <= 1.01 * total + 3 * 2048


def test_matrices_give_the_documents_back(spark, texts, expected):
    got = collections.defaultdict(dict)
    rows = token_matrices(table(spark, texts, 2), tokens.read_vocabulary()).collect()
    for r in rows:
        ids = np.frombuffer(r.ids, dtype="<u2")
        assert len(ids) == 2048 and r.segment_ends[-1] == r.length and (ids[r.length:] == 50256).all()
        assert r.position_resets == [e for e in r.segment_ends if e < 2048]
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:]):
            got[doc][start] = ids[a:b].tolist()
    assert {n: [i for _, part in sorted(x.items()) for i in part] for n, x in got.items()} == {n: [*x, 50256] for n, x in enumerate(expected)}
    assert len({r.sequence_id for r in rows}) == len(rows) <= sum(len(x) + 1 for x in expected) / 2048 * 1.01 + 2


def test_best_fit_decreasing_takes_the_tightest_window():
    assert [[[7, 6, 3, 2, 2][k] for k in x] for x in best_fit_decreasing([7, 6, 3, 2, 2], 10)] == [[7, 3], [6, 2, 2]]
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    rooms, slow = [], 0
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - n)
    assert len(best_fit_decreasing(lengths, 100)) == len(rooms)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, tokens.read_vocabulary()).count() == 0
    assert token_matrices(empty, tokens.read_vocabulary()).count() == 0


def test_windows_hold_the_ids_of_their_documents(spark, texts, expected):
    got = collections.defaultdict(bytes)
    for r in pack_documents(table(spark, texts, 3), tokens.read_vocabulary()).orderBy("doc_id", "start").collect():
        assert len(r.ids) == 4 * r.length
        got[r.doc_id] += r.ids
    assert [got[n] for n in range(len(texts))] == [np.array([*ids, 1], dtype="<u4").tobytes() for ids in expected]
