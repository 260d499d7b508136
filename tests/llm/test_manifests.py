import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vecflow.llm import manifests

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """Root, and for each leaf its siblings (before, after) by level."""
    ways, at, row = [[] for _ in digests], list(range(len(digests))), digests
    while len(row) > 1:
        for k, place in enumerate(at):
            first = place - place % 3
            ways[k].append((row[first:place], row[place + 1:first + 3]))
            at[k] = place // 3
        row = [digest(*row[i:i + 3]) for i in range(0, len(row), 3)]
    return row[0], ways


def expected(rows, changed):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sources[s]]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for row, way in zip(sources[s], trees[s][1]):
            way, folded = way + top, leaf((*row[:4], changed(row[4])))
            for before, after in way:
                folded = digest(*before, folded, *after)
            out.append((row[0], leaf(row), trees[s][0], root, digest(*(d for b, a in way for d in b + a)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [2, manifests.HEIGHT])
def test_matches_plain_trees(spark, height):
    rng = random.Random(height)
    rows = [(n, rng.choice(["a", "a", "é", "Z", None]), rng.choice(["en", None]), rng.choice([5, None]), rng.choice(["x", "line\nline", "", None, "ü" * 2000])) for n in rng.sample(range(-50, 900), 90)]
    rows += [(1000, "alone", "en", 1, "x\n"), (None, "a", None, None, None), (1001, "a", "en", 1, "twice"), (1001, "a", "en", 1, "twice"), (1001, "a", "en", 1, "other")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], f"{COLUMNS}, digest string").repartition(5)
    got = manifests.merkle_manifest(docs, F.translate("text", "\n", ""), height).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, lambda t: t and t.replace("\n", ""))


def test_one_row_and_none(spark):
    one = (7, "s", None, 1, "t")
    assert [tuple(r) for r in manifests.merkle_manifest(spark.createDataFrame([one], COLUMNS)).collect()] == expected([one], lambda t: t)
    assert manifests.merkle_manifest(spark.createDataFrame([], COLUMNS)).collect() == []


def test_only_changed_documents_fail(spark, small_dir):
    got = manifests.document_manifest(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").toPandas()
    assert got.root.nunique() == 1 and got.groupby("source").subroot.nunique().max() == 1
    lost = got.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 2 == 0) & got.text.str.contains("\n", na=False)
    assert (got.verified == ~lost).all() and lost.any()
