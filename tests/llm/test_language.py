import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vecflow.llm.language import build, code_lengths, document_languages, identify, train


def slow_bits(train_text, text):
    """PPM of order three with escapes, written out for one language."""
    counts = {}
    padded = b"\0\0\0" + train_text
    for i in range(3, len(padded)):
        for order in range(4):
            counts.setdefault(padded[i - order:i], {}).setdefault(padded[i], 0)
            counts[padded[i - order:i]][padded[i]] += 1
    least, bits, padded = max(2, len(train_text) / 20_000), 0.0, b"\0\0\0" + text
    for i in range(3, len(padded)):
        for order in (3, 2, 1, 0):
            seen = counts.get(padded[i - order:i], {})
            total = sum(seen.values())
            if total < least and order:
                continue
            if padded[i] in seen:
                bits -= math.log2(seen[padded[i]] / (total + len(seen)))
                break
            bits -= math.log2(len(seen) / (total + len(seen)))
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact():
    rng = random.Random(2)
    known, text = (bytes(rng.choices(b"abc de", weights=[5, 4, 3, 2, 1, 1], k=n)) for n in (400, 60))
    text += b"z~a"
    padded = b"\0\0\0" + known
    grams, n = np.unique([int.from_bytes(padded[i:i + 4], "big") for i in range(len(known))], return_counts=True)
    model = build(["xx"], np.array(["xx"] * len(grams)), grams.astype(np.uint32), n.astype(float))
    bits, sizes = code_lengths(model, pa.array([text.decode(), None, "", "a", "b", text.decode()]))
    assert sizes.tolist() == [len(text), 0, 0, 1, 1, len(text)]
    assert np.allclose(bits[0], [slow_bits(known, x) for x in (text, b"", b"", b"a", b"b", text)], rtol=1e-5)


def test_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    got = document_languages(spark, mid_dir)
    assert got.count() == docs.count()
    right = got.where("held_out and lang_pred != 'und'").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 1), (2, "der Hund und die Katze", "de", 2), (3, None, "en", 3), (4, "x", None, 4)] * 3
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred int"))
    assert model.languages == ["de", "en"]
    odd = [(None, None), (1, ""), (1, "12 -- 7"), (2, "the dog"), (2, "und der"), (3, "the cat " * 50_000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in odd], "doc_id long, text string, lang_pred string")
    assert [r.lang_pred for r in identify(docs, model).collect()] == ["und", "und", "und", "en", "de", "en"]
    none = train(docs.selectExpr("doc_id", "text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in identify(docs, none).collect()} == {"und"}
    assert identify(docs.limit(0), model).collect() == []
