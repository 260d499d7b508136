import math
import random

import numpy as np

from vecflow.llm.toxicity import document_toxicity, fit, score_toxicity, swapped, train


def test_held_out_documents(spark, mid_dir):
    got = document_toxicity(spark, mid_dir)
    assert got.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    # other languages have too few toxic labels here to learn from
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("lang = 'en'").select("doc_id")
    held = got.where("held_out").join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").join(docs, "doc_id").toPandas()
    toxic, clean = held[held.toxic == 1].score.to_numpy(), held[held.toxic == 0].score.to_numpy()
    assert (toxic[:, None] > clean).mean() > 0.95 and (clean < 0.5).mean() > 0.95


def test_held_out_documents_of_every_language(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet").select("doc_id", "lang")
    held = document_toxicity(spark, large_dir).where("held_out").join(spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id").join(docs, "doc_id").toPandas()
    assert {"en", "de", "fr", "es"} <= set(held.lang[held.toxic == 1])
    for lang, rows in held.groupby("lang"):
        toxic, clean = rows[rows.toxic == 1].score.to_numpy(), rows[rows.toxic == 0].score.to_numpy()
        assert (toxic[:, None] > clean).mean() > 0.9 and (toxic >= 0.5).mean() > 0.8 and (clean < 0.5).mean() > 0.95, lang


def test_group_names_stay_neutral(spark):
    """The sentences are made up for the test: one group stands in most of the toxic ones."""
    rng = random.Random(4)
    rows = []
    for n in range(600):
        toxic = n % 3 == 0
        name = "women" if rng.random() < (0.9 if toxic else 0.05) else rng.choice(["men", "girls", ""])
        rows.append((n, f"{' '.join(rng.choices(['talk', 'about', 'some', 'thing', 'here'], k=8))} {name} {rng.choice(['awful', 'nasty']) if toxic else 'today'}", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "talk about women today"), (2, "talk about boys today"), (3, "awful women"), (4, None), (None, "")], "doc_id long, text string")
    women, boys, awful, null, empty = (r.score for r in score_toxicity(asked, model).collect())
    assert abs(women - boys) < 0.1 and women < 0.5 < awful and null == empty


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    none = train(docs, spark.createDataFrame([(None, 1), (2, None)], "doc_id long, toxic int"))
    assert [r.score < 0.01 for r in score_toxicity(docs, none).collect()] == [True] * 3
    both = train(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    assert all(math.isfinite(r.score) for r in score_toxicity(docs, both).collect())
    assert score_toxicity(docs.limit(0), both).collect() == [] and isinstance(both.words, np.ndarray)


def test_swaps_change_only_the_names():
    """A text with features 1 to 6, whose word 5 names a group; 5 and 9 are of one kind."""
    found, kind = np.array([[1, 2], [5, 6]], dtype=np.uint64), np.array([[5, 6], [9, 6]], dtype=np.uint64)
    assert [(g.tolist(), l.tolist(), s) for g, l, s in swapped(found, [kind])] == [([], [], 0.5), ([9], [5], 0.5)]
    assert list(swapped(found[:1], [kind])) == []


def test_fit_matches_a_plain_newton_fit(spark):
    rng = np.random.default_rng(2)
    names, rows = np.arange(10, 22, dtype=np.uint64), []
    x, y, penalty = np.zeros((400, 13)), np.zeros(400), np.diag([1.0] * 12 + [1e-6])
    for n in range(400):
        words = rng.choice(14, rng.integers(0, 6), replace=False) + 10
        x[n, words[words < 22] - 10], x[n, 12], y[n] = 1, 1, int(rng.random() < (0.8 if 11 in words else 0.2))
        rows.append((int(y[n]), words.tolist(), [], 1.0))
    for a, b in [(11, 12)] * 5 + [(13, 14)]:
        rows.append((None, [a], [b], 0.5))
        change = np.zeros(13)
        change[[a - 10, b - 10]] = 1, -1
        penalty += 10 * 0.5 * np.outer(change, change)
    weights, beta = np.array([0.7, 1.5]), np.zeros(13)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        share = weights[y.astype(int)]
        beta -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (share * (p - y)) + penalty @ beta)
    examples = spark.createDataFrame(rows, "toxic int, gained array<long>, lost array<long>, share double").repartition(3)
    got, bias = fit(examples, names, weights)
    assert np.allclose([*got, bias], beta, atol=0.01)
