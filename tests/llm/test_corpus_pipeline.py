import corpus_pipeline


def test_stages(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, mid_dir).toPandas()
    assert 0.5 * docs.count() < packed.doc_id.nunique() < docs.count()
    assert set(packed.doc_id) <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_odd_documents(spark, small_dir):
    """Rows as broken feeds deliver them, made up for the test."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = "the house by the river was old and the road to the house was long"
    rows = [(1, text, "en", None, None), (2, text, None, "s", 3), (None, text + " indeed", "en", "s", 1), (4, None, "en", "s", 1), (5, "", None, None, None), (6, "12 34", "en", "s", 5)]
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, small_dir)
            assert docs.schema == spark.createDataFrame([], schema).schema, name
        kept = [r.doc_id for r in docs.collect()]
        assert kept == ([] if not table else kept) and 4 not in kept and 6 not in kept
        assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == len(kept)


def test_one_row_of_each_group_stays(spark, small_dir):
    """Rows without doc_id and rows delivered twice, made up for the test."""
    copied, near, other, alone = (" ".join(f"{word}{k}" for k in range(60)) for word in ("red", "green", "blue", "grey"))
    rows = [(None, copied), (7, copied), (3, copied), (None, near), (None, near + " end"), (5, other), (5, other), (None, alone), (9, None), (None, "")]
    docs = spark.createDataFrame([(n, text, "en", "s", 1) for n, text in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir)
    assert kept.schema == docs.schema
    found = [(r.doc_id, (r.text or "")[:3]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(3, "red"), (None, "gre"), (5, "blu"), (None, "gre"), (9, ""), (None, "")], key=str)
