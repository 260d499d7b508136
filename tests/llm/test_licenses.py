import re

from vecflow.llm.licenses import document_licenses, find_notices, search

BASE = {b"gnu general public license": "gpl", b"apache license": "apache", b"cc by": "cc-by", b"mit license": "mit"}


def places(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), sorted((i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i:i + phrase.count(b" ") + 1] == phrase.split())


def test_notices(spark):
    texts = [None, "", "MIT License", "Apache\nLicense, the MIT-License; CC BY-NC 4.0 cc by", "emit license", "mit licenses", "GNU Genral Public Licence v3",
             "gnu  general_public license", "Permission is hereby granted, free of charge,", "the éapache license", "word " * 50_000 + "cc by", "apache", "license mit",
             "redistribution and use in sauce and binary forms", "mit mit license license", "cc", "by cc"]
    frame = spark.createDataFrame([(n, t, 7) for n, t in enumerate(texts)] + [(None, "cc by", 7)], "doc_id long, text string, n_words int")
    rows = find_notices(frame).collect()
    for text, row in zip([*texts, "cc by"], rows, strict=True):
        assert (row.n_words, sorted((n.word, n.label) for n in row.notices if n.base)) == places(text)
    found = {r.doc_id: {(n.label, n.errors) for n in r.notices} for r in rows}
    assert found[6] == {("gpl", 2)} and found[8] == {("mit", 0)} and {x for x, _ in found[13]} == {"bsd"}
    assert found[11] == found[12] == set()
    assert find_notices(frame.limit(0)).collect() == []


def test_every_document_is_scanned(spark, mid_dir):
    docs = {r.doc_id: places(r.text) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = document_licenses(spark, mid_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, found = docs[r.doc_id]
        at = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (n, len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_very_long_text_of_notices():
    n = 200_000
    counts, found = search([b"one", b"cc by " * n, b"two cc by"])
    assert counts == [1, 2 * n, 3] and [x["word"] for x in found[1]] == list(range(0, 2 * n, 2)) and found[2][0]["word"] == 1
