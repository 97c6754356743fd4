"""Language identification: against exact n-gram sets, held-out accuracy and odd rows."""

import os
import random
import re
from collections import Counter

from claimsbook.llm.language_id import identify_languages, learn_filters
from claimsbook.llm.queries import document_languages


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang is not null")
    assert found.count() > 100
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()


def ngrams(text):
    data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text or ''} ".lower().encode())
    return [g for g in (data[i : i + 4] for i in range(len(data) - 3)) if g != b"    "]


def test_equals_exact_sets(spark, data_root):
    """Every text's language and score, with plain sets in place of hashed names and filters."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = docs.select("doc_id", "text", "lang").collect()
    counts = {}
    for r in rows:
        if r.lang is not None:
            counts.setdefault(r.lang, Counter()).update(ngrams(r.text))
    rates = {lang: {g: k / n.total() for g, k in n.items()} for lang, n in counts.items()}
    most = {}
    for rate in rates.values():
        for g, x in rate.items():
            most[g] = max(x, most.get(g, 0))
    own = {lang: {g for g, x in rates[lang].items() if x >= most[g] / 2 and n[g] >= 3} for lang, n in counts.items()}
    got = {r.doc_id: r for r in identify_languages(docs, learn_filters(docs)).collect()}
    assert len(got) == len(rows) > 100
    for r in rows:
        grams = ngrams(r.text)
        share = {lang: sum(g in held for g in grams) / max(1, len(grams)) for lang, held in own.items()}
        best = max(sorted(share), key=share.get)
        if share[best]:
            assert abs(got[r.doc_id].score - share[best]) < 0.05
            assert share[got[r.doc_id].lang_pred] > share[best] - 0.05


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog " * 9, "en"), (2, "der hund und die katze " * 9, "de"), (3, "the end", None)]
    filters = learn_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert filters.languages == ["de", "en"]
    texts = [None, "", "12 34 !?", "the dog", "DER HUND", "x", "the cat " * 50_000]
    docs = spark.createDataFrame([(i, t, "de", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, filters).collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [got[i][0] for i in (3, 4, 6)] == ["en", "de", "en"]
    assert all(0 <= s <= 1 for _, s in got.values())


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "the end", None)], "doc_id long, text string, lang string")
    filters = learn_filters(docs)
    assert [tuple(r) for r in identify_languages(docs, filters).collect()] == [(1, "und", 0.0)]


def test_many_languages(spark):
    """More languages than one mask holds."""
    words = ["".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz", k=8)) for k in range(70)]
    rows = [(k, f"{w} " * 20, f"l{k:02}") for k, w in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs, learn_filters(docs)).collect()
    assert all(r.lang_pred == f"l{r.doc_id:02}" for r in got)
