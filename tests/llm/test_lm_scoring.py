"""Language-model scores: word frequencies against plain counting, and held-out texts against them."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from claimsbook.llm import lm_scoring
from claimsbook.llm.lm_scoring import learn_model, score_texts
from claimsbook.llm.queries import document_scores


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")) + [" "]


def expected(train, texts):
    counts = Counter(w for t in train for w in words(t))
    n, total = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    out = {}
    for i, text in texts:
        w = words(text)
        out[i] = (len(w), sum(x in counts for x in w), n, sum(math.log10((counts[x] + 0.1) / total) for x in w))
    return out


def check(got, want):
    assert set(got) == set(want)
    for i, (n, known, tokens, base) in want.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (n, known, tokens)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score < 0


def test_whole_table(spark, sf001, monkeypatch):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = expected([t for i, t in rows if zlib.crc32(str(i).encode()) % 10], rows)
    # Then with few words known to the workers and all others kept beside the filters.
    for most_words in (lm_scoring.MOST_WORDS, 3000):
        monkeypatch.setattr(lm_scoring, "MOST_WORDS", most_words)
        got = {r.doc_id: r for r in document_scores(spark, sf001).collect()}
        check(got, want)
        held_out = [r for r in got.values() if r.held_out]
        assert sum(r.score for r in held_out) >= sum(r.base_score for r in held_out)


def test_pairs_help_on_regular_text(spark):
    rows = [(i, " ".join(f"a{(i + k) % 50} b{(i + k) % 50}" for k in range(60))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(docs, *learn_model(docs)).agg({"score": "sum", "base_score": "sum"}).first()
    assert got["sum(score)"] > 0.5 * got["sum(base_score)"]


def test_all_pairs_count(spark, monkeypatch):
    """Scores equal plain counting of all pairs, whichever words are known to the workers."""
    draw = np.random.default_rng(4)
    texts = [" ".join(f"w{int(x)}" for x in draw.zipf(1.3, 80) % 3000) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    once, pairs = Counter(), Counter()
    for t in texts[:120]:
        w = words(t)
        once.update(w)
        pairs.update(zip(w[-1:] + w[:-1], w))
    total = sum(once.values()) + 0.1 * (len(once) + 1)
    for most_words, texts_at_once in ((2_000_000, 500), (1000, 7), (10, 500)):
        monkeypatch.setattr(lm_scoring, "MOST_WORDS", most_words)
        monkeypatch.setattr(lm_scoring, "TEXTS_AT_ONCE", texts_at_once)
        vocabulary, table = learn_model(docs.where("doc_id < 120"))
        vocabulary.prior = 30.0

        def probability(a, b):
            return (pairs[a, b] + 30 * (once[b] + 0.1) / total) / (once[a] + 30)

        want = {i: sum(math.log10(probability(a, b)) for a, b in zip(words(t)[-1:] + words(t)[:-1], words(t))) for i, t in enumerate(texts)}
        got = {r.doc_id: r.score for r in score_texts(docs, vocabulary, table).collect()}
        assert got == pytest.approx(want, rel=0.02)


def test_odd_rows(spark):
    texts = [None, "", " \n", "new words", "The the THE é É", "the " * 20_000]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, rare string")
    train = docs.where("doc_id in (0, 4)")
    model, counts = learn_model(train)
    check({r.doc_id: r for r in score_texts(docs, model, counts).collect()}, expected([None, texts[4]], list(enumerate(texts))))
    nothing, counts = learn_model(docs.limit(0))
    assert score_texts(docs, nothing, counts).where("n_known = 0 and train_tokens = 0").count() == len(texts)
    assert score_texts(docs.limit(0), model, counts).count() == 0


def test_filter_returns_levels():
    draw = np.random.default_rng(1)
    pairs = np.unique(draw.integers(0, 1 << 31, 20_000))
    counts = draw.integers(1, 20, len(pairs))
    bits = lm_scoring.filled_filter(pairs, counts)
    found = lm_scoring.counts_of(lm_scoring.read_levels(bits, pairs))
    assert (found >= 0.8 * counts).all() and (found <= 1.25 * counts).mean() > 0.98
    assert (lm_scoring.read_levels(bits, draw.integers(1 << 31, 1 << 32, 20_000)) > 0).mean() < 0.02
