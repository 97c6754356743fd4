"""Removing repeated strings: against a table of all windows, and the merge against a plain sort."""

import hashlib
import random
from collections import Counter

from claimsbook.llm.queries import without_repeated_spans
from claimsbook.llm.repeated_spans import Run, front_code, merge_runs, remove_repeats


def brute_force(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone, until, spans = bytearray(len(t)), 0, 0
        for k in range(len(t) - length + 1):
            if times[t[k : k + length]] > 1:
                spans += k > until or not until
                until = k + length
                gone[k:until] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def result(frame):
    rows = frame.collect()
    assert all(hashlib.sha256(r.kept_bytes).hexdigest() == r.kept_sha256 for r in rows)
    return Counter((r[0], r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows)


def noise(draw, n):
    return "".join(draw.choice("abcdefgh é") for _ in range(n))


def corpus(seed):
    """Made-up texts with shared passages, edited copies, repeats within a text and periodic runs."""
    draw = random.Random(seed)
    passages = [noise(draw, draw.randrange(30, 120)) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [noise(draw, draw.randrange(0, 60))]
        for _ in range(draw.randrange(0, 4)):
            p = draw.choice(passages)
            if draw.random() < 0.5:
                at = draw.randrange(len(p))
                p = p[:at] + draw.choice(["", "X", "yy"]) + p[at + 1 :]
            a, b = sorted((draw.randrange(len(p)), len(p) - draw.randrange(0, 5)))
            parts += [p[a:b], noise(draw, draw.randrange(0, 30))]
        texts.append("".join(parts))
    texts += [None, "", "a", "ab" * 300, "a" * 39, "z" * 40, "z" * 41, texts[0], texts[1], "q" + texts[2]]
    # One passage in very many texts, each with other surroundings.
    texts += [noise(draw, 30) + passages[0] + noise(draw, 30) for _ in range(200)]
    return list(enumerate(texts)) + [(3, texts[3]), (None, texts[4])]


def test_equals_all_windows(spark):
    for seed in (1, 2):
        rows = corpus(seed)
        docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, block string, row int")
        assert result(remove_repeats(docs, 40)) == brute_force(rows, 40)


def test_small_parts(spark, monkeypatch):
    """Suffixes with equal beginnings that fill several parts are matched across them."""
    from claimsbook.llm import repeated_spans

    monkeypatch.setattr(repeated_spans, "PART_SUFFIXES", 15)
    rows = corpus(3)
    assert result(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40)) == brute_force(rows, 40)


def test_long_texts_in_stretches(spark, monkeypatch):
    from claimsbook.llm import repeated_spans

    monkeypatch.setattr(repeated_spans, "STRETCH", 50)
    rows = corpus(5)
    assert result(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40)) == brute_force(rows, 40)


def test_text_that_ends_within_a_passage(spark):
    """Two copies of a passage are found though a third text ends one byte before its end."""
    draw = random.Random(6)
    texts = []
    for _ in range(30):
        before, passage = ("".join(draw.choice("ab") for _ in range(40)) for _ in range(2))
        texts += ["c" + passage + "a" * 9, "d" + passage + "b" * 9, before + passage[:39]]
    rows = list(enumerate(texts))
    assert result(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40)) == brute_force(rows, 40)


def test_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert result(without_repeated_spans(spark, sf001)) == brute_force(rows, 400)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merge_equals_sort():
    draw = random.Random(4)
    for k in (1, 2, 3, 7, 8):
        runs = [sorted("".join(draw.choice("ab") for _ in range(draw.randrange(0, 9))).encode() for _ in range(draw.randrange(0, 40))) for _ in range(k)]
        merged = list(merge_runs([Run(*front_code(r), n) for n, r in enumerate(runs)]))
        assert [key for *_, key in merged] == sorted(x for r in runs for x in r)
        assert all(runs[n][i] == key for n, i, _, key in merged)
        for (_, _, _, a), (_, _, shared, b) in zip(merged, merged[1:]):
            same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared == same
