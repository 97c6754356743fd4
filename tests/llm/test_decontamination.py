"""Benchmark passages: exact and edited ones are found, and clean texts are not."""

import random
import time

import numpy as np

from claimsbook.llm.decontamination import Passages, code_points, drop_contaminated, edits_near, edits_within, find_passages, normalised


def distance(a, b):
    """Fewest edits between ``a`` and any part of ``b``, cell by cell."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_the_full_table():
    draw = random.Random(1)
    for _ in range(200):
        a = "".join(draw.choice("abc") for _ in range(draw.randrange(1, 15)))
        b = "".join(draw.choice("abc") for _ in range(draw.randrange(1, 25)))
        edits, start, end = edits_within(code_points(a), code_points(b), len(a))
        assert edits == distance(a, b)
        assert distance(a, b[start:end]) == edits
        assert edits_within(code_points(a), code_points(b), edits - 1) is None


def test_banded_alignment_equals_the_whole():
    draw = random.Random(5)
    for _ in range(300):
        a = "".join(draw.choice("abc") for _ in range(draw.randrange(3, 15)))
        b = "".join(draw.choice("abc") for _ in range(draw.randrange(0, 25)))
        edits, start, end = edits_near(code_points(a), code_points(b), -len(a), len(a) * 2 + len(b) + 1, len(a))
        assert edits == distance(a, b) == distance(a, b[start:end])


def test_repetitive_and_long_texts():
    draw = random.Random(6)
    line, essay = "-" * 200, words(draw, 5000)[:30_000].strip()
    broken = essay[:9000] + "#" + essay[9001:20_000] + essay[20_002:]
    table = "name " + "- " * 60 + "total of all the columns above this line"
    passages = Passages([(1, line), (2, essay), (3, table)], 0.05, 40)
    began = time.monotonic()
    assert list(passages.search("-" * 1_000_000)) == [(1, 0, 200, 0)]
    assert list(passages.search("- " * 300_000)) == []
    found = list(passages.search(normalised(words(draw, 900) + " " + broken + " end")))
    assert [(i, edits) for i, _, _, edits in found] == [(2, 3)]
    at = "so " + "- " * 50_000
    assert [f[0] for f in passages.search(normalised(at + table.replace("total", "totals")))] == [3]
    assert [f[::3] for f in passages.search("x " + "-" * 90 + "+" + "-" * 109 + " y")] == [(1, 1)]
    assert time.monotonic() - began < 40


def words(draw, n):
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randrange(2, 9))) for _ in range(n))


def test_finds_edited_passages(spark):
    draw = random.Random(2)
    items = [(k, words(draw, draw.randrange(10, 60))) for k in range(30)] + [(90, None), (91, "short one"), (92, "")]
    docs, want = [(900, None), (901, ""), (902, items[0][1][:30]), (903, words(draw, 20_000))], {}
    for k, text in items[:30]:
        broken = list(text.upper() if k % 2 else text.replace(" ", "\n ", 3))
        edits = len(text) // 20 if k % 3 else 0
        for at in draw.sample(range(len(broken)), edits):
            broken[at] = draw.choice(["", "#", broken[at] + "#"])
        docs.append((k, words(draw, draw.randrange(0, 300)) + " " + "".join(broken) + " " + words(draw, 50)))
        want[k] = k
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, item_id long")
    found = find_passages(frame, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.doc_id: r.item_id for r in found} == want and len(found) == len(want)
    text = dict(docs)
    for r in found:
        part = normalised(text[r.doc_id])[r.start : r.end]
        assert distance(normalised(items[r.item_id][1]), part) == r.edits <= len(items[r.item_id][1]) * 0.05


def test_short_items_match_whole_words(spark):
    items = [(1, "Who wrote it?"), (2, "who wrote it?"), (3, "new\n town"), (4, "(a) b"), (5, "")]
    texts = ["So: who  wrote IT? Nobody", "a new towns", "renew town", "new town", "x (a) b.", "(a) bc", "new towns, new town", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(tuple(r) for r in find_passages(docs, benchmark).collect())
    assert found == [(0, 1, 4, 17, 0), (0, 2, 4, 17, 0), (3, 3, 0, 8, 0), (4, 4, 2, 7, 0), (6, 3, 11, 19, 0)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [1, 2, 5, 7, 8]


def test_blocks_and_whole_table(spark, sf001, monkeypatch):
    docs, items = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/benchmark.parquet")
    found = {(r.doc_id, r.item_id) for r in find_passages(docs, items).collect()}
    texts = {r.doc_id: normalised(r.text) for r in docs.where("text is not null").collect()}
    exact = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if normalised(r.text) in t}
    assert exact and exact == found
    from claimsbook.llm import decontamination

    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 2000)
    assert {(r.doc_id, r.item_id) for r in find_passages(docs, items).collect()} == found


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "x")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, items).count() == 0
    assert find_passages(docs.limit(0), items).columns == ["doc_id", "item_id", "start", "end", "edits"]
    assert len(np.unique(code_points("aé日"))) == 3
