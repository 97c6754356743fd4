"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import pytest

from claimsbook.llm import lexical_search
from claimsbook.llm.queries import benchmark_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs: list[tuple], items: list[tuple], limit: int = 10) -> list[tuple]:
    """(item, rank, id, score) by scoring each pair."""
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, times in counted:
            length, score = 10 + 90 * sum(times.values()) * documents // max(1, total), 0
            for t in set(terms_of(text)) & set(times):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                score += weight * (1_000_000_000 * times[t] // (1000 * times[t] + 8 * length))
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:limit], 1)]
    return found


@pytest.fixture(params=["whole blocks", "small blocks"])
def sizes(request, monkeypatch):
    if request.param == "small blocks":
        for name, value in {"MOST_COLUMNS": 30, "BEAM": 3, "PIECE": 50, "BLOCK_BYTES": 3000}.items():
            monkeypatch.setattr(lexical_search, name, value)


def test_equals_plain_ranking(spark, sf001, sizes):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert sorted(map(tuple, benchmark_search(spark, sf001).collect())) == sorted(plain_ranking(docs, items))


def test_odd_rows(spark):
    docs = [(k, f"common word{k % 5} " * (k % 3 + 1)) for k in range(40, 0, -1)]
    docs += [(None, "rare é1 common"), (None, None), (50, ""), (51, "--- !"), (7, "common word2"), (7, "common word2"), (60, "RARE-É1")]
    items = [("a", "Common, word2!"), ("a", "Common, word2!"), (None, "rare"), ("b", None), ("c", "?"), ("d", "nowhere"), ("e", "é1")]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, terms int")
    queries = spark.createDataFrame(items, "item_id string, text string")
    got = lexical_search.rank_documents(frame, queries).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_ranking(docs, items), key=repr)
    assert lexical_search.rank_documents(frame.limit(0), queries).collect() == []
    assert lexical_search.rank_documents(frame, queries.limit(0)).collect() == []
