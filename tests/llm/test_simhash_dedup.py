"""SimHash groups against fingerprints and links found one by one."""

import re

import numpy as np
import pytest
import xxhash

from claimsbook.llm import simhash_dedup
from claimsbook.llm.queries import fingerprint_groups
from claimsbook.operators.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], radius: int = 3) -> list[int]:
    """For each fingerprint, the first place of those it is linked with, directly or not."""
    values, label = np.array(prints, np.uint64), np.arange(len(prints))
    for i in range(len(values)):
        near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= radius)
        joined = np.isin(label, label[near])
        label[joined] = label[joined].min()
    return label.tolist()


def test_equals_plain_search(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    ids = sorted(texts)
    prints = [plain_fingerprint(texts[i]) for i in ids]
    want = {i: (f"{p:016x}", ids[c]) for i, p, c in zip(ids, prints, plain_components(prints))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(spark, sf001).collect()} == want


@pytest.mark.parametrize("tree_size", [simhash_dedup.TREE_SIZE, 16])
def test_links_of_dense_clusters(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash_dedup, "TREE_SIZE", tree_size)
    monkeypatch.setattr(simhash_dedup, "MOST_PAIRS", 1000)
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 20, np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (1500, 5), np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ centres[draw.integers(0, 20, 1500)]).tolist()
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    found = connected_components(simhash_dedup.links(frame, 3)).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node)
    want = {}
    for p, c in zip(signed, plain_components(prints)):
        want.setdefault(c, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_long_texts_in_pieces(monkeypatch):
    text = "  One two\tthree FOUR five éa six seven  " * 20
    for piece in (7, 64, 1 << 20):
        monkeypatch.setattr(simhash_dedup, "PIECE", piece)
        for t in (text, text.strip(), "ab cd", "x", "", " \n "):
            assert simhash_dedup.fingerprint(t.encode(), 3) % (1 << 64) == plain_fingerprint(t)


def test_odd_rows(spark):
    rows = [(5, "a b c d"), (3, "A  b\nc d"), (None, "a b c d"), (9, None), (8, " "), (9, None), (7, "quite another text")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, print int, slot int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash_dedup.group_by_fingerprint(docs).collect()), key=repr)
    assert got == sorted([(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (9, 8), (7, 7)], key=repr)
    assert simhash_dedup.group_by_fingerprint(docs.limit(0)).collect() == []
