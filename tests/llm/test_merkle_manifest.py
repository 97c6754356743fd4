"""The Merkle manifest against a plain build of the same trees."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimsbook.llm.merkle_manifest import folded_root, proof_digest, prove_rows, row_digest
from claimsbook.llm.queries import document_manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each leaf's siblings, level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            siblings[leaf] += [nodes[k ^ 1]] if k ^ 1 < len(nodes) else []
            at[leaf] = k // 2
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], siblings


def plain_manifest(rows: list[dict]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof digest) of each row."""
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"], leaf_of(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = [plain_tree([leaf for _, _, leaf in sorted(groups[g])]) for g in order]
    root, above = plain_tree([subroot for subroot, _ in built])
    return [
        (doc_id, leaf, subroot, root, digest(*below, *up))
        for g, (subroot, siblings), up in zip(order, built, above)
        for (_, doc_id, leaf), below in zip(sorted(groups[g]), siblings)
    ]


def test_equals_plain_build(spark, sf001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = document_manifest(spark, sf001).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == sorted(plain_manifest(rows))
    lengths = {r["doc_id"]: r["n_chars"] for r in rows}
    for r in got:
        altered = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and lengths[r.doc_id] is not None
        assert r.verified != altered and (r.folded_root == r.root) == r.verified


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_small_blocks_and_odd_rows(spark, block_levels):
    rows = [(k, "s", f"l{k % 3}", k, f"text {k}") for k in range(41)]
    rows += [(None, None, None, None, None), (7, "s", "l1", 7, "text 7"), (7, "s", "l1", 7, "another"), (50, "é", "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    leaves = docs.select("doc_id", "lang", row_digest(FIELDS).alias("leaf"), F.lit(1).alias("place"), F.lit(2).alias("tree"))
    got = prove_rows(leaves, ["doc_id"], "lang", "leaf", block_levels=block_levels)
    assert got.columns == [*leaves.columns, "proof"]
    assert got.where(folded_root(F.col("leaf"), F.col("proof")) == F.col("proof.root")).count() == len(rows)
    text = [F.lower(F.hex(c)) for c in ("leaf", "proof.subroot", "proof.root")]
    found = [tuple(r) for r in got.select("doc_id", *text, proof_digest(F.col("proof"))).collect()]
    want = plain_manifest([dict(zip(FIELDS, r)) for r in rows])
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "g", bytearray(32))], "id long, g string, d binary")
    only = prove_rows(docs, ["id"], "g", "d").first()
    assert only.proof.root == only.proof.subroot == only.d and only.proof.witness == []
    assert prove_rows(docs.limit(0), ["id"], "g", "d").collect() == []
