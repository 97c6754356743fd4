"""Exact duplicates: against SQL and plain dictionaries over whole tables, and on odd rows."""

import hashlib
import os
import re

import duckdb

from claimsbook.llm.exact_dedup import EXACT_COPIES_SQL, group_copies
from claimsbook.llm.queries import exact_copies


def test_equals_plain_grouping(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = sorted(con.sql(EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_copies(spark, folder).collect())) == want


def test_equals_dictionary(spark, data_root):
    """Every document, some again with other white space, and two very long texts that differ in their last letter."""
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()]
    last = max(i for i, _ in rows)
    rows += [(last + 1 + k, re.sub(" ", " \t\n", t or "")) for k, (_, t) in enumerate(rows[::3])]
    last = max(i for i, _ in rows)
    rows += [(last + k, "long text " * 300_000 + end) for k, end in enumerate("abba", 1)]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = [
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    ]
    got = group_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_odd_rows(spark):
    rows = [(5, "a  b"), (3, "a\t\nb"), (9, "a b "), (2, None), (1, ""), (7, "A b"), (7, "A b"), (None, "a b")]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, slot long, head string")
    got = {}
    for r in group_copies(docs).collect():
        got.setdefault(r.doc_id, []).append((r.keep_id, r.group_size, r.kept))
    assert {k: sorted(v) for k, v in got.items()} == {
        5: [(3, 3, False)],
        3: [(3, 3, True)],
        None: [(3, 3, False)],
        9: [(9, 1, True)],
        2: [(1, 2, False)],
        1: [(1, 2, True)],
        7: [(7, 2, False), (7, 2, True)],
    }


def test_large_group_and_empty_table(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same  text', concat('t', id)) as text")
    got = group_copies(docs)
    assert got.where("group_size = 1000 and keep_id = 0").count() == 1000
    assert got.where("kept").count() == 2001
    assert group_copies(docs.limit(0)).count() == 0
