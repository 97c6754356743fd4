"""Source mixing: targets against step-by-step sharing, and totals taken."""

import re
from collections import defaultdict

import pytest

from claimsbook.llm.queries import document_mix
from claimsbook.llm.source_mix import due, plan_mix, training_order


def shared(sizes, most=3):
    """Targets by repeated resharing, as one would do it by hand."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, full, spare = {s: 0.0 for s in names}, set(), float(sum(sizes.values()))
    while spare > 1e-6 and len(full) < len(names):
        open_ = [s for s in names if s not in full]
        level, rest = spare / sum(weight[s] for s in open_), 0.0
        for s in open_:
            target[s] += level * weight[s]
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
        spare = rest
    return target


def check(rows, plan):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want, taken = shared(sizes), defaultdict(int)
    assert len(plan) == len(rows)
    for r in plan:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source], rel=1e-9, abs=1e-6)
        assert 0 <= r.taken <= 3 * r.size
        assert 0 <= r.position <= 1
        taken[r.source] += r.taken
    for s in sizes:
        assert taken[s] == pytest.approx(want[s], abs=1)


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "source").collect()]
    plan = plan_mix(docs).collect()
    check(rows, plan)
    assert sorted(plan) == sorted(plan_mix(docs.repartition(5)).collect())


def test_documents_come_in_the_order_they_are_due(spark, sf001):
    due_at = [(r.position, r.doc_id) for r in document_mix(spark, sf001).collect()]
    assert due_at == sorted(due_at)


def test_odd_rows(spark):
    rows = [(1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, "d " * 500, "y"), (5, "e", None), (5, "e", None), (6, "f g", "z")]
    docs = spark.createDataFrame([(*r, 3, 0.1) for r in rows], "doc_id long, text string, source string, size int, target double")
    check(rows, plan_mix(docs).collect())
    assert plan_mix(docs.limit(0)).count() == 0
    assert plan_mix(docs.where("text is null")).select("taken").collect()[0][0] == 0


def test_due_inverts_the_schedule(spark):
    rows = [(t / 10, r / 4) for t in range(11) for r in range(-4, 5)]
    frame = spark.createDataFrame(rows, "t double, ramp double")
    from pyspark.sql import functions as F

    share = F.col("t") + F.col("ramp") * (F.col("t") * F.col("t") - F.col("t"))
    for r in frame.select("t", due(share, F.col("ramp")).alias("got")).collect():
        assert r.got == pytest.approx(r.t, abs=1e-6)


def test_training_order_repeats_and_sorts(spark):
    rows = [(i, "w " * 10, "a" if i < 40 else "b") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(docs)
    mixed = training_order(docs, plan)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r.taken for r in plan.collect()}
    got = defaultdict(int)
    for r in mixed.collect():
        got[r.doc_id] += 1
    assert all(abs(got[i] * 10 - taken[i]) <= 5 for i in taken)
