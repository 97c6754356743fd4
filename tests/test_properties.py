"""Queries without reference SQL, checked against brute-force versions or stated bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimsbook.operators import analytics, filings
from claimsbook.operators.firstrow import first_per_key
from claimsbook.plans import expenses, registry, requests, summary, warehouse
from claimsbook.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def _pad(cnpj):
    if cnpj is None:
        return None
    d = "".join(c for c in cnpj if c in "0123456789")
    if not d:
        return None
    return d if len(d) >= 14 else d.zfill(14)


def test_first_row_ignores_partitioning(spark, folder):
    clean = filings.clean_expenses(read_table(spark, folder, "expense_filings"))
    a = first_per_key(clean, ["tax_id", "year", "quarter"], ["src_line"])
    b = first_per_key(clean.repartition(7, "src_line"), ["tax_id", "year", "quarter"], ["src_line"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_kept_and_rejected_add_up(spark, folder):
    v = summary.validate_rows(spark, folder)
    total = v.count()
    kept = v.filter("kept").count()
    assert kept + v.filter("NOT kept").count() == total
    assert v.filter("kept IS NULL OR valid_tax_id IS NULL OR valid_amount IS NULL OR valid_name IS NULL").count() == 0


def test_pages_concatenate_to_full_ranking(spark, folder):
    totals = expenses.operator_totals(spark, folder).collect()
    ranking = [r["tax_id"] for r in sorted(totals, key=lambda r: (-r["total"], r["tax_id"]))]
    page = requests.operator_page(spark, folder).collect()
    by_req = defaultdict(list)
    for r in page:
        by_req[r["request_id"]].append(r)
    for rows in by_req.values():
        rows.sort(key=lambda r: r["position"])
        p, lim = rows[0]["page"], rows[0]["page_limit"]
        start = (p - 1) * lim
        assert [r["tax_id"] for r in rows] == ranking[start : start + lim]
        assert rows[0]["pages"] == max(1, math.ceil(len(ranking) / lim))


def test_search_matches_brute_force(spark, folder):
    totals = expenses.operator_totals(spark, folder).collect()
    reqs = read_table(spark, folder, "api_requests").filter(F.col("endpoint") == "search").collect()
    want = set()
    for q in reqs:
        term = (q["term"] or "").strip()
        t = term.lower()
        d = "".join(c for c in term if c in "0123456789")
        for o in totals:
            name = (o["legal_name"] or "").lower() if o["legal_name"] is not None else None
            if not term or (name is not None and t in name) or (d and d in o["tax_id"]):
                want.add((q["request_id"], o["tax_id"]))
    got = {(r["request_id"], r["tax_id"]) for r in requests.search_operators(spark, folder).collect()}
    assert got == want


def test_detail_choice_by_presence(spark, folder):
    ops = {r["tax_id"]: r for r in registry.clean_registry(spark, folder).collect()}
    names = defaultdict(list)
    for r in expenses.expenses(spark, folder).collect():
        names[r["tax_id"]].append(r["legal_name"])
    reqs = read_table(spark, folder, "api_requests").filter(F.col("endpoint") == "detail").collect()
    want = {}
    for q in reqs:
        t = _pad(q["cnpj"])
        if t in ops:
            want[q["request_id"]] = (t, ops[t]["reg_id"], ops[t]["legal_name"], "operators")
        elif t in names:
            present = [n for n in names[t] if n is not None]
            want[q["request_id"]] = (t, None, max(present) if present else None, "expenses")
    got = {r["request_id"]: (r["tax_id"], r["reg_id"], r["legal_name"], r["source"])
           for r in requests.operator_detail(spark, folder).collect()}
    assert got == want


def test_daily_usage_late_rows(spark, folder):
    reqs = sorted(read_table(spark, folder, "api_requests").collect(), key=lambda r: r["request_id"])
    best = None
    want = Counter()
    for r in reqs:
        key = (r["requested_at"].date(), r["endpoint"])
        if best is not None and (best - r["requested_at"]).total_seconds() > 3600:
            want[key] += 1
        else:
            want[key] += 0
        best = r["requested_at"] if best is None else max(best, r["requested_at"])
    got = {(r["day"], r["endpoint"]): r["late"] for r in requests.request_daily_usage(spark, folder).collect()}
    assert got == dict(want)


def test_heavy_hitters_bounds(spark, folder):
    reqs = read_table(spark, folder, "api_requests").filter(F.col("endpoint").isin("detail", "expenses")).collect()
    ids = [t for t in (_pad(r["cnpj"]) for r in reqs) if t is not None]
    n = len(ids)
    exact = Counter(ids)
    got = {r["tax_id"]: r["requests_estimate"] for r in requests.request_heavy_hitters(spark, folder).collect()}
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.005 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * n


def test_approximate_count_and_quantiles(spark, folder):
    e = expenses.expenses(spark, folder)
    exact = e.select("tax_id").distinct().count()
    est = expenses.approx_operator_count(spark, folder).first()["operators_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    amounts = defaultdict(list)
    for r in e.collect():
        amounts[(r["year"], r["quarter"])].append(r["amount"])
    for r in expenses.amount_quantiles(spark, folder).collect():
        vals = sorted(amounts[(r["year"], r["quarter"])])
        n = len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_identity_components_match_union_find(spark, folder):
    from claimsbook.functions.tax_id import strict_tax_id
    from claimsbook.functions.text import clean_text

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t in ("registry_rows", "registry_updates"):
        rows = read_table(spark, folder, t).select(
            clean_text(F.col("registro_ans")).alias("r"), strict_tax_id(F.col("cnpj")).alias("t")
        ).collect()
        for r in rows:
            nodes = [n for n in (("reg_id", r["r"]), ("tax_id", r["t"])) if n[1] is not None]
            for nd in nodes:
                find(nd)
            if len(nodes) == 2:
                parent[find(nodes[0])] = find(nodes[1])
    groups = defaultdict(list)
    for nd in parent:
        groups[find(nd)].append(nd)
    want = {}
    for members in groups.values():
        taxes = [v for k, v in members if k == "tax_id"]
        label = min(taxes) if taxes else None
        for nd in members:
            want[nd] = (label, len(members))
    got = {(r["kind"], r["value"]): (r["component"], r["size"]) for r in registry.identity_components(spark, folder).collect()}
    assert got == want


def test_upsert_is_idempotent_and_versions_agree(spark, folder):
    once = warehouse.upsert_registry_snapshots(spark, folder)
    stored = once
    ups = read_table(spark, folder, "registry_updates")
    from claimsbook.operators import registry as reg_ops

    twice = reg_ops.upsert_operators(stored, ups)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    current = warehouse.operator_versions(spark, folder).filter(F.col("valid_to").isNull()).select(
        "reg_id", "tax_id", "legal_name", "category", "state"
    )
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, once.collect()))


def test_load_twice_gives_same_counts(spark, folder, scratch):
    a = {r["table_name"]: r["rows_loaded"] for r in warehouse.load(spark, folder, scratch).collect()}
    b = {r["table_name"]: r["rows_loaded"] for r in warehouse.load(spark, folder, scratch).collect()}
    assert a == b and set(a) == {"operators", "expenses", "summary"}
    assert a["expenses"] == expenses.expenses(spark, folder).count()


def test_append_stores_rows_twice(spark, folder, scratch):
    first = warehouse.append(spark, folder, scratch + "/exp").first()["rows_appended"]
    warehouse.append(spark, folder, scratch + "/exp")
    assert spark.read.parquet(scratch + "/exp").count() == 2 * first


def test_constraint_audit_brute_force(spark, folder):
    from claimsbook.operators import registry as reg_ops

    cand = reg_ops.operator_candidates(read_table(spark, folder, "registry_rows")).collect()
    audit = {(r["table_name"], r["rule"]): r["violations"] for r in warehouse.constraint_audit(spark, folder).collect()}
    assert audit[("operators", "unique_tax_id")] == len(cand) - len({r["tax_id"] for r in cand})
    assert audit[("operators", "width_reg_id")] == sum(1 for r in cand if len(r["reg_id"]) > 20)
    assert audit[("expenses", "unique_period")] == 0
    assert len(audit) == 20


def test_growth_single_period(spark, folder):
    e = expenses.expenses(spark, folder)
    last = e.agg(F.max(F.col("year") * 10 + F.col("quarter"))).first()[0]
    one = e.filter(F.col("year") * 10 + F.col("quarter") == last)
    g = analytics.growth_top(one).collect()
    assert all(r["growth_pct"] == 0 for r in g)
    empty = analytics.above_mean_count(analytics.flag_above_mean(e.limit(0))).collect()
    assert [r["operators"] for r in empty] == [0]


def test_heavy_hitters_small_summary(spark):
    import datetime as dt

    # A request log made up for the test: one id asked 400 times, one 200 times, 400 ids once each.
    ids = ["00000000000001"] * 400 + ["00000000000002"] * 200 + [f"{i:014d}" for i in range(1000, 1400)]
    rows = [(i, dt.datetime(2025, 10, 1), "detail", t, None, None, None) for i, t in enumerate(ids)]
    reqs = spark.createDataFrame(
        rows, "request_id bigint, requested_at timestamp, endpoint string, cnpj string, term string, "
        "page string, page_limit string",
    ).repartition(4)
    from claimsbook.operators import requests as req_ops

    k = 20
    got = {r["tax_id"]: r["requests_estimate"] for r in req_ops.request_heavy_hitters(reqs, k).collect()}
    n = len(ids)
    assert set(got) == {"00000000000001", "00000000000002"}
    assert 400 - n / (k + 1) <= got["00000000000001"] <= 400
    assert 200 - n / (k + 1) <= got["00000000000002"] <= 200
