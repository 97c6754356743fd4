"""Directory pages, file classification, restatements and forecasts on built or brute-forced inputs."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from claimsbook.functions.numbers import parse_money
from claimsbook.operators import analytics, ledger
from claimsbook.operators import registry as reg_ops
from claimsbook.plans import archives, expenses, warehouse
from claimsbook.plans import registry as reg_plans
from claimsbook.sources.tables import read_table

# Directory pages made up for the test.
ROOT_URL = "https://files.example.invalid/data/"
ROOT_PAGE = """<html><body><pre>
<a href="../">Parent</a> <a href="?C=N;O=D">Name</a> <A HREF="2024/">2024/</A>
<a href='2023/'>single quoted</a> <a class="x" href="2022/">not first</a>
<a href=" /data/2025/ ">2025/</a> <a href="https://mirror.example.invalid/x/1T2020.zip">abs</a>
</pre></body></html>"""
YEAR_URL = "https://files.example.invalid/data/2024/"
YEAR_PAGE = """<a href="1T2024.zip">a</a><a href="2t2024.ZIP">b</a><a href="5T2024.zip">c</a>
<a href="2024_4T.zip">d</a><a href="3T2024.zip">e</a><a href="3T2024.zip">again</a><a href="4T2024.zip">f</a>
<a href="notes.txt">g</a><a href="/">root</a>"""


def test_index_links_and_manifest(spark, scratch):
    spark.createDataFrame([(ROOT_URL, ROOT_PAGE), (YEAR_URL, YEAR_PAGE)], "url string, html string").write.parquet(
        os.path.join(scratch, "index_pages.parquet")
    )
    links = {(r["url"], r["position"]): r["link"] for r in archives.index_links(spark, scratch).collect()}
    assert links[(ROOT_URL, 1)] == ROOT_URL + "2024/"
    assert links[(ROOT_URL, 2)] == "https://files.example.invalid/data/2025/"
    assert links[(ROOT_URL, 3)] == "https://mirror.example.invalid/x/1T2020.zip"
    assert (ROOT_URL, 4) not in links
    year_links = [links[(YEAR_URL, i)] for i in range(1, 9)]
    assert year_links[5] == YEAR_URL + "3T2024.zip" and (YEAR_URL, 9) not in links
    manifest = {r["url"]: (r["year"], r["quarter"]) for r in archives.period_manifest(spark, scratch).collect()}
    assert manifest == {
        YEAR_URL + "1T2024.zip": (2024, 1), YEAR_URL + "2t2024.ZIP": (2024, 2), YEAR_URL + "3T2024.zip": (2024, 3),
        YEAR_URL + "4T2024.zip": (2024, 4), "https://mirror.example.invalid/x/1T2020.zip": (2020, 1),
    }
    latest = [(r["rank"], r["quarter"]) for r in archives.latest_periods(spark, scratch).orderBy("rank").collect()]
    assert latest == [(1, 4), (2, 3), (3, 2)]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_classify_files_with_archive_fallback(spark, scratch):
    # Archive members made up for the test.
    a = _zip({
        "dir1/Despesas_2024.csv": b"x;y\n",
        "dir1/other.csv": b"CNPJ;VALOR\n",
        "dir2/data.csv": b"cnpj;valor\n1;2\n",
        "dir2/misc.txt": b"nothing here\n",
        "dir3/eventos.txt": b"a\n",
        "dir4/plain.csv": "header sem nada\nSINISTRO na linha\n".encode("utf-8"),
    })
    b = _zip({"Despesas/data.csv": b"cnpj;valor\n1;2\n", "misc.txt": b"nothing here\n"})
    spark.createDataFrame([(f"/l/2024/{q}T2024.zip", dt.datetime(2024, 5, 1), len(z), z) for q, z in ((1, a), (2, b))],
                          "path string, modified_at timestamp, length bigint, content binary").write.parquet(
        os.path.join(scratch, "archive_blobs.parquet"))
    got = sorted(r["member"] for r in archives.classify_files(spark, scratch).collect())
    assert got == ["Despesas/data.csv", "dir1/Despesas_2024.csv", "dir3/eventos.txt"]


def test_restatement_changes_brute_force(spark, sf001):
    rows = read_table(spark, sf001, "ledger_rows")
    lines = ledger.claims_lines(rows).select("reg_id", "year", "quarter", "member", "line_no", "landed_at", "amount")
    groups = defaultdict(dict)
    for r in lines.collect():
        if r["year"] is None or r["reg_id"] is None:
            continue
        key = (r["reg_id"], r["year"], r["quarter"])
        best = groups[key].get(r["member"])
        if best is None or r["line_no"] < best["line_no"]:
            groups[key][r["member"]] = r
    want = {}
    for key, members in groups.items():
        if len(members) < 2:
            continue
        first = min(members.values(), key=lambda r: (r["landed_at"], r["member"]))
        last = min(members.values(), key=lambda r: (-r["landed_at"].timestamp(), r["member"]))
        lo = min(r["landed_at"] for r in members.values())
        hi = max(r["landed_at"] for r in members.values())
        want[key] = (len(members), first["amount"], last["amount"], (hi - lo).days,
                     first["amount"] != last["amount"])
    got = {(r["reg_id"], r["year"], r["quarter"]): (r["members"], r["original_amount"], r["latest_amount"],
                                                     r["lag_days"], r["changed"])
           for r in ledger.restatement_changes(ledger.claims_lines(rows)).collect()}
    assert got == want and got


def test_forecast_is_mean_of_last_two_quarters(spark):
    # Quarterly histories made up for the test: a flat one, a straight line and a single quarter.
    rows = [("A", 2024, q, Decimal("100.00")) for q in (1, 2, 3, 4)]
    rows += [("B", 2024, q, Decimal(100 * q)) for q in (1, 2, 3, 4)]
    rows += [("C", 2025, 1, Decimal("50.00"))]
    e = spark.createDataFrame(rows, "tax_id string, year int, quarter int, amount decimal(18,2)").select(
        "tax_id", F.col("year").cast("smallint").alias("year"), F.col("quarter").cast("smallint").alias("quarter"),
        "amount",
    )
    got = {r["tax_id"]: (r["year"], r["quarter"], r["forecast"]) for r in analytics.expense_forecast(e).collect()}
    assert got["A"] == (2025, 1, Decimal("100.00"))
    assert got["B"] == (2025, 1, Decimal("350.00"))
    assert got["C"] == (2025, 2, Decimal("50.00"))


def test_forecast_beats_repeating_the_last_amount(spark, sf001):
    rows = expenses.expense_forecast_accuracy(spark, sf001).collect()
    assert sum(r["operators"] * r["mape"] for r in rows) < sum(r["operators"] * r["baseline_mape"] for r in rows)


def test_amount_parsing_in_claims_lines(spark):
    df = spark.createDataFrame([("abc",), ("1.234,56",), ("12,5",)], "v string")
    assert [r[0] for r in df.select(parse_money(F.col("v"), 0)).collect()] == [
        Decimal("0.00"), Decimal("0.00"), Decimal("12.50")
    ]


def test_operator_versions_brute_force(spark, sf001):
    initial = {r["tax_id"]: (r["reg_id"], r["legal_name"], r["category"], r["state"])
               for r in reg_plans.clean_registry(spark, sf001).collect()}
    ups = reg_ops.snapshot_candidates(read_table(spark, sf001, "registry_updates")).collect()
    latest = {}
    for r in ups:
        key = (r["tax_id"], r["snapshot_at"])
        if key not in latest or r["src_line"] > latest[key]["src_line"]:
            latest[key] = r
    want = set()
    current = dict(initial)
    opened = {t: [(None, v)] for t, v in initial.items()}
    for (tax, at), r in sorted(latest.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        attrs = (r["reg_id"], r["legal_name"], r["category"], r["state"])
        if current.get(tax, object()) != attrs:
            opened.setdefault(tax, []).append((at, attrs))
            current[tax] = attrs
    for tax, versions in opened.items():
        for i, (start, attrs) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want.add((tax, start, end, *attrs))
    got = {tuple(r) for r in warehouse.operator_versions(spark, sf001).collect()}
    assert got == want
