"""Work that must grow no faster than the landed tables: what is shuffled, held by a task and read again."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from claimsbook.operators import ledger, requests
from claimsbook.streaming import jobs

LANDED = dt.datetime(2024, 5, 1)
LEDGER = (
    "archive string, member string, line_no bigint, landed_at timestamp, data string, reg_ans string,"
    " cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _record(line_no, reg="100", account="41", closing="1,00", member="a.csv", landed=LANDED):
    """A ledger record made up for the test."""
    return ("1T2024.zip", member, line_no, landed, None, reg, account, None, "0", closing)


def test_search_answers_are_not_shuffled(spark):
    # Operators and search terms made up for the test; request 5 comes with two terms.
    names = {"01000003000198": "Saúde Um", "01000003000299": "ODONTO 01", "22000003000100": "Plano Dois", "22000003000999": None}
    totals = spark.createDataFrame(list(names.items()), "tax_id string, legal_name string")
    terms = [(1, " "), (2, "SAÚDE"), (3, "01"), (4, "Odonto 01"), (5, "plano"), (5, "22.000.003"), (6, "zzz"), (7, None), (7, None)]
    log = spark.createDataFrame([(i, "search", t) for i, t in terms], "request_id bigint, endpoint string, term string")
    found = requests.search_operators(log, totals)
    um, odonto, dois, unnamed = names
    want = [(1, x) for x in names] + [(7, x) for x in names]
    want += [(2, um), (3, um), (3, odonto), (3, dois), (4, um), (4, odonto), (4, dois), (5, dois), (5, unnamed)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    after_join = _plan(found).split("Join", 1)[0]
    assert "Exchange" not in after_join and "Aggregate" not in after_join


def test_ledger_records_are_dealt_out_before_repeats_are_sought(spark):
    rows = spark.createDataFrame([_record(1), _record(1), _record(2)], LEDGER)
    scan = ledger.ledger_scan(rows)
    plan = _plan(scan)
    assert "Aggregate" not in plan[plan.index("Exchange") :]
    assert sorted(r["line_no"] for r in scan.collect()) == [1, 2]


def test_ledger_batch_is_not_joined_with_itself(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([_record(1), _record(1), _record(2, reg=" "), _record(3, closing="x"), _record(4, None, closing="")], LEDGER)
    joins = []
    join = type(rows).join
    monkeypatch.setattr(type(rows), "join", lambda *args, **kw: joins.append(args) or join(*args, **kw))
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    merge = jobs.ledger_merge(spark, table, quarantine)
    merge(rows, 0)
    assert not joins
    merge(rows, 0)
    assert sorted(r["line_no"] for r in spark.read.parquet(table).collect()) == [1, 2, 3, 4]
    unread, blank = "unreadable closing balance", "blank registration"
    assert sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(quarantine).collect()) == [(2, blank), (3, unread), (4, unread)]


def test_rollup_reads_the_ledger_once(spark, scratch):
    accounts = {"4": "9,00", "41": "5,00", "4111": "2,00", "42": "3,00", "7": "1,00"}
    path = os.path.join(scratch, "rows")
    spark.createDataFrame([_record(i, account=a, closing=c) for i, (a, c) in enumerate(accounts.items())], LEDGER).write.parquet(path)
    gaps = ledger.account_rollup_gaps(ledger.ledger_scan(spark.read.parquet(path)))
    assert sorted((r["account"], r["children"], int(r["children_total"])) for r in gaps.collect()) == [("4", 2, 8), ("41", 1, 2)]
    assert "ReusedExchange" in _plan(gaps)


def test_filing_delays_count_records_without_holding_each(spark):
    numbers = [-65, -64, -1, 0, 1, 63, 64, 64, 2**40, None]
    rows = spark.createDataFrame([_record(n) for n in numbers] + [_record(None, member="b.csv")], LEDGER)
    delays = ledger.filing_delays(rows)
    assert {r["member"]: r["records"] for r in delays.collect()} == {"a.csv": 8, "b.csv": 0}
    many = spark.range(6400).select(F.lit("1T2024.zip").alias("archive"), F.lit("a.csv").alias("member"), F.col("id").alias("line_no"), F.lit(LANDED).alias("landed_at"))
    assert ledger.filing_delays(many.coalesce(1)).first()["records"] == 6400
    assert "line_no" not in "".join(line for line in _plan(ledger.filing_delays(many)).splitlines() if "hashpartitioning" in line)
