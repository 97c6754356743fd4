"""Streaming jobs fed in several files and restarted midway equal their batch forms."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimsbook.operators import ledger, registry
from claimsbook.operators.requests import lookup_bursts
from claimsbook.plans import archives as archive_plans
from claimsbook.plans import warehouse
from claimsbook.sources.archives import archive_records
from claimsbook.sources.tables import read_table
from claimsbook.streaming import jobs


def _split(spark, df, order_col, parts, folder, only=None):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one file per future micro-batch."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)]).alias("b")).first()["b"]
    edges = [None, *bounds, None]
    for i in range(parts) if only is None else only:
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.filter(F.col(order_col) > lo)
        if hi is not None:
            part = part.filter(F.col(order_col) <= hi)
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch-{i}"))
    return edges


def _stream(spark, df, folder):
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def _same(a, b):
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.collect()), key=repr)
    assert ra == rb


@pytest.fixture()
def work(scratch):
    return scratch


def test_ledger_ingest_has_each_record_once(spark, sf001, work):
    rows = read_table(spark, sf001, "ledger_rows")
    src = os.path.join(work, "src")
    _split(spark, rows, "landed_at", 3, src)
    out = jobs.ingest_ledger(spark, _stream(spark, rows, src), os.path.join(work, "t"), os.path.join(work, "ck"))
    _same(out, ledger.ledger_scan(rows))
    again = jobs.ingest_ledger(spark, _stream(spark, rows, src), os.path.join(work, "t"), os.path.join(work, "ck"))
    assert again.count() == out.count()


def test_registry_upsert_out_of_order(spark, sf001, work):
    ups = read_table(spark, sf001, "registry_updates")
    src = os.path.join(work, "src")
    _split(spark, ups, "src_line", 3, src)
    ops = registry.clean_registry(read_table(spark, sf001, "registry_rows"))
    out = jobs.upsert_registry(spark, _stream(spark, ups, src), ops, os.path.join(work, "t"), os.path.join(work, "ck"))
    _same(out, warehouse.upsert_registry_snapshots(spark, sf001))


def test_request_counts_include_late_rows(spark, sf001, work):
    reqs = read_table(spark, sf001, "api_requests")
    src = os.path.join(work, "src")
    _split(spark, reqs, "request_id", 3, src)
    out = jobs.count_requests(spark, _stream(spark, reqs, src), os.path.join(work, "t"), os.path.join(work, "ck"))
    want = reqs.groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests")
    )
    _same(out.select("hour", "endpoint", "requests"), want)


def test_archive_ingest_expands_each_archive_once(spark, sf001, work):
    blobs = read_table(spark, sf001, "archive_blobs")
    src = os.path.join(work, "src")
    _split(spark, blobs, "modified_at", 2, src)
    table, ck = os.path.join(work, "t"), os.path.join(work, "ck")
    jobs.ingest_archives(spark, _stream(spark, blobs, src), table, ck)
    out = jobs.ingest_archives(spark, _stream(spark, blobs, src), table, ck)
    _same(out, archive_records(blobs))
    assert archive_plans.archive_scan(spark, sf001).count() == out.count()


def test_bursts_and_restated_summary_in_parts(spark, sf001, work):
    reqs, lines = read_table(spark, sf001, "api_requests"), read_table(spark, sf001, "ledger_rows")
    _split(spark, reqs, "request_id", 5, os.path.join(work, "requests"))
    bursts = jobs.watch_bursts(spark, _stream(spark, reqs, f"{work}/requests"), f"{work}/b", f"{work}/b-ck")
    want = lookup_bursts(reqs)
    _same(bursts, want)
    # A batch merged before is not counted again.
    jobs.burst_merge(spark, f"{work}/b")(reqs, 4)
    _same(jobs.read_current(spark, f"{work}/b").select(*want.columns), want)
    # Only the last few versions of the run are left.
    assert sum(name.startswith("version=") for name in os.listdir(f"{work}/b")) == 3

    registry_rows = read_table(spark, sf001, "registry_rows")
    _split(spark, lines, "landed_at", 4, os.path.join(work, "ledger"))
    parts = jobs.keep_summary(spark, _stream(spark, lines, f"{work}/ledger"), registry_rows, f"{work}/s", f"{work}/s-ck")
    jobs.restated_merge(spark, f"{work}/whole", registry_rows)(lines, 0)
    whole = spark.read.parquet(f"{jobs.current_version(spark, f'{work}/whole')}/summary")
    _same(parts, whole.select(*parts.columns))


def test_overdue_archives_across_restarts(spark, work):
    # Made-up pages and landings: the first quarter lands late, the second in time, the third never.
    page, blob = "url string, html string", "path string, modified_at timestamp"

    def land(number, links, landings):
        html = "".join(f'<a href="{n}">{n}</a>' for n in links)
        spark.createDataFrame([("https://files.invalid/", html)], page).write.parquet(f"{work}/pages/{number}")
        rows = spark.createDataFrame(landings, "path string, at string").selectExpr("path", "timestamp(at) AS modified_at")
        rows.write.parquet(f"{work}/blobs/{number}")

    def overdue():
        pages, blobs = (
            spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{work}/{name}")
            for name, schema in (("pages", page), ("blobs", blob))
        )
        found = jobs.watch_due_archives(spark, pages, blobs, f"{work}/table", f"{work}/ck")
        return sorted(r["url"].rsplit("/", 1)[1] for r in found.collect())

    land(1, ["1T2023.zip", "2T2023.zip"], [("/in/9T2023.zip", "2023-07-01 00:00:00")])
    assert overdue() == []
    land(2, ["3T2023.zip", "4T2023.zip"], [("/in/1T2023.zip", "2023-07-20 00:00:00"), ("/in/2t2023.ZIP", "2023-09-01 00:00:00")])
    overdue()
    land(3, ["1T2024.zip", "2T2024.zip"], [("/in/4T2023.zip", "2024-03-01 00:00:00"), ("/in/1T2024.zip", "2024-06-29 00:00:00")])
    assert overdue() == ["1T2023.zip", "3T2023.zip"]
    assert overdue() == ["1T2023.zip", "3T2023.zip"]
