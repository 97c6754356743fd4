"""Stage jobs write their tables, published files and counts."""

from __future__ import annotations

import os

from claimsbook.plans import jobs, summary


def test_summary_job_outputs(spark, sf001, scratch):
    stored = jobs.run_summary(spark, sf001, scratch)
    assert stored.count() == summary.summarize_expenses(spark, sf001).count()
    counts = spark.read.parquet(os.path.join(scratch, "_validation_counts")).first()
    want = summary.rejection_counts(spark, sf001).first()
    assert tuple(counts) == tuple(want)


def test_archive_job_records_corrupt_archives(spark, sf001, scratch):
    stored = jobs.run_archive_consolidation(spark, sf001, scratch)
    assert stored.count() > 0
    errors = spark.read.parquet(os.path.join(scratch, "_corrupt_archives"))
    assert errors.count() >= 1 and errors.filter("error IS NULL").count() == 0


def test_archives_are_checked_once(spark, sf001, scratch, monkeypatch):
    checked = os.path.join(scratch, "checked")
    first = jobs.check_new_archives(spark, sf001, checked).collect()
    assert spark.read.parquet(checked).count() == spark.read.parquet(os.path.join(sf001, "archive_blobs.parquet")).count()
    seen = []
    monkeypatch.setattr(jobs.archives, "check_archives", lambda new: seen.append(new.count()) or new.selectExpr("path", "modified_at", "length", "'' AS error"))
    assert sorted(jobs.check_new_archives(spark, sf001, checked).collect()) == sorted(first) and first
    assert seen == [0]
