"""Streaming query jobs over the landed tables, run until caught up.

Each job keeps its table and its streaming checkpoint in a fresh folder
under the session's shared checkpoint folder and returns the table it
maintains. Run again with the same folders, a job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsbook.operators import registry
from claimsbook.plans.archives import LANDED_MANIFEST_SQL, PERIOD_MANIFEST_SQL
from claimsbook.plans.sqltext import CLAIMS_LINES_SQL, ENRICHMENT_SQL, IDENTITY_SQL, pad_id, valid_id
from claimsbook.session import checkpoint_dir, scratch_path
from claimsbook.sources.tables import read_table
from claimsbook.streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    checkpoint_dir(spark)
    root = scratch_path(spark, name)
    return f"{root}/table", f"{root}/_stream"


def ledger_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated ledger table maintained from the landed ledger records."""
    table, ck = _paths(spark, "ledger")
    return jobs.ingest_ledger(spark, jobs.stream_table(spark, tables_dir, "ledger_rows"), table, ck)


def archive_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each landed archive, expanded exactly once."""
    table, ck = _paths(spark, "archive_records")
    return jobs.ingest_archives(spark, jobs.stream_table(spark, tables_dir, "archive_blobs"), table, ck)


def request_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly request counts per endpoint from the request log stream."""
    table, ck = _paths(spark, "request_counts")
    return jobs.count_requests(spark, jobs.stream_table(spark, tables_dir, "api_requests"), table, ck)


def expenses_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses table kept current from the ledger stream by the first-row rule."""
    table, ck = _paths(spark, "expenses")
    ident = registry.identity_lookup(read_table(spark, tables_dir, "registry_rows"))
    return jobs.upsert_expenses(spark, jobs.stream_table(spark, tables_dir, "ledger_rows"), ident, table, ck)


def registry_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator table kept current from the registry snapshot stream."""
    table, ck = _paths(spark, "operators")
    ops = registry.clean_registry(read_table(spark, tables_dir, "registry_rows"))
    return jobs.upsert_registry(spark, jobs.stream_table(spark, tables_dir, "registry_updates"), ops, table, ck)


def lookup_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups of the same operator that follow closely on each other, from the request log stream."""
    table, ck = _paths(spark, "bursts")
    return jobs.watch_bursts(spark, jobs.stream_table(spark, tables_dir, "api_requests"), table, ck)


def restated_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expense summary kept current from the ledger stream, restated amounts replacing earlier ones."""
    table, ck = _paths(spark, "restated")
    registry_rows = read_table(spark, tables_dir, "registry_rows")
    return jobs.keep_summary(spark, jobs.stream_table(spark, tables_dir, "ledger_rows"), registry_rows, table, ck)


def overdue_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed quarterly archives that did not land within 90 days of their quarter's end."""
    table, ck = _paths(spark, "overdue")
    pages, blobs = (jobs.stream_table(spark, tables_dir, name) for name in ("index_pages", "archive_blobs"))
    return jobs.watch_due_archives(spark, pages, blobs, table, ck)


# The streams have passed the earlier of the last listed quarter's end and a week before the last landing.
OVERDUE_ARCHIVES_SQL = f"""WITH m AS (
  SELECT *, CAST(make_date(year + quarter // 4, quarter % 4 * 3 + 1, 1) AS TIMESTAMPTZ) AS ended_at FROM ({PERIOD_MANIFEST_SQL}) p
),
landed AS (SELECT * FROM ({LANDED_MANIFEST_SQL}) l),
passed AS (SELECT least((SELECT max(ended_at) FROM m), (SELECT max(modified_at) - INTERVAL 7 DAY FROM landed)) AS passed_at)
SELECT url, year, quarter, ended_at + INTERVAL 90 DAY AS due_at
FROM m, passed
WHERE ended_at + INTERVAL 90 DAY < passed_at
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.year = m.year AND l.quarter = m.quarter
                  AND l.modified_at BETWEEN m.ended_at AND m.ended_at + INTERVAL 90 DAY)"""

RESTATED_SUMMARY_SQL = f"""WITH l AS (
  SELECT i.tax_id, i.legal_name, l.amount, row_number() OVER (
    PARTITION BY i.tax_id, year, quarter
    ORDER BY landed_at DESC, CASE WHEN lower(member) LIKE '%.csv' THEN 0 WHEN lower(member) LIKE '%.txt' THEN 1 ELSE 2 END,
             member, archive, line_no) AS place
  FROM ({CLAIMS_LINES_SQL}) l JOIN ({IDENTITY_SQL}) i ON l.reg_id = i.reg_id
  WHERE amount > 0 AND year IS NOT NULL
)
SELECT legal_name, state, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
       CAST(round(sum(amount) / count(*), 2) AS DECIMAL(18,2)) AS mean,
       CAST(round(coalesce(stddev_samp(CAST(amount AS DOUBLE)), 0), 2) AS DECIMAL(18,2)) AS stddev
FROM l LEFT JOIN ({ENRICHMENT_SQL}) e ON l.tax_id = e.tax_id
WHERE place = 1 AND legal_name IS NOT NULL AND {valid_id('l.tax_id')}
GROUP BY legal_name, state"""

_ASKED = pad_id("cnpj")
LOOKUP_BURSTS_SQL = f"""WITH r AS (
  SELECT {_ASKED} AS tax_id, requested_at FROM api_requests
  WHERE endpoint IN ('detail', 'expenses') AND {_ASKED} IS NOT NULL
),
b AS (
  SELECT *, CASE WHEN requested_at < lag(requested_at) OVER w + INTERVAL 3 HOUR THEN 0 ELSE 1 END AS begins
  FROM r WINDOW w AS (PARTITION BY tax_id ORDER BY requested_at)
),
n AS (SELECT *, sum(begins) OVER (PARTITION BY tax_id ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS burst FROM b)
SELECT tax_id, min(requested_at) AS started_at, max(requested_at) AS last_at, count(*) AS requests
FROM n GROUP BY tax_id, burst"""
