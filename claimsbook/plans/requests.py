"""Answers to the logged read requests against the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsbook.operators import analytics, registry, requests
from claimsbook.plans.expenses import expenses
from claimsbook.plans.registry import CLEAN_REGISTRY_SQL
from claimsbook.plans.sqltext import LOADED_EXPENSES_SQL, digits, pad_id, strip
from claimsbook.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_requests")


def operator_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing request with its page of operators."""
    e = expenses(spark, tables_dir)
    return requests.operator_page(_log(spark, tables_dir), analytics.operator_totals(e), analytics.operator_count(e))


def operator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history request with the operator's quarterly expenses."""
    return requests.operator_history(_log(spark, tables_dir), expenses(spark, tables_dir))


def operator_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail request with the operator record or its expense name."""
    ops = registry.clean_registry(read_table(spark, tables_dir, "registry_rows"))
    return requests.operator_detail(_log(spark, tables_dir), ops, expenses(spark, tables_dir))


def search_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search request with the matching operators."""
    return requests.search_operators(_log(spark, tables_dir), analytics.operator_totals(expenses(spark, tables_dir)))


def request_lookup_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most looked-up operators."""
    return requests.request_lookup_top(_log(spark, tables_dir), expenses(spark, tables_dir), 10)


def request_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily request volume per endpoint with distinct operators and late arrivals."""
    return requests.request_daily_usage(_log(spark, tables_dir))


def request_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators drawing a large share of lookups, from a one-pass sketch."""
    return requests.request_heavy_hitters(_log(spark, tables_dir))


# Reference SQL over the raw tables, stating what each query returns.

OPERATOR_HISTORY_SQL = f"""WITH e AS ({LOADED_EXPENSES_SQL}),
h AS (SELECT tax_id, year, quarter, amount,
             CAST(row_number() OVER (PARTITION BY tax_id ORDER BY year, quarter) AS INTEGER) AS seq FROM e),
r AS (SELECT request_id, {pad_id('cnpj')} AS asked FROM api_requests WHERE endpoint = 'expenses')
SELECT r.request_id, h.seq, h.year, h.quarter, h.amount FROM r JOIN h ON h.tax_id = r.asked"""

REQUEST_LOOKUP_TOP_SQL = f"""WITH e AS ({LOADED_EXPENSES_SQL}),
r AS (SELECT {pad_id('cnpj')} AS tax_id FROM api_requests WHERE endpoint IN ('detail', 'expenses')),
c AS (SELECT tax_id, CAST(count(*) AS BIGINT) AS requests FROM r WHERE tax_id IS NOT NULL GROUP BY tax_id),
t AS (SELECT * FROM c ORDER BY requests DESC, tax_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, tax_id) AS INTEGER) AS rank, tax_id, requests,
       tax_id IN (SELECT tax_id FROM e) AS known
FROM t"""

REQUEST_DAILY_USAGE_SQL = f"""WITH r AS (
  SELECT request_id, requested_at, endpoint, {pad_id('cnpj')} AS asked,
         max(requested_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM api_requests
)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, endpoint, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT asked) AS BIGINT) AS asked,
       CAST(count(*) FILTER (WHERE prior IS NOT NULL AND requested_at < prior - INTERVAL 1 HOUR) AS BIGINT) AS late
FROM r GROUP BY ALL"""

OPERATOR_DETAIL_SQL = f"""WITH e AS ({LOADED_EXPENSES_SQL}),
o AS ({CLEAN_REGISTRY_SQL}),
n AS (SELECT tax_id, max(legal_name COLLATE "binary") AS legal_name FROM e GROUP BY tax_id),
r AS (SELECT request_id, {pad_id('cnpj')} AS asked FROM api_requests WHERE endpoint = 'detail')
SELECT r.request_id, r.asked AS tax_id,
       o.reg_id,
       CASE WHEN o.tax_id IS NOT NULL THEN o.legal_name ELSE n.legal_name END AS legal_name,
       o.category, o.state,
       CASE WHEN o.tax_id IS NOT NULL THEN 'operators' ELSE 'expenses' END AS source
FROM r LEFT JOIN o ON o.tax_id = r.asked LEFT JOIN n ON n.tax_id = r.asked
WHERE o.tax_id IS NOT NULL OR n.tax_id IS NOT NULL"""

SEARCH_OPERATORS_SQL = f"""WITH e AS ({LOADED_EXPENSES_SQL}),
t AS (SELECT tax_id, lower(max(legal_name COLLATE "binary")) AS name FROM e GROUP BY tax_id),
r AS (SELECT request_id, lower(coalesce({strip('term')}, '')) AS term, coalesce({digits('term')}, '') AS d
      FROM api_requests WHERE endpoint = 'search')
SELECT DISTINCT r.request_id, t.tax_id FROM r, t
WHERE r.term = '' OR contains(t.name, r.term) OR (r.d <> '' AND contains(t.tax_id, r.d))"""

OPERATOR_PAGE_SQL = f"""WITH e AS ({LOADED_EXPENSES_SQL}),
t AS (SELECT tax_id, max(legal_name COLLATE "binary") AS legal_name, CAST(sum(amount) AS DECIMAL(38,2)) AS total
      FROM e GROUP BY tax_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY total DESC, tax_id) AS position FROM t),
c AS (SELECT CAST(count(DISTINCT tax_id) AS BIGINT) AS operators FROM e),
r AS (
  SELECT request_id,
         CASE WHEN page IS NULL THEN 1 WHEN regexp_full_match({strip('page')}, '[+-]?[0-9]+')
              THEN TRY_CAST({strip('page')} AS INTEGER) END AS page,
         CASE WHEN page_limit IS NULL THEN 10 WHEN regexp_full_match({strip('page_limit')}, '[+-]?[0-9]+')
              THEN TRY_CAST({strip('page_limit')} AS INTEGER) END AS page_limit
  FROM api_requests WHERE endpoint = 'operators'
)
SELECT r.request_id, CAST(ranked.position AS BIGINT) AS position, ranked.tax_id, ranked.legal_name, ranked.total,
       c.operators, r.page, r.page_limit,
       CAST(greatest(1, ceil(c.operators / r.page_limit)) AS BIGINT) AS pages
FROM r, c, ranked
WHERE r.page >= 1 AND r.page_limit BETWEEN 1 AND 100
  AND ranked.position BETWEEN (CAST(r.page AS BIGINT) - 1) * r.page_limit + 1 AND CAST(r.page AS BIGINT) * r.page_limit"""

REQUEST_HOURLY_COUNTS_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS hour, endpoint,
       CAST(count(*) AS BIGINT) AS requests
FROM api_requests GROUP BY ALL"""
