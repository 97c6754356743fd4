"""Queries over the loaded expenses (cleaned filings, first per operator and quarter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsbook.functions.report import money_text, tax_id_text
from claimsbook.operators import analytics, asof, filings, registry, shifts
from claimsbook.plans.registry import CLEAN_REGISTRY_SQL
from claimsbook.plans.sqltext import (
    CLEAN_EXPENSES_SQL,
    LOADED_EXPENSES_SQL,
    clean,
    money,
    pad_id,
    strict_id,
    strip,
    truncate_id,
    whole,
)
from claimsbook.sources.tables import read_table


def expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded expenses table built from the published filings."""
    return filings.loaded_expenses(read_table(spark, tables_dir, "expense_filings"))


def growth_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five operators whose expense grew most between the first and last loaded quarter."""
    return analytics.growth_top(expenses(spark, tables_dir), 5)


def endpoint_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator and name, expense in the first and last quarter, for operators in both."""
    return analytics.endpoint_totals(expenses(spark, tables_dir))


def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last loaded quarter."""
    return analytics.period_bounds(expenses(spark, tables_dir))


def endpoint_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows of the first and last quarter only."""
    return analytics.endpoint_rows(expenses(spark, tables_dir))


def flag_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded expense flagged when strictly above its quarter's mean."""
    return analytics.flag_above_mean(expenses(spark, tables_dir))


def above_mean_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many operators were above the quarter's mean in at least two quarters."""
    return analytics.above_mean_count(analytics.flag_above_mean(expenses(spark, tables_dir)), 2)


def filings_as_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded expense with the registry record valid at its quarter's end."""
    return asof.as_registered(expenses(spark, tables_dir), read_table(spark, tables_dir, "registry_snapshots"))


def expense_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters in which an operator's expense moved to a lastingly higher or lower level."""
    return shifts.level_shifts(expenses(spark, tables_dir))


def period_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, total and count of loaded expenses per quarter."""
    return analytics.period_means(expenses(spark, tables_dir))


def operator_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tax id, its greatest name and total expense."""
    return analytics.operator_totals(expenses(spark, tables_dir))


def operator_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct operators."""
    return analytics.operator_count(expenses(spark, tables_dir))


def approx_operator_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of the number of distinct operators."""
    return analytics.approx_operator_count(expenses(spark, tables_dir))


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of expense per quarter."""
    return analytics.amount_quantiles(expenses(spark, tables_dir))


def quarter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's expense against its previous calendar quarter."""
    return analytics.quarter_changes(expenses(spark, tables_dir))


def name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators whose legal name changed across quarters."""
    return analytics.name_changes(expenses(spark, tables_dir))


def expense_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-quarter expense forecast per operator."""
    return analytics.expense_forecast(expenses(spark, tables_dir))


def expense_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the forecast on each operator's held-out last quarter, per category."""
    ops = registry.clean_registry(read_table(spark, tables_dir, "registry_rows"))
    return analytics.expense_forecast_accuracy(expenses(spark, tables_dir), ops)


def operator_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's share of its state's claims expense per quarter."""
    ops = registry.clean_registry(read_table(spark, tables_dir, "registry_rows"))
    return analytics.operator_share_by_state(expenses(spark, tables_dir), ops)


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator totals rendered as report text."""
    t = analytics.operator_totals(expenses(spark, tables_dir))
    return t.select("tax_id", tax_id_text(F.col("tax_id")).alias("tax_id_text"), money_text(F.col("total")).alias("total_text"))


def duplicate_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator quarters filed more than once, with kept amount and spread."""
    return filings.duplicate_filings(filings.clean_expenses(read_table(spark, tables_dir, "expense_filings")))


def clean_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings cleaned for loading."""
    return filings.clean_expenses(read_table(spark, tables_dir, "expense_filings"))


def published_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published filings read back with their fixed schema."""
    return filings.published_scan(read_table(spark, tables_dir, "expense_filings"))


def normalize_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filed tax id in the truncate, pad and strict modes."""
    return filings.normalize_tax_ids(read_table(spark, tables_dir, "expense_filings"))


def parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filed amount parsed into money and whole forms."""
    return filings.parse_amounts(read_table(spark, tables_dir, "expense_filings"))


# Reference SQL over the raw tables, stating what each query returns.

_E = f"WITH e AS ({LOADED_EXPENSES_SQL})"
_BOUNDS = "b AS (SELECT min(year * 10 + quarter) AS lo, max(year * 10 + quarter) AS hi FROM e)"

ENDPOINT_TOTALS_SQL = f"""{_E}, {_BOUNDS},
t AS (
  SELECT tax_id, legal_name,
         sum(CASE WHEN year * 10 + quarter = b.lo THEN amount ELSE 0 END) AS first_amount,
         sum(CASE WHEN year * 10 + quarter = b.hi THEN amount ELSE 0 END) AS last_amount
  FROM e, b WHERE year * 10 + quarter IN (b.lo, b.hi)
  GROUP BY tax_id, legal_name
)
SELECT tax_id, legal_name, CAST(first_amount AS DECIMAL(18,2)) AS first_amount,
       CAST(last_amount AS DECIMAL(18,2)) AS last_amount
FROM t WHERE first_amount > 0 AND last_amount > 0"""

GROWTH_TOP5_SQL = f"""WITH t AS ({ENDPOINT_TOTALS_SQL}),
g AS (SELECT *, CAST(round(100 * (last_amount - first_amount) / first_amount, 2) AS DECIMAL(18,2)) AS growth_pct FROM t)
SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC, tax_id ASC, legal_name ASC NULLS LAST) AS INTEGER) AS rank,
       tax_id, legal_name, first_amount, last_amount, growth_pct
FROM g ORDER BY growth_pct DESC, tax_id ASC, legal_name ASC NULLS LAST LIMIT 5"""

PERIOD_BOUNDS_SQL = f"""{_E}, {_BOUNDS}
SELECT CAST(lo // 10 AS SMALLINT) AS first_year, CAST(lo % 10 AS SMALLINT) AS first_quarter,
       CAST(hi // 10 AS SMALLINT) AS last_year, CAST(hi % 10 AS SMALLINT) AS last_quarter FROM b"""

ENDPOINT_ROWS_SQL = f"""{_E}, {_BOUNDS}
SELECT e.* FROM e, b WHERE year * 10 + quarter IN (b.lo, b.hi)"""

FLAG_ABOVE_MEAN_SQL = f"""{_E},
p AS (SELECT year, quarter, count(*) AS n, sum(amount) AS total FROM e GROUP BY year, quarter)
SELECT e.tax_id, e.year, e.quarter, e.legal_name, e.amount, e.amount * p.n > p.total AS above
FROM e JOIN p USING (year, quarter)"""

ABOVE_MEAN_COUNT_SQL = f"""WITH f AS ({FLAG_ABOVE_MEAN_SQL})
SELECT CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS operators
FROM (SELECT tax_id, legal_name, count(*) FILTER (WHERE above) AS n FROM f GROUP BY tax_id, legal_name) g"""

PERIOD_MEANS_SQL = f"""{_E}
SELECT year, quarter, CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS DECIMAL(38,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM e GROUP BY year, quarter"""

OPERATOR_TOTALS_SQL = f"""{_E}
SELECT tax_id, max(legal_name COLLATE "binary") AS legal_name, CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM e GROUP BY tax_id"""

OPERATOR_COUNT_SQL = f"""{_E}
SELECT CAST(count(DISTINCT tax_id) AS BIGINT) AS operators FROM e"""

QUARTER_CHANGES_SQL = f"""{_E}
SELECT c.tax_id, c.year, c.quarter, c.amount, p.amount AS prev_amount,
       CASE WHEN p.amount <> 0 THEN CAST(round(100 * (c.amount - p.amount) / p.amount, 2) AS DECIMAL(18,2)) END
         AS change_pct
FROM e c LEFT JOIN e p ON p.tax_id = c.tax_id AND p.year * 4 + p.quarter + 1 = c.year * 4 + c.quarter"""

NAME_CHANGES_SQL = f"""{_E}
SELECT tax_id, CAST(count(DISTINCT legal_name) AS BIGINT) AS names,
       arg_min(legal_name, year * 10 + quarter) AS first_name, arg_max(legal_name, year * 10 + quarter) AS last_name
FROM e WHERE legal_name IS NOT NULL GROUP BY tax_id HAVING count(DISTINCT legal_name) > 1"""

DUPLICATE_FILINGS_SQL = f"""WITH c AS ({CLEAN_EXPENSES_SQL})
SELECT tax_id, year, quarter, CAST(count(*) AS BIGINT) AS filings, CAST(count(DISTINCT amount) AS BIGINT) AS amounts,
       arg_min(amount, src_line) AS kept_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM c GROUP BY tax_id, year, quarter HAVING count(*) > 1"""

CLEAN_EXPENSES_QUERY_SQL = CLEAN_EXPENSES_SQL

EXPENSE_FORECAST_ACCURACY_SQL = f"""{_E},
r AS (SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY year DESC, quarter DESC) AS age FROM e),
h AS (
  SELECT tax_id, CAST(max(amount) FILTER (WHERE age = 1) AS DOUBLE) AS actual,
         CAST(max(amount) FILTER (WHERE age = 2) AS DOUBLE) AS latest,
         round(avg(CAST(amount AS DOUBLE)) FILTER (WHERE age IN (2, 3)), 2) AS forecast
  FROM r GROUP BY tax_id
)
SELECT o.category, CAST(count(*) AS BIGINT) AS operators, avg(100 * abs(forecast - actual) / actual) AS mape,
       avg(100 * abs(latest - actual) / actual) AS baseline_mape
FROM h LEFT JOIN ({CLEAN_REGISTRY_SQL}) o ON h.tax_id = o.tax_id
WHERE actual > 0 AND latest IS NOT NULL GROUP BY o.category"""

OPERATOR_SHARE_BY_STATE_SQL = f"""{_E},
o AS ({CLEAN_REGISTRY_SQL}),
r AS (SELECT e.*, o.state FROM e LEFT JOIN o ON e.tax_id = o.tax_id),
t AS (SELECT state, year, quarter, CAST(sum(amount) AS DECIMAL(38,2)) AS state_total FROM r GROUP BY state, year, quarter)
SELECT r.state, r.year, r.quarter, r.tax_id, r.legal_name, r.amount, t.state_total,
       CASE WHEN t.state_total <> 0
            THEN CAST(round(CAST(r.amount AS DECIMAL(38,2)) * 100 / t.state_total, 4) AS DECIMAL(9,4)) END AS share_pct,
       CAST(rank() OVER (PARTITION BY r.state, r.year, r.quarter ORDER BY r.amount DESC, r.tax_id) AS INTEGER)
         AS rank_in_state
FROM r JOIN t ON r.state IS NOT DISTINCT FROM t.state AND r.year = t.year AND r.quarter = t.quarter"""

NORMALIZE_TAX_IDS_SQL = f"""SELECT src_line, {truncate_id('cnpj')} AS truncate, {pad_id('cnpj')} AS pad,
       {strict_id('cnpj')} AS strict
FROM expense_filings"""

PARSE_AMOUNTS_SQL = f"""SELECT src_line, {money('valor_despesas')} AS amount, {whole('valor_despesas')} AS whole
FROM expense_filings"""

PUBLISHED_SCAN_SQL = f"""SELECT src_line, cnpj AS tax_id, razao_social AS legal_name,
       CASE WHEN regexp_full_match(trimestre, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({strip('trimestre')} AS SMALLINT) END
         AS quarter,
       CASE WHEN regexp_full_match(ano, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({strip('ano')} AS SMALLINT) END AS year,
       CASE WHEN regexp_full_match({strip('valor_despesas')}, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?')
            THEN TRY_CAST({strip('valor_despesas')} AS DECIMAL(18,2)) END AS amount
FROM expense_filings"""

FORMAT_REPORT_SQL = f"""WITH t AS ({OPERATOR_TOTALS_SQL})
SELECT tax_id,
       CASE WHEN tax_id IS NULL THEN ''
            WHEN length(regexp_replace(tax_id, '[^0-9]', '', 'g')) >= 14
            THEN regexp_replace(substr(regexp_replace(tax_id, '[^0-9]', '', 'g'), 1, 14),
                                '^([0-9]{{2}})([0-9]{{3}})([0-9]{{3}})([0-9]{{4}})([0-9]{{2}})$', '\\1.\\2.\\3/\\4-\\5')
            ELSE regexp_replace(tax_id, '[^0-9]', '', 'g') END AS tax_id_text,
       CASE WHEN total IS NULL THEN '-'
            ELSE (CASE WHEN total < 0 THEN '-' ELSE '' END) || 'R$' || chr(160)
                 || translate(format('{{:,.2f}}', abs(total)), ',.', '.,') END AS total_text
FROM t"""


FILINGS_AS_REGISTERED_SQL = f"""WITH e AS (
  SELECT *, (SELECT max(snapshot_at) FROM registry_snapshots
             WHERE snapshot_at <= make_date(year + quarter // 4, quarter % 4 * 3 + 1, 1)) AS snapshot_at
  FROM ({LOADED_EXPENSES_SQL}) l
),
r AS (
  SELECT snapshot_at, {pad_id('cnpj')} AS tax_id, {clean('registro_ans')} AS reg_id, {clean('modalidade')} AS category,
         {clean('uf')} AS state, row_number() OVER (PARTITION BY snapshot_at, {pad_id('cnpj')} ORDER BY src_line) AS place
  FROM registry_snapshots
)
SELECT e.tax_id, year, quarter, amount, e.snapshot_at, r.tax_id IS NOT NULL AS registered, reg_id, category, state
FROM e LEFT JOIN r ON e.snapshot_at = r.snapshot_at AND e.tax_id = r.tax_id AND r.place = 1"""
