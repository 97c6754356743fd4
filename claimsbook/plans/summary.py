"""Validation, enrichment and the per-name-and-state summary of the filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsbook.operators import analytics, filings, names, registry
from claimsbook.plans.sqltext import ENRICHED_SQL, LOADED_SUMMARY_SQL, SUMMARY_SQL, VALIDATED_SQL, number, pad_id, valid_id
from claimsbook.session import checkpoint_dir
from claimsbook.sources.tables import read_table


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filings.validate_rows(read_table(spark, tables_dir, "expense_filings"))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup = registry.enrichment_lookup(read_table(spark, tables_dir, "registry_rows"))
    return filings.enrich(validated(spark, tables_dir), lookup)


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-(legal_name, state) summary of validated, enriched filings."""
    return filings.summarize(enriched(spark, tables_dir))


def loaded_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary as loaded into the warehouse."""
    return filings.clean_summary(summary(spark, tables_dir))


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each filing flagged as kept or rejected by tax id, amount and name."""
    return validated(spark, tables_dir).select(
        "src_line", "tax_id", "valid_tax_id", "valid_amount", "valid_name", "kept"
    )


def rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings read, kept and rejected for an invalid tax id."""
    return filings.rejection_counts(validated(spark, tables_dir))


def enrich_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept filings with registration, category and state from the registry."""
    return enriched(spark, tables_dir).select("src_line", "tax_id", "reg_id", "category", "state")


def recover_rejected_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A registry tax id, found by legal name, for filings rejected only for theirs."""
    return names.recover_rejected(validated(spark, tables_dir), read_table(spark, tables_dir, "registry_rows"))


def summarize_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, enriched filings totalled per operator name and state."""
    return summary(spark, tables_dir)


def clean_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary cleaned for loading."""
    return loaded_summary(spark, tables_dir)


def state_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated expense by state and operator category."""
    return filings.state_category_totals(enriched(spark, tables_dir))


def state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary total and row count per state, largest first."""
    return analytics.state_totals(loaded_summary(spark, tables_dir))


def state_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five states with the largest total and their mean per summary row."""
    return analytics.state_top(loaded_summary(spark, tables_dir), 5)


def operator_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five summary rows with the largest total."""
    return analytics.operator_top(loaded_summary(spark, tables_dir), 5)


def global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total and mean of the summary totals."""
    return analytics.global_stats(loaded_summary(spark, tables_dir))


def dashboard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard record: totals, top operators and per-state totals.

    The summary feeds three reductions, so it is materialised once in the
    shared checkpoint folder rather than recomputed from the filings.
    """
    checkpoint_dir(spark)
    return analytics.dashboard_stats(loaded_summary(spark, tables_dir).checkpoint(eager=True), 5)


# Reference SQL over the raw tables, stating what each query returns.

VALIDATE_ROWS_SQL = f"""SELECT src_line, tax_id, valid_tax_id, valid_amount, valid_name, kept FROM ({VALIDATED_SQL}) v"""

REJECTION_COUNTS_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS rows_kept,
       CAST(count(*) FILTER (WHERE NOT valid_tax_id) AS BIGINT) AS invalid_tax_id
FROM ({VALIDATED_SQL}) v"""

ENRICH_REGISTRY_SQL = f"""SELECT src_line, tax_id, reg_id, category, state FROM ({ENRICHED_SQL}) e"""

SUMMARIZE_EXPENSES_SQL = SUMMARY_SQL

CLEAN_SUMMARY_SQL = LOADED_SUMMARY_SQL

STATE_TOTALS_SQL = f"""WITH s AS ({LOADED_SUMMARY_SQL}),
g AS (SELECT state, CAST(sum(total) AS DECIMAL(38,2)) AS total, CAST(count(*) AS BIGINT) AS operators
      FROM s WHERE state IS NOT NULL AND trim(state) <> '' GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY total DESC, state ASC) AS INTEGER) AS rank, state, total, operators FROM g"""

STATE_TOP5_SQL = f"""SELECT rank, state, total, CAST(round(total / operators, 2) AS DECIMAL(18,2)) AS mean_per_operator
FROM ({STATE_TOTALS_SQL}) t WHERE rank <= 5"""

OPERATOR_TOP5_SQL = f"""WITH s AS ({LOADED_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY total DESC, legal_name ASC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank,
       legal_name, state, total
FROM s ORDER BY total DESC, legal_name ASC NULLS LAST, state ASC NULLS LAST LIMIT 5"""

GLOBAL_STATS_SQL = f"""WITH s AS ({LOADED_SUMMARY_SQL})
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS total,
       CAST(coalesce(round(sum(total) / count(total), 2), 0) AS DECIMAL(18,2)) AS mean FROM s"""

STATE_CATEGORY_TOTALS_SQL = f"""WITH e AS ({ENRICHED_SQL})
SELECT state, category, CAST(round(sum({number("valor_despesas")}), 2) AS DECIMAL(38,2)) AS total,
       CAST(count(*) AS BIGINT) AS filings, CAST(count(DISTINCT tax_id) AS BIGINT) AS operators
FROM e GROUP BY state, category"""


def _name_key_sql(name: str) -> str:
    return f"NULLIF(regexp_replace(strip_accents(lower({name})), '[^\\p{{L}}\\p{{Nd}}]', '', 'g'), '')"


RECOVER_REJECTED_FILINGS_SQL = f"""WITH f AS (
  SELECT src_line, {_name_key_sql('razao_social')} AS k FROM ({VALIDATED_SQL}) v
  WHERE NOT valid_tax_id AND valid_amount AND valid_name
),
r AS (
  SELECT {_name_key_sql('razao_social')} AS k, {pad_id('cnpj')} AS tax_id FROM registry_rows
  WHERE {valid_id(pad_id('cnpj'))}
)
SELECT src_line, count(DISTINCT tax_id) AS candidates,
       CASE WHEN count(DISTINCT tax_id) = 1 THEN min(tax_id) END AS tax_id
FROM f LEFT JOIN r ON f.k = r.k GROUP BY src_line"""
