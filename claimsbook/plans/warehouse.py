"""Warehouse jobs: clean and load the typed tables, audit them, append, upsert and export.

Jobs that write take their output folder as an argument. The query forms
registered for the whole library write to a fresh folder under the
session's shared checkpoint folder and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsbook.operators import audit, registry
from claimsbook.plans.ledger import CONSOLIDATE_LEDGERS_SQL
from claimsbook.plans.registry import CLEAN_REGISTRY_SQL
from claimsbook.plans.sqltext import LOADED_EXPENSES_SQL, LOADED_SUMMARY_SQL, clean, strict_id
from claimsbook.plans.expenses import expenses
from claimsbook.plans.ledger import consolidated
from claimsbook.plans.summary import loaded_summary
from claimsbook.session import scratch_path
from claimsbook.sinks import csv_export, lookup_layout, warehouse
from claimsbook.sources.tables import read_table

PERIOD_PARTITIONS = ["year", "quarter"]


def operators_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.clean_registry(read_table(spark, tables_dir, "registry_rows"))


def load(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> DataFrame:
    """Replace the three tables at ``warehouse_dir`` and return the rows each holds, plus the audit."""
    ops_path = warehouse.table_path(warehouse_dir, warehouse.OPERATORS)
    exp_path = warehouse.table_path(warehouse_dir, warehouse.EXPENSES)
    sum_path = warehouse.table_path(warehouse_dir, warehouse.SUMMARY)
    warehouse.replace_table(operators_table(spark, tables_dir), ops_path)
    warehouse.replace_table(expenses(spark, tables_dir), exp_path, PERIOD_PARTITIONS)
    warehouse.replace_table(loaded_summary(spark, tables_dir), sum_path)
    stored = {name: spark.read.parquet(p) for name, p in
              ((warehouse.OPERATORS, ops_path), (warehouse.EXPENSES, exp_path), (warehouse.SUMMARY, sum_path))}
    checks = audit.constraint_audit(stored["operators"], stored["expenses"], stored["summary"])
    warehouse.replace_table(checks, warehouse.table_path(warehouse_dir, "_audit"))
    counts = None
    for name, df in stored.items():
        c = df.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(name).alias("table_name"), "rows_loaded")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and load operators, expenses and summary, replacing earlier contents; rows per table."""
    return load(spark, tables_dir, scratch_path(spark, "warehouse"))


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every declared rule, over the operator candidates before their merge."""
    cand = registry.operator_candidates(read_table(spark, tables_dir, "registry_rows")).select(
        *registry.OPERATOR_COLUMNS
    )
    return audit.constraint_audit(cand, expenses(spark, tables_dir), loaded_summary(spark, tables_dir))


def expenses_lookup_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the expenses for lookups by operator and by quarter, and report what each lookup reads."""
    path = scratch_path(spark, "expenses-by-lookup")
    lookup_layout.write_for_lookups(expenses(spark, tables_dir), path)
    return lookup_layout.lookup_costs(spark.read.parquet(path))


def append(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Append the loaded expenses to the stored table at ``table_path``; one row with the count."""
    n = warehouse.append_rows(expenses(spark, tables_dir), table_path, PERIOD_PARTITIONS)
    return spark.createDataFrame([(n,)], "rows_appended bigint")


def append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the loaded expenses to a stored expenses table and report the rows appended."""
    return append(spark, tables_dir, scratch_path(spark, "expenses"))


def upsert(spark: SparkSession, tables_dir: str, table_root: str) -> DataFrame:
    """Merge the snapshots into the operator table at ``table_root`` as a new version.

    The current version (or the cleaned registry when none exists) is merged
    with the snapshots, written as a new version, audited for one row per tax
    id, and only then made current.
    """
    current = warehouse.current_version(spark, table_root)
    stored = spark.read.parquet(current) if current else operators_table(spark, tables_dir)
    merged = registry.upsert_operators(stored, read_table(spark, tables_dir, "registry_updates"))
    path = warehouse.write_version(merged, table_root)
    written = spark.read.parquet(path)
    checks = audit.audit_table(written, "operators", audit.OPERATOR_RULES)
    bad = checks.filter(F.col("rule").isin("not_null_tax_id", "unique_tax_id") & (F.col("violations") > 0))
    if not bad.isEmpty():
        raise ValueError(f"new operator version at {path} violates its key rules")
    warehouse.switch_version(spark, table_root, path)
    shared = registry.shared_registrations(written)
    shared.write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/_shared_registrations")
    return spark.read.parquet(path)


def upsert_registry_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator table after merging the later registry snapshots by tax id."""
    return upsert(spark, tables_dir, scratch_path(spark, "operators"))


def operator_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of each operator record built from the snapshots."""
    return registry.operator_versions(
        operators_table(spark, tables_dir), read_table(spark, tables_dir, "registry_updates")
    )


def export(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Publish the consolidated expenses and the summary as ';' CSV with gzip copies."""
    # Stored once: the CSV, its gzip copy and the returned lines all read it.
    path = scratch_path(spark, "consolidated")
    consolidated(spark, tables_dir).write.parquet(path)
    rows = spark.read.parquet(path)
    csv_export.export(rows, csv_export.EXPENSES_CSV, f"{out_dir.rstrip('/')}/consolidado_despesas.csv")
    csv_export.export(
        loaded_summary(spark, tables_dir), csv_export.SUMMARY_CSV, f"{out_dir.rstrip('/')}/despesas_agregadas.csv"
    )
    lines = csv_export.expense_lines(rows)
    return lines


def export_published_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated expense file's lines, as published."""
    return export(spark, tables_dir, scratch_path(spark, "published"))


# Reference SQL over the raw tables, stating what each query returns.

LOAD_WAREHOUSE_SQL = f"""SELECT 'operators' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM ({CLEAN_REGISTRY_SQL}) o
UNION ALL SELECT 'expenses', CAST(count(*) AS BIGINT) FROM ({LOADED_EXPENSES_SQL}) e
UNION ALL SELECT 'summary', CAST(count(*) AS BIGINT) FROM ({LOADED_SUMMARY_SQL}) s"""

APPEND_LOAD_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS rows_appended FROM ({LOADED_EXPENSES_SQL}) e"""

_OPERATOR_CANDIDATES_SQL = f"""SELECT * FROM (
  SELECT {clean('registro_ans')} AS reg_id, {strict_id('cnpj')} AS tax_id, {clean('razao_social', 500)} AS legal_name,
         {clean('modalidade', 200)} AS category, {clean('uf', 2)} AS state
  FROM registry_rows
) c WHERE tax_id IS NOT NULL AND reg_id IS NOT NULL"""

CONSTRAINT_AUDIT_SQL = f"""WITH o AS ({_OPERATOR_CANDIDATES_SQL}), e AS ({LOADED_EXPENSES_SQL}), s AS ({LOADED_SUMMARY_SQL}),
oa AS (SELECT
  count(*) FILTER (WHERE reg_id IS NULL) AS not_null_reg_id,
  count(*) FILTER (WHERE tax_id IS NULL) AS not_null_tax_id,
  count(*) FILTER (WHERE length(reg_id) > 20) AS width_reg_id,
  count(*) FILTER (WHERE length(tax_id) > 14) AS width_tax_id,
  count(*) FILTER (WHERE length(legal_name) > 500) AS width_legal_name,
  count(*) FILTER (WHERE length(category) > 200) AS width_category,
  count(*) FILTER (WHERE length(state) > 2) AS width_state,
  count(*) - count(DISTINCT tax_id) AS unique_tax_id,
  count(*) - count(DISTINCT reg_id) AS unique_reg_id FROM o),
ea AS (SELECT
  count(*) FILTER (WHERE tax_id IS NULL) AS not_null_tax_id,
  count(*) FILTER (WHERE quarter IS NULL) AS not_null_quarter,
  count(*) FILTER (WHERE year IS NULL) AS not_null_year,
  count(*) FILTER (WHERE amount IS NULL) AS not_null_amount,
  count(*) FILTER (WHERE amount < 0) AS non_negative_amount,
  count(*) FILTER (WHERE quarter NOT BETWEEN 1 AND 4) AS quarter_range,
  count(*) FILTER (WHERE year NOT BETWEEN 2000 AND 2100) AS year_range,
  count(*) - count(DISTINCT (tax_id, year, quarter)) FILTER (
    WHERE tax_id IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL) AS unique_period FROM e),
sa AS (SELECT
  count(*) FILTER (WHERE legal_name IS NULL) AS not_null_legal_name,
  count(*) FILTER (WHERE total IS NULL) AS not_null_total,
  count(*) FILTER (WHERE total < 0) AS non_negative_total FROM s)
SELECT 'operators' AS table_name, rule, CAST(violations AS BIGINT) AS violations
FROM (UNPIVOT oa ON COLUMNS(*) INTO NAME rule VALUE violations) u1
UNION ALL SELECT 'expenses', rule, CAST(violations AS BIGINT) FROM (UNPIVOT ea ON COLUMNS(*) INTO NAME rule VALUE violations) u2
UNION ALL SELECT 'summary', rule, CAST(violations AS BIGINT) FROM (UNPIVOT sa ON COLUMNS(*) INTO NAME rule VALUE violations) u3"""


def _csv_field_sql(x: str) -> str:
    v = f"CAST({x} AS VARCHAR)"
    return f"""CASE WHEN {v} IS NULL THEN '' WHEN regexp_matches({v}, '[;"]')
                 THEN '"' || replace({v}, '"', '""') || '"' ELSE {v} END"""


EXPORT_PUBLISHED_FILES_SQL = f"""WITH c AS ({CONSOLIDATE_LEDGERS_SQL})
SELECT CAST(1 AS BIGINT) AS line_no, 'CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY year, quarter, tax_id) AS BIGINT),
       {_csv_field_sql('tax_id')} || ';' || {_csv_field_sql('legal_name')} || ';' || {_csv_field_sql('quarter')} || ';'
       || {_csv_field_sql('year')} || ';' || {_csv_field_sql('amount')}
FROM c"""
