"""End-to-end stage jobs: consolidate, summarise and publish, with their checks and outputs.

Each job computes its table with the query functions, writes it, publishes
the semicolon CSV (and a gzip copy) that downstream loaders read, records
its counts, and returns the table as stored. Output folders are arguments;
the ``(spark, tables_dir)`` forms write under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimsbook.operators import backfill, filings, ledger, registry
from claimsbook.plans import archives as archive_plans
from claimsbook.plans import ledger as ledger_plans
from claimsbook.plans.registry import CLEAN_REGISTRY_SQL
from claimsbook.plans.sqltext import LOADED_EXPENSES_SQL, LOADED_SUMMARY_SQL
from claimsbook.session import scratch_path
from claimsbook.sinks import csv_export, warehouse
from claimsbook.sources import archives, index_pages
from claimsbook.sources.tables import read_table, stored_table

PERIOD_PARTITIONS = ["year", "quarter"]


def _stored_expenses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "tax_id",
        "legal_name",
        F.col("quarter").cast("smallint").alias("quarter"),
        F.col("year").cast("smallint").alias("year"),
        "amount",
    )


def _write_expenses(df: DataFrame, out_dir: str) -> str:
    """Write expenses partitioned by period; fails, leaving the table as it was, when nothing usable was found."""
    spark = df.sparkSession
    staged = scratch_path(spark, "expenses")
    df.write.parquet(staged)
    found = spark.read.parquet(staged)
    if found.isEmpty():
        raise ValueError("no usable claims record found in the newest archives")
    path = warehouse.table_path(out_dir, warehouse.EXPENSES)
    warehouse.replace_table(found, path, PERIOD_PARTITIONS)
    return path


def run_consolidation(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Consolidate the newest ledgers, store them by period and publish the sorted CSV and its gzip copy."""
    path = _write_expenses(ledger_plans.consolidate_ledgers(spark, tables_dir), out_dir)
    stored = _stored_expenses(spark, path)
    csv_export.export(stored, csv_export.EXPENSES_CSV, f"{out_dir.rstrip('/')}/consolidado_despesas.csv")
    return stored


def publish_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims-expense rows per operator and quarter for the newest quarters, stored and published."""
    return run_consolidation(spark, tables_dir, scratch_path(spark, "consolidation"))


def run_backfill(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Rebuild every quarterly publication from the records landed by then; stored by run."""
    rows = read_table(spark, tables_dir, "ledger_rows")
    windows = backfill.run_windows(rows.select("archive", "landed_at"))
    ident = registry.identity_lookup(read_table(spark, tables_dir, "registry_rows"))
    path = warehouse.table_path(out_dir, "publications")
    warehouse.replace_table(backfill.backfill(ledger.claims_lines(rows), windows, ident), path, ["run"])
    stored = spark.read.schema("tax_id string, legal_name string, quarter smallint, year smallint, amount decimal(18,2), run date").parquet(path)
    return stored.select(backfill.run_time(F.col("run")).alias("run_at"), "tax_id", "legal_name", "quarter", "year", "amount")


def publication_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quarterly publication would have held, using only the records landed by then."""
    return run_backfill(spark, tables_dir, scratch_path(spark, "backfill"))


def check_new_archives(spark: SparkSession, tables_dir: str, checked: str) -> DataFrame:
    """Check the archives not yet listed at ``checked``, add them there and return the damaged ones.

    An archive is read through once. One that landed again, with another time or
    size, counts as new.
    """
    blobs = read_table(spark, tables_dir, "archive_blobs")
    known = stored_table(spark, checked)
    new = blobs if known is None else blobs.join(known, ["path", "modified_at", "length"], "left_anti")
    archives.check_archives(new).write.mode("append").parquet(checked)
    landed = blobs.select("path", "modified_at", "length")
    damaged = spark.read.parquet(checked).filter(F.col("error").isNotNull())
    return damaged.join(landed, ["path", "modified_at", "length"], "left_semi").select("path", "error")


def list_backlog(spark: SparkSession, tables_dir: str, checked: str) -> DataFrame:
    """Quarterly archives still to be fetched; only archives not yet listed at ``checked`` are opened."""
    damaged = check_new_archives(spark, tables_dir, checked)
    landed = archive_plans.landed_manifest(spark, tables_dir)
    return index_pages.fetch_backlog(archive_plans.period_manifest(spark, tables_dir), landed, damaged)


def fetch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly archives on the listing pages that never landed, or landed only as damaged files."""
    return list_backlog(spark, tables_dir, scratch_path(spark, "checked-archives"))


def run_archive_consolidation(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Consolidate straight from the archives, store by period and record each corrupt archive.

    Every text member of every landed archive is read through once to find
    damage; later runs with the same ``out_dir`` check only what landed since.
    """
    errors = check_new_archives(spark, tables_dir, f"{out_dir.rstrip('/')}/_checked_archives").dropDuplicates(["path"])
    errors.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_corrupt_archives")
    path = _write_expenses(archive_plans.consolidate_archives(spark, tables_dir), out_dir)
    return _stored_expenses(spark, path)


def publish_archive_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims-expense rows built from the landed archives, stored by period."""
    return run_archive_consolidation(spark, tables_dir, scratch_path(spark, "archive_consolidation"))


def run_summary(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Validate, enrich and summarise the filings; store the summary, its CSV and the row counts."""
    obs = Observation("validation")
    validated = filings.validate_rows(read_table(spark, tables_dir, "expense_filings")).observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("kept")).alias("rows_kept"),
        F.count_if(~F.col("valid_tax_id")).alias("invalid_tax_id"),
    )
    lookup = registry.enrichment_lookup(read_table(spark, tables_dir, "registry_rows"))
    summary = filings.summarize(filings.enrich(validated, lookup))
    path = warehouse.table_path(out_dir, warehouse.SUMMARY)
    warehouse.replace_table(summary, path)
    counts = obs.get
    spark.createDataFrame(
        [(counts["rows_read"], counts["rows_kept"], counts["invalid_tax_id"])],
        "rows_read bigint, rows_kept bigint, invalid_tax_id bigint",
    ).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_validation_counts")
    stored = spark.read.parquet(path)
    csv_export.export(stored, csv_export.SUMMARY_CSV, f"{out_dir.rstrip('/')}/despesas_agregadas.csv")
    return stored


def publish_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, enriched filings totalled per operator name and state, stored and published."""
    return run_summary(spark, tables_dir, scratch_path(spark, "summary"))


def run_refresh(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Build operators, expenses, summary and their published files from the landed ledgers, as one new version.

    Every table is made from the stored one before it. The version under
    ``root`` becomes current only when it is whole, so a run that fails or finds
    nothing usable leaves the tables of the run before in place.
    """
    registry_rows = read_table(spark, tables_dir, "registry_rows")

    def write(version: str) -> None:
        filed = ledger_plans.consolidate_ledgers(spark, tables_dir).select(
            F.lit(None).cast("long").alias("src_line"),
            F.col("tax_id").alias("cnpj"),
            F.col("legal_name").alias("razao_social"),
            F.col("quarter").cast("string").alias("trimestre"),
            F.col("year").cast("string").alias("ano"),
            F.col("amount").cast("string").alias("valor_despesas"),
        )
        lines = warehouse.table_path(version, "filings")
        filed.write.parquet(lines)
        filed = spark.read.parquet(lines)
        # Consolidation leaves one line per operator and quarter, so none has to be chosen here.
        expenses = filings.clean_expenses(filed)
        if expenses.isEmpty():
            raise ValueError("no usable claims record found in the newest archives")
        path = warehouse.table_path(version, warehouse.EXPENSES)
        warehouse.replace_table(expenses.select(*filings.EXPENSE_COLUMNS), path, PERIOD_PARTITIONS)
        enriched = filings.enrich(filings.validate_rows(filed), registry.enrichment_lookup(registry_rows))
        summary = filings.clean_summary(filings.summarize(enriched))
        warehouse.replace_table(summary, warehouse.table_path(version, warehouse.SUMMARY))
        warehouse.replace_table(registry.clean_registry(registry_rows), warehouse.table_path(version, warehouse.OPERATORS))
        csv_export.export(_stored_expenses(spark, path), csv_export.EXPENSES_CSV, f"{version}/consolidado_despesas.csv")
        stored = spark.read.parquet(warehouse.table_path(version, warehouse.SUMMARY))
        csv_export.write_csv(stored, csv_export.SUMMARY_CSV, f"{version}/despesas_agregadas.csv")

    warehouse.Versions(spark, root).publish(write)
    return published_totals(spark, warehouse.current_version(spark, root))


def published_totals(spark: SparkSession, version: str) -> DataFrame:
    """Rows and money in each table of a published version; operators have no money."""
    amounts = {warehouse.OPERATORS: None, warehouse.EXPENSES: "amount", warehouse.SUMMARY: "total"}
    totals = [
        spark.read.parquet(warehouse.table_path(version, name)).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_loaded"),
            (F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)).cast("decimal(38,2)").alias("total"),
        )
        for name, amount in amounts.items()
    ]
    return totals[0].unionByName(totals[1]).unionByName(totals[2])


def refresh_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain from landed ledgers and registry to the three tables; rows and total of each."""
    return run_refresh(spark, tables_dir, scratch_path(spark, "publication"))


# Reference SQL over the raw tables: the consolidated expenses stand in for the published filings.
REFRESH_PUBLICATION_SQL = f"""WITH expense_filings AS (
  SELECT 1 AS src_line, tax_id AS cnpj, legal_name AS razao_social, CAST(quarter AS VARCHAR) AS trimestre,
         CAST(year AS VARCHAR) AS ano, CAST(amount AS VARCHAR) AS valor_despesas
  FROM ({ledger_plans.CONSOLIDATE_LEDGERS_SQL}) c
)
SELECT 'operators' AS table_name, count(*) AS rows_loaded, CAST(NULL AS DECIMAL(38,2)) AS total FROM ({CLEAN_REGISTRY_SQL}) o
UNION ALL SELECT 'expenses', count(*), coalesce(sum(amount), 0) FROM ({LOADED_EXPENSES_SQL}) e
UNION ALL SELECT 'summary', count(*), coalesce(sum(total), 0) FROM ({LOADED_SUMMARY_SQL}) s"""
