"""Access to the landed raw tables.

Every raw table is one Parquet dataset named after the table inside a
tables folder. All business values are strings exactly as read from files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "ledger_rows",
    "registry_rows",
    "registry_updates",
    "registry_snapshots",
    "expense_filings",
    "archive_blobs",
    "api_requests",
    "index_pages",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table written at ``path``, or None while nothing has been written there.

    Any other failure to read it is raised, so that it is never taken for an
    empty table and written over.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
