"""Relational database sink: replace a table in batches and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 1000


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace ``table`` and insert ``df`` in batches of 1,000 rows per statement batch."""
    (
        df.write.mode("overwrite")
        .option("batchsize", BATCH_ROWS)
        .option("truncate", "false")
        .jdbc(url, table, properties=properties or {})
    )


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read ``table`` back."""
    return spark.read.jdbc(url, table, properties=properties or {})
