"""The warehouse: typed Parquet tables replaced or appended, and a versioned operator table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimsbook.sources.tables import stored_table

OPERATORS = "operators"
EXPENSES = "expenses"
SUMMARY = "summary"


def table_path(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Append ``df`` into its partitions, leaving the others untouched; returns the rows written."""
    obs = Observation("appended")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("append").partitionBy(*partition_by).parquet(path)
    return int(obs.get["rows"])


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new, not yet current version under ``root``; returns its path."""
    path = f"{root.rstrip('/')}/version={uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return path


def switch_version(spark: SparkSession, root: str, version_path: str) -> None:
    """Make ``version_path`` the current version of the table at ``root``.

    A numbered entry is added and none is changed: until the new entry is
    complete, readers keep seeing the version before.
    """
    entries = stored_table(spark, f"{root.rstrip('/')}/_versions")
    last = entries.agg(F.max("number")).first()[0] if entries is not None else None
    entry = spark.createDataFrame([((last or 0) + 1, version_path)], "number bigint, path string")
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_versions")


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the current version, or None when none was published."""
    entries = stored_table(spark, f"{root.rstrip('/')}/_versions")
    return entries.agg(F.max_by("path", "number")).first()[0] if entries is not None else None


def publish_version(df: DataFrame, root: str) -> None:
    """Write ``df`` beside the versions before and make it the current one once it is complete."""
    switch_version(df.sparkSession, root, write_version(df, root))


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the table at ``root``, or None when none was published."""
    path = current_version(spark, root)
    return None if path is None else spark.read.parquet(path)


class Versions:
    """The versions of a table that one run publishes, of which it keeps the last few.

    Only versions made by this object are ever removed, and only after later
    ones have become current.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self.spark, self.root, self.keep, self.made = spark, root.rstrip("/"), keep, []

    def publish(self, write: Callable[[str], None], tag: str = "") -> None:
        """Let ``write`` fill a new folder and make it the current version; ``tag`` begins its name."""
        path = f"{self.root}/version={tag}{uuid.uuid4().hex}"
        write(path)
        switch_version(self.spark, self.root, path)
        self.made.append(path)
        while len(self.made) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
