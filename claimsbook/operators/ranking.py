"""Global positions over a sorted table without funnelling it through one task.

A window ``row_number()`` without a partition moves every row to a single
task. Here the table is range-partitioned and sorted by Spark, materialised
once in the shared checkpoint folder, and each row's position is its
partition's offset (a prefix sum over one count per partition, a tiny
table) plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsbook.session import checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits.


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``; ``order`` must be total."""
    checkpoint_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition: bounded by the partition count, not the data.
    joined = ranked.join(F.broadcast(offsets), "_pid", "inner")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _INDEX_BITS)
    pos = F.coalesce(F.col("_off"), F.lit(0)) + local + 1
    return joined.withColumn(name, pos.cast("long")).drop("_pid", "_mid", "_off")


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` among rows with a smaller ``order_col``.

    A prefix maximum computed in two levels: inside each range partition
    with a window over that partition only, and across partitions from one
    maximum per partition. ``order_col`` must be unique.
    """
    checkpoint_dir(df.sparkSession)
    parts = df.repartitionByRange(order_col).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    per_part = parts.groupBy("_pid").agg(F.max(value_col).alias("_pmax"))
    prior = per_part.select(
        "_pid", F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    inner = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    with_inner = parts.withColumn("_inner", F.max(value_col).over(inner))
    joined = with_inner.join(F.broadcast(prior), "_pid", "inner")
    best = F.when(F.col("_before").isNull(), F.col("_inner")).when(F.col("_inner").isNull(), F.col("_before")).otherwise(
        F.greatest(F.col("_before"), F.col("_inner"))
    )
    return joined.withColumn(name, best).drop("_pid", "_inner", "_before")
