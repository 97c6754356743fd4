"""Exact duplicates by content sort.

Normalised texts are range-partitioned between sampled splitters and sorted
externally, so equal texts become neighbours; comparing neighbours in full
finds each group, and its smallest identifier stays. A text that a large part
of the corpus repeats is dealt over several slots, whose heads are merged
afterwards by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsbook.session import scratch_path

# Splitters are sampled from this many leading characters plus a hash of the
# whole text, so that the sample stays small however long the texts are.
SPLITTER_CHARS = 32


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = 64) -> DataFrame:
    """Group rows whose normalised texts are identical.

    Returns one row per input row: the id column, ``keep_id`` (the smallest id
    of its group), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex
    digest of the normalised text). Null and empty texts are one group. One row
    of each group is kept, also where an id repeats; null ids count as largest.
    Other columns are not read, and an empty table gives no rows.

    ``slots`` bounds how much of one group meets in one task: a group is sorted
    in that many parts, whose heads are then merged.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")).select(
        "id",
        "text",
        F.substring("text", 1, SPLITTER_CHARS).alias("head"),
        F.xxhash64("text").alias("mix"),
        F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int").alias("slot"),
    )
    # The window's keys include the range keys, so the sorted ranges are used
    # as they are: no further exchange, and neighbours are compared in full.
    run = Window.partitionBy("head", "mix", "slot", "text")
    in_order = run.orderBy(F.col("id").asc_nulls_last())
    runs = keyed.repartitionByRange("head", "mix", "slot").select(
        "id",
        "slot",
        F.sha2("text", 256).alias("text_sha256"),
        F.row_number().over(in_order).alias("place"),
        F.count(F.lit(1)).over(run).alias("run_size"),
    )
    # Stored once: both the heads and the rows below come from this table, and
    # a lost executor does not repeat the sort.
    path = scratch_path(spark, "copies")
    runs.write.parquet(path)
    runs = spark.read.parquet(path)

    order = F.struct(F.col("id").isNull(), "id", "slot")
    groups = (
        runs.where("place = 1")
        .groupBy("text_sha256")
        .agg(
            F.min(order).alias("first"),
            F.sum("run_size").alias("group_size"),
            F.collect_set("slot").alias("used_slots"),
        )
        .select(
            "text_sha256",
            F.col("first.id").alias("keep_id"),
            F.col("first.slot").alias("keep_slot"),
            "group_size",
            F.explode("used_slots").alias("slot"),
        )
    )
    return runs.join(groups, ["text_sha256", "slot"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("slot") == F.col("keep_slot")) & (F.col("place") == 1)).alias("kept"),
        "text_sha256",
    )


# The same groups by a plain hash aggregate, in DuckDB's dialect.
EXACT_COPIES_SQL = r"""
WITH n AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY t) AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY t) AS kept,
       sha256(t) AS text_sha256
FROM n
"""
