"""From raw documents to token files for training, in five stages.

Every stage reads what the one before it kept, as stored Parquet. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsbook.llm import decontamination, language_id, near_dedup, source_mix, token_files
from claimsbook.operators.firstrow import first_per_key
from claimsbook.session import scratch_path
from claimsbook.sources.tables import read_table

# A text with a smaller share of its n-grams in any known language is in none.
LEAST_LANGUAGE_SCORE = 0.3
# Texts that share at least this many per cent of their shingles are near copies.
NEAR_COPY_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in one of the labelled languages; texts without letters or in no such language go."""
    filters = language_id.learn_filters(docs)
    found = language_id.identify_languages(docs, filters, keep_columns=True)
    keep = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(keep).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, as one row for each id.

    Of rows that share an id, the first in the order of their other columns
    stays. Rows without an id go, as no later stage could tell them apart.
    """
    path = scratch_path(spark, "near-copies")
    near_dedup.group_near_copies(docs, NEAR_COPY_PERCENT).write.parquet(path)
    groups = spark.read.parquet(path)
    kept = docs.where("doc_id IS NOT NULL").join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    # Ids on several rows are few, so only their rows are brought together.
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    others = [c for c in docs.columns if c != "doc_id"]
    first = first_per_key(kept.join(repeated, "doc_id", "left_semi"), ["doc_id"], others)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(first.select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by source weight, some repeatedly and some not at all, in the order of training."""
    return source_mix.training_order(docs, source_mix.plan_mix(docs))


def token_id_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents in their stored order, and describe each from the files."""
    path = scratch_path(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(with_order(docs), path, vocabulary, end_id=1, order="stored_order")
    return token_files.digest_token_files(spark, path)


def with_order(docs: DataFrame) -> DataFrame:
    """Add where each row is stored; rows that come from no file are ordered by id."""
    try:
        return docs.select("*", stored_order())
    except AnalysisException:
        return docs.withColumn("stored_order", F.col("doc_id"))


def stored_order() -> Column:
    return F.struct("_metadata.file_name", "_metadata.row_index").alias("stored_order")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("token files", token_id_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
