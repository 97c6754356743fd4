"""Queries over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsbook.llm import decontamination, exact_dedup, language_id, lexical_search, lm_scoring, merkle_manifest, near_dedup, pseudonyms, repeated_spans, simhash_dedup, source_mix, token_counts, token_files
from claimsbook.session import scratch_path
from claimsbook.sources.tables import read_table


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are identical up to white space, and which one of each stays."""
    return exact_dedup.group_copies(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, and whether they exceed 512."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four folds of five; the fifth is held out."""
    docs = read_table(spark, tables_dir, "documents")
    fold = language_id.fold("doc_id", 5)
    filters = language_id.learn_filters(docs.where(fold != 0))
    found = language_id.identify_languages(docs, filters)
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their personal data replaced by format-preserving pseudonyms.

    The key comes from PSEUDONYM_KEY; without it a fixed one keeps runs alike,
    but protects nothing, as anyone can read it here.
    """
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        key = "claimsbook"
        warnings.warn("PSEUDONYM_KEY is not set: the pseudonyms can be undone with the public default key", stacklevel=2)
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), key)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes of each document, by source weights of 1, 2 and 3, in the order they are due."""
    plan = source_mix.by_position(source_mix.plan_mix(read_table(spark, tables_dir, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "position")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as Parquet files and describe each document from them."""
    path = scratch_path(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.digest_token_files(spark, path)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 % or more, and which one of each stays."""
    return near_dedup.group_near_copies(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontamination.find_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document, learned from nine folds of ten; the tenth is held out."""
    docs = read_table(spark, tables_dir, "documents")
    fold = language_id.fold("doc_id", 10)
    model, words = lm_scoring.learn_model(docs.where(fold != 0))
    return lm_scoring.score_texts(docs, model, words).withColumn("held_out", fold == 0)


def without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the byte strings of 400 or more that occur more than once."""
    return repeated_spans.remove_repeats(read_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of all documents, grouped by language, with every proof checked.

    One document in seven is checked with a wrong length in place of its own,
    which its proof must not verify.
    """
    docs = read_table(spark, tables_dir, "documents")
    wrong = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = ["doc_id", "source", "lang", F.col("n_chars") + 1, "text"]
    leaves = docs.select(
        "doc_id",
        "lang",
        merkle_manifest.row_digest(fields).alias("leaf"),
        F.when(wrong, merkle_manifest.row_digest(altered)).alias("altered"),
    )
    proven = merkle_manifest.prove_rows(leaves, ["doc_id"], "lang", "leaf")
    folded = merkle_manifest.folded_root(F.coalesce("altered", "leaf"), F.col("proof"))
    return proven.select(
        "doc_id",
        F.lower(F.hex("leaf")).alias("leaf"),
        F.lower(F.hex("proof.subroot")).alias("subroot"),
        F.lower(F.hex("proof.root")).alias("root"),
        merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        F.lower(F.hex(folded)).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of those within three bits of each other."""
    return simhash_dedup.group_by_fingerprint(read_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return lexical_search.rank_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
