"""Consolidated expense filings: reading back, cleaning, validation, enrichment and summary.

A filing is one published line per operator and quarter. The warehouse
loads the cleaned filings (``loaded_expenses``) unvalidated, while the
per-name-and-state summary is built from validated and enriched filings;
so an operator with a bad check digit still ranks by growth but is absent
from the state totals. That lineage is kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsbook.functions.numbers import (
    MONEY,
    parse_money,
    parse_number,
    parse_published_amount,
    parse_small_int,
    parse_whole,
    to_money,
)
from claimsbook.functions.tax_id import is_valid_tax_id, pad_tax_id, strict_tax_id, truncate_tax_id
from claimsbook.functions.text import clean_text, has_text, strip_ws
from claimsbook.operators.firstrow import first_per_key
from claimsbook.operators.registry import LEGAL_NAME_WIDTH, STATE_WIDTH

EXPENSE_COLUMNS = ("tax_id", "legal_name", "quarter", "year", "amount")
SUMMARY_COLUMNS = ("legal_name", "state", "total", "mean", "stddev")


def published_scan(filings: DataFrame) -> DataFrame:
    """The published file with its fixed schema; values that do not fit the type are NULL."""
    return filings.select(
        "src_line",
        F.col("cnpj").alias("tax_id"),
        F.col("razao_social").alias("legal_name"),
        parse_small_int(F.col("trimestre")).alias("quarter"),
        parse_small_int(F.col("ano")).alias("year"),
        parse_published_amount(F.col("valor_despesas")).alias("amount"),
    )


def normalize_tax_ids(filings: DataFrame) -> DataFrame:
    """Every filed tax id in the truncate, pad and strict modes."""
    c = F.col("cnpj")
    return filings.select(
        "src_line",
        truncate_tax_id(c).alias("truncate"),
        pad_tax_id(c).alias("pad"),
        strict_tax_id(c).alias("strict"),
    )


def parse_amounts(filings: DataFrame) -> DataFrame:
    """Every filed amount as money (rounded half up) and as a truncated integer."""
    v = F.col("valor_despesas")
    return filings.select("src_line", parse_money(v).alias("amount"), parse_whole(v).alias("whole"))


def clean_expenses(filings: DataFrame) -> DataFrame:
    """Filings fit for loading: strict tax id, quarter 1-4, year 2000-2100, amount >= 0; repeats stay."""
    quarter = parse_whole(F.col("trimestre"), 0)
    year = parse_whole(F.col("ano"), 0)
    amount = to_money(parse_number(F.col("valor_despesas")))
    rows = filings.select(
        "src_line",
        strict_tax_id(F.col("cnpj")).alias("tax_id"),
        clean_text(F.col("razao_social"), LEGAL_NAME_WIDTH).alias("legal_name"),
        quarter.alias("quarter"),
        year.alias("year"),
        amount.alias("amount"),
    )
    kept = rows.filter(
        F.col("tax_id").isNotNull()
        & F.col("quarter").between(1, 4)
        & F.col("year").between(2000, 2100)
        & (F.col("amount") >= 0)
    )
    return kept.select(
        "src_line",
        "tax_id",
        "legal_name",
        F.col("quarter").cast("smallint").alias("quarter"),
        F.col("year").cast("smallint").alias("year"),
        "amount",
    )


def loaded_expenses(filings: DataFrame) -> DataFrame:
    """The expenses table: cleaned filings, the first by file line per (tax_id, year, quarter)."""
    first = first_per_key(clean_expenses(filings), ["tax_id", "year", "quarter"], ["src_line"])
    return first.select(*EXPENSE_COLUMNS)


def validate_rows(filings: DataFrame) -> DataFrame:
    """Per filing: valid tax id, valid positive amount, non-blank name, and their conjunction."""
    amount = parse_number(F.col("valor_despesas"))
    flagged = filings.select(
        "src_line",
        pad_tax_id(F.col("cnpj")).alias("tax_id"),
        F.col("razao_social"),
        F.col("valor_despesas"),
        F.coalesce(amount > 0, F.lit(False)).alias("valid_amount"),
        has_text(F.col("razao_social")).alias("valid_name"),
    ).withColumn("valid_tax_id", is_valid_tax_id(F.col("tax_id")))
    return flagged.withColumn(
        "kept", F.col("valid_tax_id") & F.col("valid_amount") & F.col("valid_name")
    )


def rejection_counts(validated: DataFrame) -> DataFrame:
    """Rows read, kept and rejected for an invalid tax id; zeros on empty input."""
    return validated.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("kept")).alias("rows_kept"),
        F.count_if(~F.col("valid_tax_id")).alias("invalid_tax_id"),
    )


def enrich(validated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Kept filings with registration, category and state of their padded tax id; unmatched kept with NULLs."""
    kept = validated.filter(F.col("kept"))
    return kept.join(lookup, "tax_id", "left")


def summarize(enriched: DataFrame) -> DataFrame:
    """Per (legal_name, state): total, mean and sample standard deviation of the amounts.

    The standard deviation of a single row is 0. Sum and mean are exact
    decimals rounded half up; only the deviation passes through double.
    """
    rows = enriched.select(
        strip_ws(F.col("razao_social")).alias("legal_name"),
        "state",
        parse_number(F.col("valor_despesas")).alias("amount"),
    )
    grouped = rows.groupBy("legal_name", "state").agg(
        F.sum("amount").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp(F.col("amount").cast("double")).alias("_sd"),
    )
    return grouped.select(
        "legal_name",
        "state",
        to_money(F.col("_sum")).alias("total"),
        to_money(F.col("_sum") / F.col("_n")).alias("mean"),
        F.round(F.coalesce(F.col("_sd"), F.lit(0.0)), 2).try_cast(MONEY).alias("stddev"),
    )


def clean_summary(summary: DataFrame) -> DataFrame:
    """Summary rows fit for loading: non-blank name, total >= 0, cut text, rounded numbers."""
    rows = summary.select(
        clean_text(F.col("legal_name"), LEGAL_NAME_WIDTH).alias("legal_name"),
        clean_text(F.col("state"), STATE_WIDTH).alias("state"),
        F.round(F.col("total"), 2).cast(MONEY).alias("total"),
        F.round(F.col("mean"), 2).cast(MONEY).alias("mean"),
        F.round(F.col("stddev"), 2).cast(MONEY).alias("stddev"),
    )
    return rows.filter(F.col("legal_name").isNotNull() & (F.col("total") >= 0))


def duplicate_filings(cleaned: DataFrame) -> DataFrame:
    """Operator quarters filed more than once, with the kept amount and the spread."""
    grouped = cleaned.groupBy("tax_id", "year", "quarter").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_distinct("amount").alias("amounts"),
        F.min_by("amount", "src_line").alias("kept_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return grouped.filter(F.col("filings") > 1)


def state_category_totals(enriched: DataFrame) -> DataFrame:
    """Validated expense by (state, category) with filing and distinct operator counts."""
    rows = enriched.select("state", "category", "tax_id", parse_number(F.col("valor_despesas")).alias("amount"))
    return rows.groupBy("state", "category").agg(
        F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("total"),
        F.count(F.lit(1)).alias("filings"),
        F.count_distinct("tax_id").alias("operators"),
    )
