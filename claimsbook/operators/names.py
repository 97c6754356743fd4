"""Linking filings to the registry by legal name where the tax id is of no use."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsbook.functions.tax_id import is_valid_tax_id, pad_tax_id
from claimsbook.session import ship_to_executors


def name_key(name: str) -> str | None:
    """Letters and digits of a name without case and accents, None when nothing is left."""
    parts = unicodedata.normalize("NFD", name.lower())
    return "".join(c for c in parts if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") or None


def _keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"name": frame["name"], "name_key": [name_key(n) for n in frame["name"]]})


def with_name_key(rows: DataFrame, name_col: str) -> DataFrame:
    """Add ``name_key``; it is worked out once for each distinct name. Rows without a key are dropped."""
    ship_to_executors(_keys)
    names = rows.select(F.col(name_col).alias("name")).filter(F.col("name").isNotNull()).distinct()
    keys = names.mapInPandas(_keys, "name string, name_key string").filter(F.col("name_key").isNotNull())
    return rows.join(keys, F.col(name_col) == F.col("name")).drop("name")


def recover_rejected(validated: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Propose a tax id for filings that are valid but for theirs.

    Returns ``src_line``, ``candidates`` (valid registry tax ids under the same
    name, whatever its case, accents, spaces and punctuation) and ``tax_id``, the
    candidate where there is just one.
    """
    rejected = validated.filter(~F.col("valid_tax_id") & F.col("valid_amount") & F.col("valid_name"))
    rejected = rejected.select("src_line", "razao_social")
    registered = registry_rows.select("razao_social", pad_tax_id(F.col("cnpj")).alias("tax_id")).distinct()
    by_name = (
        with_name_key(registered.filter(is_valid_tax_id(F.col("tax_id"))), "razao_social")
        .select("name_key", "tax_id")
        .distinct()
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("tax_id").alias("tax_id"))
    )
    # Names are matched once each; a name on many filings meets its result afterwards.
    matched = with_name_key(rejected.select("razao_social").distinct(), "razao_social").join(by_name, "name_key")
    return rejected.join(matched.drop("name_key"), "razao_social", "left").select(
        "src_line",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("tax_id")).alias("tax_id"),
    )
