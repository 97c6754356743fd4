"""Operator registry: canonical scan, cleaning, first-row lookups and conflicts.

The registry lists one registration per CSV line. Registrations repeat with
older companies, tax ids appear under two registrations, and text is padded,
mis-cased or blank, so every consumer picks its own cleaning rule here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsbook.functions.tax_id import pad_tax_id, strict_tax_id, truncate_tax_id
from claimsbook.functions.text import clean_text, strip_ws
from claimsbook.operators.firstrow import first_per_key, last_per_key

# Column widths of the stored operator table.
REG_ID_WIDTH = 20
TAX_ID_WIDTH = 14
LEGAL_NAME_WIDTH = 500
CATEGORY_WIDTH = 200
STATE_WIDTH = 2

OPERATOR_COLUMNS = ("reg_id", "tax_id", "legal_name", "category", "state")


def registry_scan(registry_rows: DataFrame) -> DataFrame:
    """Canonical registry columns, each trimmed and blank as NULL, in file order; every line kept."""
    return registry_rows.select(
        "src_line",
        clean_text(F.col("registro_ans")).alias("reg_id"),
        clean_text(F.col("cnpj")).alias("tax_id"),
        clean_text(F.col("razao_social")).alias("legal_name"),
        clean_text(F.col("modalidade")).alias("category"),
        clean_text(F.col("uf")).alias("state"),
        clean_text(F.col("data_registro_ans")).alias("registered_on"),
    )


def registry_text(rows: DataFrame) -> DataFrame:
    """Registry text cleaned for storage: trimmed, quotes removed from registrations, cut to width, blank as NULL."""
    reg = F.replace(strip_ws(F.col("registro_ans")), F.lit('"'), F.lit(""))
    return rows.select(
        "src_line",
        clean_text(reg, REG_ID_WIDTH).alias("reg_id"),
        clean_text(F.col("razao_social"), LEGAL_NAME_WIDTH).alias("legal_name"),
        clean_text(F.col("modalidade"), CATEGORY_WIDTH).alias("category"),
        clean_text(F.col("uf"), STATE_WIDTH).alias("state"),
    )


def registry_first(scan: DataFrame) -> DataFrame:
    """The first line per registration in file order, all its columns unchanged."""
    return first_per_key(scan.filter(F.col("reg_id").isNotNull()), ["reg_id"], ["src_line"])


def operator_candidates(rows: DataFrame, order_cols: tuple[str, ...] = ("src_line",)) -> DataFrame:
    """Registry or snapshot lines that may be loaded: strict tax id and a non-blank registration.

    Text is trimmed, cut to the stored widths and blank turned to NULL. The
    ordering columns are carried along for the merge.
    """
    out = rows.select(
        *order_cols,
        clean_text(F.col("registro_ans"), None).alias("reg_id"),
        strict_tax_id(F.col("cnpj")).alias("tax_id"),
        clean_text(F.col("razao_social"), LEGAL_NAME_WIDTH).alias("legal_name"),
        clean_text(F.col("modalidade"), CATEGORY_WIDTH).alias("category"),
        clean_text(F.col("uf"), STATE_WIDTH).alias("state"),
    )
    return out.filter(F.col("tax_id").isNotNull() & F.col("reg_id").isNotNull())


def clean_registry(registry_rows: DataFrame) -> DataFrame:
    """The operator table: one row per strict tax id, the last line by file order winning whole."""
    cand = operator_candidates(registry_rows)
    return last_per_key(cand, ["tax_id"], ["src_line"]).select(*OPERATOR_COLUMNS)


def identity_lookup(registry_rows: DataFrame) -> DataFrame:
    """Registration → (tax id, legal name) from the first line per trimmed registration.

    The tax id is the cnpj's first 14 digits, zero-padded; lines whose cnpj has
    no digits are dropped after the first-line choice.
    """
    rows = registry_rows.select(
        "src_line",
        clean_text(F.col("registro_ans")).alias("reg_id"),
        truncate_tax_id(F.col("cnpj")).alias("tax_id"),
        clean_text(F.col("razao_social")).alias("legal_name"),
    )
    first = first_per_key(rows.filter(F.col("reg_id").isNotNull()), ["reg_id"], ["src_line"])
    return first.filter(F.col("tax_id").isNotNull()).select("reg_id", "tax_id", "legal_name")


def enrichment_lookup(registry_rows: DataFrame) -> DataFrame:
    """Padded tax id → (registration, category, state) from the first line per padded id."""
    rows = registry_rows.select(
        "src_line",
        pad_tax_id(F.col("cnpj")).alias("tax_id"),
        clean_text(F.col("registro_ans")).alias("reg_id"),
        clean_text(F.col("modalidade")).alias("category"),
        clean_text(F.col("uf")).alias("state"),
    )
    first = first_per_key(rows.filter(F.col("tax_id").isNotNull()), ["tax_id"], ["src_line"])
    return first.select("tax_id", "reg_id", "category", "state")


def registry_conflicts(registry_rows: DataFrame) -> DataFrame:
    """Registrations held by several strict tax ids, and tax ids held under several registrations."""
    scan = registry_scan(registry_rows).select(
        "reg_id", strict_tax_id(F.col("tax_id")).alias("tax_id")
    ).filter(F.col("reg_id").isNotNull() & F.col("tax_id").isNotNull())
    by_reg = scan.groupBy(F.col("reg_id").alias("value")).agg(
        F.count_distinct("tax_id").alias("variants"), F.count(F.lit(1)).alias("lines")
    ).withColumn("kind", F.lit("reg_id"))
    by_tax = scan.groupBy(F.col("tax_id").alias("value")).agg(
        F.count_distinct("reg_id").alias("variants"), F.count(F.lit(1)).alias("lines")
    ).withColumn("kind", F.lit("tax_id"))
    return (
        by_reg.unionByName(by_tax)
        .filter(F.col("variants") > 1)
        .select("kind", "value", "variants", "lines")
    )


def snapshot_candidates(updates: DataFrame) -> DataFrame:
    """Registry snapshot rows cleaned by the operator-table rules, with their order columns."""
    return operator_candidates(updates, ("snapshot_at", "src_line"))


def upsert_operators(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge cleaned snapshot rows into the operator table by tax id.

    Applying rows in (snapshot_at, src_line) order and letting each replace
    the stored row equals taking, per tax id, the greatest such row; stored
    rows never matched stay unchanged, so applying twice changes nothing.
    """
    latest = last_per_key(snapshot_candidates(updates), ["tax_id"], ["snapshot_at", "src_line"]).select(
        *OPERATOR_COLUMNS
    )
    kept = stored.select(*OPERATOR_COLUMNS).join(latest.select("tax_id"), "tax_id", "left_anti")
    return kept.unionByName(latest).select(*OPERATOR_COLUMNS)


def operator_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions of each operator record with validity intervals, from the snapshots.

    Per tax id, the initial record (valid from NULL) and the snapshot rows
    (the greatest src_line per snapshot) are ordered by time; a row opens a
    version when any attribute differs from the row before it, NULL equal to
    NULL. The window spans one operator's snapshots only.
    """
    attrs = ("reg_id", "legal_name", "category", "state")
    initial = stored.select("tax_id", F.lit(None).cast("timestamp").alias("valid_from"), *attrs)
    per_snapshot = last_per_key(snapshot_candidates(updates), ["tax_id", "snapshot_at"], ["src_line"])
    ups = per_snapshot.select("tax_id", F.col("snapshot_at").alias("valid_from"), *attrs)
    rows = initial.unionByName(ups)
    w = Window.partitionBy("tax_id").orderBy(F.asc_nulls_first("valid_from"))
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    first = F.row_number().over(w) == 1
    opened = rows.withColumn("_open", first | ~same).filter(F.col("_open"))
    w2 = Window.partitionBy("tax_id").orderBy(F.asc_nulls_first("valid_from"))
    return opened.select(
        "tax_id", "valid_from", F.lead("valid_from").over(w2).alias("valid_to"), *attrs
    )


def shared_registrations(operators: DataFrame) -> DataFrame:
    """Registrations held by more than one tax id in an operator table."""
    return (
        operators.filter(F.col("reg_id").isNotNull())
        .groupBy("reg_id")
        .agg(F.count_distinct("tax_id").alias("tax_ids"))
        .filter(F.col("tax_ids") > 1)
    )


def registry_churn(snapshots: DataFrame) -> DataFrame:
    """Registrations added, removed or changed from one registry snapshot to the next.

    Every snapshot is a complete registry; a registration's first line in it
    counts. Snapshots are few, so their order is a small table.
    """
    record = F.struct(
        pad_tax_id(F.col("cnpj")).alias("tax_id"),
        clean_text(F.col("razao_social")).alias("legal_name"),
        clean_text(F.col("modalidade")).alias("category"),
        clean_text(F.col("uf")).alias("state"),
    )
    lines = snapshots.select("snapshot_at", "src_line", clean_text(F.col("registro_ans")).alias("reg_id"), record.alias("record"))
    held = first_per_key(lines.where("reg_id IS NOT NULL"), ["snapshot_at", "reg_id"], ["src_line"]).drop("src_line")
    in_order = Window.orderBy("snapshot_at")
    times = snapshots.select("snapshot_at").distinct().select(
        "snapshot_at", F.lag("snapshot_at").over(in_order).alias("before"), F.lead("snapshot_at").over(in_order).alias("after")
    )
    timed = held.join(times, "snapshot_at")
    later = timed.where("before IS NOT NULL").select("snapshot_at", "reg_id", F.col("record").alias("new"))
    earlier = timed.where("after IS NOT NULL").select(F.col("after").alias("snapshot_at"), "reg_id", F.col("record").alias("old"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return (
        later.join(earlier, ["snapshot_at", "reg_id"], "full")
        .select("snapshot_at", "reg_id", change.alias("change"))
        .where("change IS NOT NULL")
    )
