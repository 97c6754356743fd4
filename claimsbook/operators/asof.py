"""Facts joined with the registry file that was valid at their quarter's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsbook.functions.periods import MAX_YEAR, utc_date
from claimsbook.functions.tax_id import pad_tax_id
from claimsbook.functions.text import clean_text
from claimsbook.operators.firstrow import first_per_key


def valid_files(snapshots: DataFrame) -> DataFrame:
    """The registry file valid at the end of each quarter: ``year``, ``quarter``, ``snapshot_at``.

    A file is valid from its time until the next one's, so each gives the run
    of quarters that end in between, and facts find their file by an equality
    join. There are only as many rows as quarters.
    """
    files = snapshots.select("snapshot_at").filter(F.col("snapshot_at").isNotNull()).distinct()
    following = F.lead("snapshot_at").over(Window.orderBy("snapshot_at"))

    def start_from(at: Column) -> Column:
        """The first quarter start at or after a time; a quarter ends where the next one starts."""
        return F.add_months(F.trunc(utc_date(F.timestamp_micros(F.unix_micros(at) - 1)), "quarter"), 3)

    first = start_from(F.col("snapshot_at"))
    last = F.coalesce(F.add_months(start_from(following), -3), F.make_date(F.lit(MAX_YEAR + 1), F.lit(1), F.lit(1)))
    ends = files.select("snapshot_at", first.alias("first"), last.alias("last")).filter(F.col("first") <= F.col("last"))
    end = ends.select("snapshot_at", F.explode(F.sequence("first", "last", F.expr("INTERVAL 3 MONTHS"))).alias("end"))
    reported = F.add_months("end", -3)
    return end.select(
        F.year(reported).cast("smallint").alias("year"), F.quarter(reported).cast("smallint").alias("quarter"), "snapshot_at"
    )


def as_registered(expenses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each expense with the registry record of the file valid at its quarter's end.

    ``registered`` tells whether that file lists the tax id, with the first of
    its lines counting; older and newer files never count. ``snapshot_at`` is
    null for quarters before the first file.
    """
    dated = expenses.join(valid_files(snapshots), ["year", "quarter"], "left")
    lines = snapshots.select(
        F.col("snapshot_at").alias("_file"),
        pad_tax_id(F.col("cnpj")).alias("_id"),
        "src_line",
        clean_text(F.col("registro_ans")).alias("reg_id"),
        clean_text(F.col("modalidade")).alias("category"),
        clean_text(F.col("uf")).alias("state"),
    ).filter(F.col("_id").isNotNull())
    records = first_per_key(lines, ["_file", "_id"], ["src_line"])
    return dated.join(
        records, (F.col("snapshot_at") == F.col("_file")) & (F.col("tax_id") == F.col("_id")), "left"
    ).select(
        "tax_id", "year", "quarter", "amount", "snapshot_at", F.col("_id").isNotNull().alias("registered"), "reg_id", "category", "state"
    )
