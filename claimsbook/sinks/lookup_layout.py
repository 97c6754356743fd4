"""Expenses stored so that lookups by operator and by quarter both skip most files.

Rows are laid along a space-filling curve over tax ids and quarters and cut
into files of about equal size. Each file then covers a narrow range of both,
and a reader skips a file by the value ranges stored with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsbook.functions.periods import period_key

FILES = 64
BITS = 6  # bands along each side, as a power of 2


def _band(value: Column, bounds: list[int] | None) -> Column:
    """How many of the bounds lie below the value."""
    return F.size(F.filter(F.lit(bounds or [0]), lambda b: b < value))


def write_for_lookups(expenses: DataFrame, path: str, files: int = FILES) -> None:
    """Replace the table at ``path`` with ``expenses`` in ``files`` files (fewer only for as few rows)."""
    shares = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    number, period = F.col("tax_id").cast("long"), period_key(F.col("year"), F.col("quarter"))
    ids, periods = expenses.agg(F.percentile_approx(number, shares), F.percentile_approx(period, shares)).first()
    a, b = _band(number, ids), _band(period, periods)
    curve = sum(
        (F.shiftright(side, bit).bitwiseAND(1) * (1 << (2 * bit + odd)) for bit in range(BITS) for odd, side in ((1, a), (0, b))),
        F.lit(0),
    )
    placed = expenses.withColumn("_curve", curve).repartitionByRange(files, "_curve", "tax_id", "year", "quarter")
    placed.drop("_curve").write.mode("overwrite").parquet(path)


def lookup_costs(table: DataFrame) -> DataFrame:
    """For each lookup by operator and by quarter, the rows it finds and the files it has to open.

    A file is skipped when the looked-up value lies outside the range of values
    that the file holds. The ranges are one short record for each file.
    """
    columns = ("tax_id", "year", "quarter")
    sides = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("most", F.max))]
    ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(*sides)
    listed = ranges.agg(F.collect_list(F.struct(*ranges.columns))).scalar()

    def opened(*of: str) -> Column:
        def covers(file: Column) -> Column:
            inside = [F.col(c).between(file[f"least_{c}"], file[f"most_{c}"]) for c in of]
            return inside[0] if len(inside) == 1 else inside[0] & inside[1]

        return F.size(F.filter("_files", covers)).cast("long").alias("files_read")

    count, total = F.count(F.lit(1)).alias("rows"), F.size("_files").cast("long").alias("files")
    quarter = F.concat_ws("-", F.col("year").cast("string"), F.col("quarter").cast("string"))
    by_operator = table.groupBy("tax_id").agg(count).withColumn("_files", listed).select(
        F.lit("operator").alias("kind"), F.col("tax_id").alias("value"), "rows", total, opened("tax_id")
    )
    by_quarter = table.groupBy("year", "quarter").agg(count).withColumn("_files", listed).select(
        F.lit("quarter").alias("kind"), quarter.alias("value"), "rows", total, opened("year", "quarter")
    )
    return by_operator.unionByName(by_quarter)
