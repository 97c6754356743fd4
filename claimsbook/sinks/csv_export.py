"""Semicolon CSV export of the published tables, with a gzip copy.

Lines are rendered by Spark expressions: fields joined by ';', NULL as an
empty field, and a value holding ';' or '"' enclosed in double quotes with
inner quotes doubled. Files are written by Spark's range-partitioned sort,
the header first, as text part files in order; no line numbers are needed
for that. Numbered lines, for reading a file back as a table, use a
distributed position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsbook.operators.ranking import with_positions


@dataclass(frozen=True)
class CsvLayout:
    """Columns, header names and row order of one published file."""

    columns: tuple[str, ...]
    header: tuple[str, ...]
    sort: Callable[[], list[Column]]

    @property
    def order(self) -> list[Column]:
        return self.sort()


EXPENSES_CSV = CsvLayout(
    ("tax_id", "legal_name", "quarter", "year", "amount"),
    ("CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas"),
    lambda: [F.asc("year"), F.asc("quarter"), F.asc("tax_id")],
)
SUMMARY_CSV = CsvLayout(
    ("legal_name", "state", "total", "mean", "stddev"),
    ("RazaoSocial", "UF", "ValorTotal", "MediaPorTrimestre", "DesvioPadraoDespesas"),
    lambda: [F.desc("total"), F.asc_nulls_last("legal_name"), F.asc_nulls_last("state")],
)


def csv_field(c: Column) -> Column:
    """One CSV field: quoted when it holds ';' or '"', inner quotes doubled; NULL as empty."""
    s = c.cast("string")
    needs = s.rlike('[;"]')
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(s), F.lit(""))


def _body(df: DataFrame, layout: CsvLayout) -> DataFrame:
    return df.withColumn("line", F.concat_ws(";", *[csv_field(F.col(c)) for c in layout.columns]))


def csv_lines(df: DataFrame, layout: CsvLayout) -> DataFrame:
    """The file's lines with 1-based line numbers: the header, then one line per row in order."""
    numbered = with_positions(_body(df, layout), layout.order, "_pos")
    lines = numbered.select((F.col("_pos") + 1).alias("line_no"), "line")
    head = df.sparkSession.createDataFrame([(1, ";".join(layout.header))], "line_no bigint, line string")
    return head.unionByName(lines)


def write_csv(df: DataFrame, layout: CsvLayout, path: str, compression: str | None = None) -> None:
    """Write the header and the rows in order as text, replacing an earlier export at ``path``."""
    body = _body(df, layout).select(F.lit(1).alias("_part"), *[c for c in layout.columns], "line")
    head = df.sparkSession.createDataFrame([(";".join(layout.header),)], "line string").select(
        F.lit(0).alias("_part"), *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in layout.columns], "line"
    )
    ordered = head.unionByName(body).orderBy(F.asc("_part"), *layout.order).select("line")
    w = ordered.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def export(df: DataFrame, layout: CsvLayout, path: str) -> None:
    """Publish ``df`` at ``path`` and a gzip copy at ``path + '.gz'``."""
    write_csv(df, layout, path)
    write_csv(df, layout, path + ".gz", "gzip")


def expense_lines(expenses: DataFrame) -> DataFrame:
    """The consolidated expense file's numbered lines, sorted by year, quarter and tax id."""
    return csv_lines(expenses, EXPENSES_CSV)


def summary_lines(summary: DataFrame) -> DataFrame:
    """The aggregate file's numbered lines, sorted by total descending (ties by name, then state)."""
    return csv_lines(summary, SUMMARY_CSV)
