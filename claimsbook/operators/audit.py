"""Declared table rules of the warehouse, counted as violations.

Parquet tables enforce neither ``NOT NULL`` nor ``CHECK`` constraints, so
the rules are audited as one aggregate per table: each rule is a
``count_if`` and each uniqueness rule is rows minus distinct non-NULL keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsbook.operators.registry import CATEGORY_WIDTH, LEGAL_NAME_WIDTH, REG_ID_WIDTH, STATE_WIDTH, TAX_ID_WIDTH


def _over(c: str, width: int) -> Column:
    return F.count_if(F.length(F.col(c)) > width)


def _unique(*cols: str) -> Column:
    return F.count(F.lit(1)) - F.count_distinct(*[F.col(c) for c in cols])


OPERATOR_RULES = {
    "not_null_reg_id": lambda: F.count_if(F.col("reg_id").isNull()),
    "not_null_tax_id": lambda: F.count_if(F.col("tax_id").isNull()),
    "width_reg_id": lambda: _over("reg_id", REG_ID_WIDTH),
    "width_tax_id": lambda: _over("tax_id", TAX_ID_WIDTH),
    "width_legal_name": lambda: _over("legal_name", LEGAL_NAME_WIDTH),
    "width_category": lambda: _over("category", CATEGORY_WIDTH),
    "width_state": lambda: _over("state", STATE_WIDTH),
    "unique_tax_id": lambda: _unique("tax_id"),
    "unique_reg_id": lambda: _unique("reg_id"),
}

EXPENSE_RULES = {
    "not_null_tax_id": lambda: F.count_if(F.col("tax_id").isNull()),
    "not_null_quarter": lambda: F.count_if(F.col("quarter").isNull()),
    "not_null_year": lambda: F.count_if(F.col("year").isNull()),
    "not_null_amount": lambda: F.count_if(F.col("amount").isNull()),
    "non_negative_amount": lambda: F.count_if(F.col("amount") < 0),
    "quarter_range": lambda: F.count_if(~F.col("quarter").between(1, 4)),
    "year_range": lambda: F.count_if(~F.col("year").between(2000, 2100)),
    "unique_period": lambda: _unique("tax_id", "year", "quarter"),
}

SUMMARY_RULES = {
    "not_null_legal_name": lambda: F.count_if(F.col("legal_name").isNull()),
    "not_null_total": lambda: F.count_if(F.col("total").isNull()),
    "non_negative_total": lambda: F.count_if(F.col("total") < 0),
}


def audit_table(df: DataFrame, table_name: str, rules: dict) -> DataFrame:
    """One row per rule of one table with its violation count, every rule present even at 0."""
    names = list(rules)
    agg = df.agg(*[F.coalesce(rules[n](), F.lit(0)).cast("bigint").alias(n) for n in names])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in names])
    )
    return agg.select(F.lit(table_name).alias("table_name"), stacked.alias("_r")).select(
        "table_name", "_r.rule", "_r.violations"
    )


def constraint_audit(operators: DataFrame, expenses: DataFrame, summary: DataFrame) -> DataFrame:
    """Violations of every declared rule in the operators, expenses and summary tables."""
    return (
        audit_table(operators, "operators", OPERATOR_RULES)
        .unionByName(audit_table(expenses, "expenses", EXPENSE_RULES))
        .unionByName(audit_table(summary, "summary", SUMMARY_RULES))
    )
