"""Error-tolerant matching of tax ids: one typing slip apart.

A slip replaces, leaves out or adds a character, or swaps two neighbours. Two
texts one slip apart share a form in which at most one character is left out
of each, so those forms are the keys of an ordinary join, and only pairs that
share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def forms(text: Column) -> Column:
    """The text itself and every form with one character left out."""
    left_out = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda at: F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1)),
    )
    return F.when(F.length(text) > 0, F.array_distinct(F.array_append(left_out, text))).otherwise(F.array(text))


def one_slip_apart(a: Column, b: Column) -> Column:
    """True when ``a`` equals ``b`` or becomes it through one slip."""
    places = F.filter(
        F.sequence(F.lit(1), F.greatest(F.length(a), F.lit(1))), lambda at: F.substr(a, at, F.lit(1)) != F.substr(b, at, F.lit(1))
    )
    first = F.element_at(places, 1)
    swapped = (F.length(a) == F.length(b)) & (F.size(places) == 2) & (F.element_at(places, 2) == first + 1)
    swapped &= F.substr(a, first, F.lit(2)) == F.reverse(F.substr(b, first, F.lit(2)))
    return (F.levenshtein(a, b) <= 1) | F.when(F.size(places) == 2, swapped).otherwise(False)


def match_mistyped(typed: DataFrame, known: DataFrame, typed_col: str = "typed", known_col: str = "tax_id") -> DataFrame:
    """Add to each typed id the known id that it may stand for.

    ``candidates`` counts the distinct known ids at most one slip away, and
    ``known_col`` is the one found when there is just one. Nulls match nothing.
    Each distinct typed id is matched once, however many rows hold it.
    """
    asked = typed.select(F.col(typed_col).alias("asked")).filter(F.col("asked").isNotNull()).distinct()
    listed = known.select(F.col(known_col).alias("listed")).filter(F.col("listed").isNotNull()).distinct()
    asked_forms = asked.select("asked", F.explode(forms(F.col("asked"))).alias("form"))
    listed_forms = listed.select("listed", F.explode(forms(F.col("listed"))).alias("form"))
    pairs = asked_forms.join(listed_forms, "form").filter(one_slip_apart(F.col("asked"), F.col("listed")))
    found = pairs.select("asked", "listed").distinct().groupBy("asked").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("listed").alias("listed")
    )
    return typed.join(found, F.col(typed_col) == F.col("asked"), "left").select(
        *[typed[c] for c in typed.columns],
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("listed")).alias(known_col),
    )
