"""Parsing of amount and number text as filed.

Amounts use a decimal comma or a decimal point. Anything else (thousands
separators such as ``1.234,56``, exponents, ``NaN``, junk, blanks) is
unparseable. Parsing goes straight to decimals, never through doubles, so
``NaN`` cannot slip in and cents stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsbook.functions.text import strip_ws

MONEY = "decimal(18,2)"
# Wide intermediate type: 28 integer digits and 10 fraction digits.
_WIDE = "decimal(38,10)"
# Optional sign, digits and at most one decimal point with digits.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A published amount: decimal point only, at most two decimals.
PUBLISHED_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
# An integer with optional sign and surrounding spaces.
PLAIN_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def parse_number(c: Column) -> Column:
    """Trimmed text with comma read as decimal point, as a wide decimal; NULL when unparseable."""
    s = F.replace(strip_ws(c), F.lit(","), F.lit("."))
    # Decimals beyond the tenth are cut, not rounded, so they cannot carry over.
    # Shorter text has no such decimals and is spared the slow replacement.
    cut = F.when(F.length(s) > 11, F.regexp_replace(s, r"(\.[0-9]{10})[0-9]+$", "$1")).otherwise(s)
    return F.when(s.rlike(PLAIN_NUMBER), cut.try_cast(_WIDE))


def to_money(n: Column) -> Column:
    """Round a number half up to two places as ``decimal(18,2)``; NULL on overflow."""
    return F.round(n, 2).try_cast(MONEY)


def parse_money(c: Column, default: Column | float | None = None) -> Column:
    """Amount text to ``decimal(18,2)``, rounded half up; ``default`` when unparseable."""
    m = to_money(parse_number(c))
    if default is None:
        return m
    return F.coalesce(m, F.lit(default).cast(MONEY))


def parse_whole(c: Column, default: int | None = None) -> Column:
    """Number text truncated toward zero as ``bigint``; ``default`` when unparseable."""
    w = parse_number(c).try_cast("bigint")
    if default is None:
        return w
    return F.coalesce(w, F.lit(default).cast("bigint"))


def parse_published_amount(c: Column) -> Column:
    """A plain decimal-point amount with at most two decimals, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(PUBLISHED_AMOUNT), s.try_cast(MONEY))


def parse_small_int(c: Column) -> Column:
    """An integer in smallint range (sign, digits, spaces allowed), else NULL."""
    return F.when(c.rlike(PLAIN_INTEGER), strip_ws(c).try_cast("smallint"))
