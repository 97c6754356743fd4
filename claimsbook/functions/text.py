"""Text cleaning expressions shared by every reader and cleaner.

All functions take and return ``Column`` objects so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: spaces, tabs, line breaks,
# no-break spaces and the other Unicode whitespace. Built from that rule, it
# lets ``btrim`` strip both ends without a regular expression.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_ws(c: Column) -> Column:
    """Remove Unicode whitespace at both ends; NULL stays NULL."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Turn the empty string into NULL."""
    return F.nullif(c, F.lit(""))


def clean_text(c: Column, width: int | None = None) -> Column:
    """Trim, optionally cut to ``width`` characters, and map blank to NULL.

    Cutting counts characters, not bytes, and happens after trimming.
    """
    s = strip_ws(c)
    if width is not None:
        s = F.substring(s, 1, width)
    return blank_to_null(s)


def clean_reg_id(c: Column) -> Column:
    """Registration as filed in ledgers: all whitespace and double quotes removed, blank as NULL.

    ``translate`` deletes every listed character in one pass, without a
    regular expression.
    """
    return blank_to_null(F.translate(c, '"' + WHITESPACE, ""))


def has_text(c: Column) -> Column:
    """True when the value holds a non-whitespace character; never NULL."""
    return F.coalesce(F.length(strip_ws(c)) > 0, F.lit(False))
