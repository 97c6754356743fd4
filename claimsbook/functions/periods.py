"""Period (year, quarter) expressions.

A period is a ``(year, quarter)`` pair. Quarterly archives are named
``<quarter>T<year>.zip``; the name, not the ledger's date column, labels
every record inside the archive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsbook.functions.text import strip_ws

MIN_YEAR = 2000
MAX_YEAR = 2100
# <1-4>T<yyyy>.zip with T and .zip in any letter case.
QUARTER_ARCHIVE = r"(?i)^([1-4])T([0-9]{4})\.zip$"
# The same name with the year limited to 2000-2100, so one match both checks
# the name and extracts quarter (group 1) and year (group 2).
_QUARTER_ARCHIVE_IN_RANGE = r"(?i)^([1-4])T(20[0-9][0-9]|2100)\.zip$"


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def archive_year(path: Column) -> Column:
    """Year named by a quarterly archive path, NULL when the name does not qualify."""
    return F.regexp_extract(base_name(path), _QUARTER_ARCHIVE_IN_RANGE, 2).try_cast("smallint")


def archive_quarter(path: Column) -> Column:
    """Quarter named by a quarterly archive path, NULL when the name does not qualify."""
    return F.regexp_extract(base_name(path), _QUARTER_ARCHIVE_IN_RANGE, 1).try_cast("smallint")


def period_key(year: Column, quarter: Column) -> Column:
    """Sortable integer for a period: year * 10 + quarter."""
    return year.cast("int") * 10 + quarter.cast("int")


def quarter_end(year: Column, quarter: Column) -> Column:
    """The moment (UTC) at which a quarter ends and the next begins."""
    next_day = F.make_date(year + F.floor(quarter / 4).cast("int"), (quarter % 4) * 3 + 1, F.lit(1))
    return F.timestamp_seconds(F.unix_date(next_day).cast("long") * 86400)


_SIGNED_INT = r"^\s*[+-]?[0-9]+\s*$"


def date_text_period(data: Column) -> tuple[Column, Column]:
    """Year and quarter from ``YYYY-MM-DD`` text, ``(0, 0)`` when malformed.

    The first 10 characters after trimming are split at '-'; there must be
    exactly three parts and the first two must be integers. The day is not
    checked. Months 1-3, 4-6 and 7-9 give quarters 1-3, any other month
    gives 4. A year outside 2000-2100 gives ``(0, 0)``.
    """
    parts = F.split(F.substring(strip_ws(data), 1, 10), "-", -1)
    p0 = F.try_element_at(parts, F.lit(1))
    p1 = F.try_element_at(parts, F.lit(2))
    ok = (F.size(parts) == 3) & p0.rlike(_SIGNED_INT) & p1.rlike(_SIGNED_INT)
    year = strip_ws(p0).try_cast("int")
    # A wide type keeps absurdly long months from overflowing; any month
    # outside 1-9 still means quarter 4.
    month = strip_ws(p1).try_cast("decimal(38,0)")
    ok = F.coalesce(ok & year.isNotNull() & month.isNotNull() & year.between(MIN_YEAR, MAX_YEAR), F.lit(False))
    quarter = (
        F.when(month.between(1, 3), 1).when(month.between(4, 6), 2).when(month.between(7, 9), 3).otherwise(4)
    )
    return F.when(ok, year).otherwise(0), F.when(ok, quarter).otherwise(0)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
