"""Earlier publications as they would have been: each run sees only what had landed by then.

Runs take place at the starts of calendar quarters. All of them are computed
together: a ledger line is tagged with the first run that can see it, reduced
to the earliest line of its archive, operator and period, and only then given
to the runs whose window holds its archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsbook.functions.periods import archive_quarter, archive_year, base_name, utc_date
from claimsbook.operators.firstrow import first_per_key
from claimsbook.operators.ledger import NEWEST_PERIODS, consolidate, record_order


def next_run(landed_at: Column) -> Column:
    """Date of the first quarter start after a landing time (UTC)."""
    return F.add_months(F.trunc(utc_date(landed_at), "quarter"), 3)


def run_time(run: Column) -> Column:
    """Midnight UTC of a run's date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(run).cast("long") * 86_400)


def run_windows(landings: DataFrame, n: int = NEWEST_PERIODS) -> DataFrame:
    """The archives that each run reads: ``run`` and ``archive``.

    ``landings`` holds (archive, landed_at). There are runs from the first
    landing to the last, and each takes the ``n`` newest archive names landed by
    then, ranked as for a single consolidation.
    """
    first_seen = landings.groupBy("archive").agg(
        F.min(next_run(F.col("landed_at"))).alias("seen"), F.max(next_run(F.col("landed_at"))).alias("last")
    )
    last_run = first_seen.agg(F.max("last")).scalar()
    # One row per archive and run that could read it; both are few.
    runs = first_seen.select("archive", F.explode(F.sequence(F.col("seen"), last_run, F.expr("INTERVAL 3 MONTHS"))).alias("run"))
    named = runs.select(
        "run",
        "archive",
        base_name(F.col("archive")).alias("name"),
        archive_year(F.col("archive")).alias("year"),
        archive_quarter(F.col("archive")).alias("quarter"),
    )
    newest = Window.partitionBy("run").orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("quarter"), F.asc("name"))
    return named.withColumn("_rank", F.dense_rank().over(newest)).filter(
        (F.col("_rank") <= n) & F.col("year").isNotNull()
    ).select("run", "archive")


def backfill(lines: DataFrame, windows: DataFrame, identity: DataFrame) -> DataFrame:
    """What each run would have published: one row per (run_at, tax_id, year, quarter).

    ``lines`` are claims lines with their landing time, ``windows`` the archives
    of each run. Lines that land later never change an earlier run.
    """
    key = ["archive", "reg_id", "year", "quarter", "seen"]
    positive = lines.filter(F.col("amount") > 0).withColumn("seen", next_run(F.col("landed_at")))
    early = first_per_key(positive.select(*key, "member", "line_no", "amount"), key, [record_order()])
    visible = early.join(windows, "archive").filter(F.col("seen") <= F.col("run"))
    return consolidate(visible, identity, by=["run"])
