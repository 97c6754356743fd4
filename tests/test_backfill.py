"""Quarterly publications rebuilt from what had landed by then."""

import datetime as dt

import pytest

from claimsbook.operators.backfill import backfill, run_windows

LINE = "archive string, member string, line_no long, landed_at timestamp, reg_id string, year smallint, quarter smallint, amount decimal(18,2)"


def test_later_landings_never_change_earlier_runs(spark):
    from decimal import Decimal

    def at(*day):
        return dt.datetime(*day, tzinfo=dt.timezone.utc)

    rows = [
        ("2023/1T2023.zip", "b.csv", 1, at(2023, 5, 1), "1", 2023, 1, Decimal(10)),
        # Landing exactly when a run starts is too late for it.
        ("2023/1T2023.zip", "a.csv", 1, at(2023, 10, 1), "1", 2023, 1, Decimal(20)),
        ("2023/2T2023.zip", "a.csv", 1, at(2023, 8, 1), "1", 2023, 2, Decimal(30)),
        ("2023/3T2023.zip", "a.csv", 1, at(2023, 11, 1), "1", 2023, 3, Decimal(40)),
        ("2023/4T2023.zip", "a.csv", 1, at(2024, 2, 1), "1", 2023, 4, Decimal(50)),
    ]
    lines = spark.createDataFrame(rows, LINE)
    ident = spark.createDataFrame([("1", "x", "X")], "reg_id string, tax_id string, legal_name string")
    got = backfill(lines, run_windows(lines.select("archive", "landed_at")), ident).collect()
    assert sorted((str(r.run), r.quarter, int(r.amount)) for r in got) == [
        ("2023-07-01", 1, 10),
        ("2023-10-01", 1, 10),
        ("2023-10-01", 2, 30),
        ("2024-01-01", 1, 20),
        ("2024-01-01", 2, 30),
        ("2024-01-01", 3, 40),
        ("2024-04-01", 2, 30),
        ("2024-04-01", 3, 40),
        ("2024-04-01", 4, 50),
    ]
    assert run_windows(lines.select("archive", "landed_at").limit(0)).count() == 0
