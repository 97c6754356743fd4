"""Quarterly ledger records: typing, claims-account filter, identity join and consolidation.

A ledger record belongs to a member file of a quarterly archive. The
archive name (``<quarter>T<year>.zip``) gives the period; the ledger's own
date column is ignored. Claims expense is the closing balance of account
``41`` exactly; longer codes are sub-accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsbook.functions.numbers import parse_money
from claimsbook.functions.periods import archive_quarter, archive_year, base_name, period_key, utc_date
from claimsbook.functions.text import clean_reg_id, clean_text, strip_ws
from claimsbook.operators.firstrow import first_per_key

CLAIMS_ACCOUNT = "41"
PREMIUMS_ACCOUNT = "31"
NEWEST_PERIODS = 3
EXPENSE_COLUMNS = ("tax_id", "legal_name", "quarter", "year", "amount")
RECORD_KEY = ("archive", "member", "line_no")
# Tasks that look for repeated records, and how many more records add one.
LEAST_TASKS = 8
RECORDS_PER_TASK = 1_000_000


def member_rank(member: Column) -> Column:
    """``.csv`` members before ``.txt`` members (any case), anything else after."""
    lower = F.lower(member)
    return F.when(lower.endswith(".csv"), 0).when(lower.endswith(".txt"), 1).otherwise(2)


def record_order(archive: str = "archive", member: str = "member", line_no: str = "line_no") -> Column:
    """First-row order of ledger records: member kind, member name, record number, then archive."""
    return F.struct(member_rank(F.col(member)), F.col(member), F.col(line_no), F.col(archive))


def typed_records(ledger_rows: DataFrame) -> DataFrame:
    """Ledger records with typed columns; repeats not removed.

    Balances take a decimal comma or point and are NULL when unparseable;
    the registration loses spaces and double quotes (blank as NULL).
    """
    return ledger_rows.select(
        "archive",
        "member",
        "line_no",
        "landed_at",
        archive_year(F.col("archive")).alias("year"),
        archive_quarter(F.col("archive")).alias("quarter"),
        clean_reg_id(F.col("reg_ans")).alias("reg_id"),
        strip_ws(F.col("cd_conta_contabil")).alias("account"),
        parse_money(F.col("vl_saldo_inicial")).alias("opening"),
        parse_money(F.col("vl_saldo_final")).alias("closing"),
    )


def ledger_scan(ledger_rows: DataFrame) -> DataFrame:
    """Typed ledger records, one per distinct (archive, member, line_no).

    Repeated records are exact copies, so any one of them is kept.
    """
    # Dealt out by record first: few records repeat, so looking for repeats in
    # each file part beforehand would hold it all in memory and save nothing.
    # More records make more tasks, not larger ones.
    tasks = LEAST_TASKS + ledger_rows.count() // RECORDS_PER_TASK
    # Over all columns, this is a hash aggregate; by the key alone, it would sort.
    return typed_records(ledger_rows).repartition(tasks, *RECORD_KEY).distinct()


def claims_lines(ledger_rows: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Claims-account records with period, registration and amount; repeats not removed.

    The amount is the closing balance, 0 when unparseable, blank or NULL.
    """
    return ledger_rows.filter(strip_ws(F.col("cd_conta_contabil")) == F.lit(account)).select(
        "archive",
        "member",
        "line_no",
        "landed_at",
        clean_reg_id(F.col("reg_ans")).alias("reg_id"),
        archive_year(F.col("archive")).alias("year"),
        archive_quarter(F.col("archive")).alias("quarter"),
        parse_money(F.col("vl_saldo_final"), 0).alias("amount"),
    )


def account_filter(ledger_rows: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Claims-account lines, one per distinct record."""
    return (
        claims_lines(ledger_rows, account)
        .dropDuplicates(list(RECORD_KEY))
        .select("archive", "member", "line_no", "reg_id", "year", "quarter", "amount")
    )


def attach_identity(lines: DataFrame, identity: DataFrame) -> DataFrame:
    """Positive claims lines with tax id and name by registration; unmatched lines dropped."""
    positive = lines.filter(F.col("amount") > 0)
    return positive.join(identity, "reg_id", "inner")


def consolidate(lines: DataFrame, identity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One claims-expense row per (tax_id, year, quarter): the first positive line in record order.

    ``by`` names further columns to keep apart, such as the run that saw a line.

    Lines are first reduced to the earliest per (reg_id, year, quarter), a
    map-side combined aggregate that also collapses a registration holding
    a large share of all lines. Only those few rows meet the registry, and a
    second reduction per tax id covers registrations sharing one tax id.
    Amounts are never summed.
    """
    positive = lines.filter(F.col("amount") > 0).withColumn("_order", record_order())
    per_reg = first_per_key(
        positive.select(*by, "reg_id", "year", "quarter", "amount", "_order"), [*by, "reg_id", "year", "quarter"], ["_order"]
    )
    joined = per_reg.join(identity, "reg_id", "inner")
    first = first_per_key(
        joined.select(*by, "tax_id", "year", "quarter", "legal_name", "amount", "_order"),
        [*by, "tax_id", "year", "quarter"],
        ["_order"],
    )
    return first.select(
        *by,
        "tax_id",
        "legal_name",
        F.col("quarter").cast("smallint").alias("quarter"),
        F.col("year").cast("smallint").alias("year"),
        "amount",
    )


def newest_archives(archives: DataFrame, n: int = NEWEST_PERIODS) -> DataFrame:
    """Of a table of distinct ``archive`` paths, those bearing the ``n`` newest quarterly names.

    Names are ranked by (year, quarter), ties by name; it counts archive
    names, not distinct periods. Names that do not stand for a quarter sort
    last and are dropped after the limit.
    """
    named = archives.select(
        "archive",
        base_name(F.col("archive")).alias("name"),
        archive_year(F.col("archive")).alias("year"),
        archive_quarter(F.col("archive")).alias("quarter"),
    )
    names = (
        named.select("name", "year", "quarter")
        .distinct()
        .orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("quarter"), F.asc("name"))
        .limit(n)
        .filter(F.col("year").isNotNull())
    )
    return named.join(names.select("name"), "name", "left_semi").select("archive", "year", "quarter")


def unmatched_registrations(lines: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Positive claims lines whose registration is missing from the registry, per registration."""
    known = registry_rows.select(strip_ws(F.col("registro_ans")).alias("reg_id")).filter(
        F.col("reg_id").isNotNull()
    ).distinct()
    positive = lines.filter(F.col("amount") > 0)
    missing = positive.join(known, "reg_id", "left_anti")
    return missing.groupBy("reg_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.count_distinct("year", "quarter").alias("periods"),
    )


def restatement_changes(lines: DataFrame) -> DataFrame:
    """Claims lines of one (reg_id, year, quarter) coming from at least two members.

    Per member the line with the least record number counts (ties by archive). The first member
    landed earliest and the last latest (ties by member name); the lag is
    whole days between them.
    """
    base = lines.filter(F.col("year").isNotNull() & F.col("reg_id").isNotNull())
    per_member = first_per_key(
        base.select("reg_id", "year", "quarter", "archive", "member", "line_no", "landed_at", "amount"),
        ["reg_id", "year", "quarter", "member"],
        ["line_no", "archive"],
    )
    earliest = F.struct(F.unix_micros("landed_at"), F.col("member"))
    latest = F.struct(-F.unix_micros("landed_at"), F.col("member"))
    grouped = per_member.groupBy("reg_id", "year", "quarter").agg(
        F.count(F.lit(1)).alias("members"),
        F.min_by("amount", earliest).alias("original_amount"),
        F.min_by("amount", latest).alias("latest_amount"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    return grouped.filter(F.col("members") >= 2).select(
        "reg_id",
        F.col("year").cast("smallint").alias("year"),
        F.col("quarter").cast("smallint").alias("quarter"),
        "members",
        "original_amount",
        "latest_amount",
        F.floor((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(86_400_000_000)).cast("int").alias("lag_days"),
        (F.col("original_amount") != F.col("latest_amount")).alias("changed"),
    )


def claims_line_gaps(ledger_rows: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Filings (archive, member, reg_id) with no claims line or more than one.

    Repeated records are copies, so a distinct over the narrow columns removes
    them; lines are then counted with partial sums, so the records of a filing
    that holds much of the ledger never meet in one task.
    """
    base = ledger_rows.select(
        "archive",
        "member",
        "line_no",
        clean_reg_id(F.col("reg_ans")).alias("reg_id"),
        (strip_ws(F.col("cd_conta_contabil")) == F.lit(account)).cast("int").alias("_claims"),
    ).filter(F.col("reg_id").isNotNull() & archive_year(F.col("archive")).isNotNull())
    filing = ["archive", "member", "reg_id"]
    grouped = base.distinct().groupBy(*filing).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_claims").cast("bigint").alias("claims_lines")
    )
    return grouped.filter(F.col("claims_lines") != 1).select(
        "archive",
        "member",
        "reg_id",
        archive_year(F.col("archive")).alias("year"),
        archive_quarter(F.col("archive")).alias("quarter"),
        "lines",
        "claims_lines",
    )


def filing_delays(ledger_rows: DataFrame) -> DataFrame:
    """When each ledger member landed relative to the end of the quarter it reports.

    One row per (archive, member): the period named by the archive, the
    earliest landing time, whole days after the quarter's last day, distinct
    records, and whether the member is a restatement. Members of archives
    whose name stands for no quarter keep NULL period and delay.
    """
    # Record numbers are gathered as bits, 64 to a number, so that a task holds
    # a small part of the records it reads.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line_no").bitwiseAND(63).cast("int"))
    words = ledger_rows.groupBy("archive", "member", F.shiftright("line_no", 6).alias("word")).agg(
        F.min("landed_at").alias("landed_at"), F.bit_or(bit).alias("bits")
    )
    per_member = words.groupBy("archive", "member").agg(
        F.min("landed_at").alias("landed_at"),
        F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).alias("records"),
    )
    year = archive_year(F.col("archive"))
    quarter = archive_quarter(F.col("archive"))
    quarter_end = F.date_sub(F.make_date(year + F.floor(quarter / 4), (quarter % 4) * 3 + 1, F.lit(1)), 1)
    return per_member.select(
        "archive",
        "member",
        year.alias("year"),
        quarter.alias("quarter"),
        "landed_at",
        F.datediff(utc_date(F.col("landed_at")), quarter_end).alias("days_after_quarter"),
        "records",
        F.lower(F.col("member")).contains("_retif_").alias("restatement"),
    )


def account_rollup_gaps(scan: DataFrame) -> DataFrame:
    """Accounts of typed ledger records whose balance is not the sum of their direct sub-accounts.

    A filing is one (archive, member, reg_id); an account that repeats in it
    counts once, with its first record. An account lies below the longest other
    account of its filing that its code starts with. Every code looks for all
    its shorter forms among the filing's accounts, so the join meets one code
    at a time and never a whole filing.
    """
    filing = ["archive", "member", "reg_id"]
    usable = scan.filter(
        F.col("reg_id").isNotNull() & F.col("closing").isNotNull() & F.col("account").rlike("^[0-9]+$")
    )
    accounts = usable.groupBy(*filing, "account").agg(F.min_by("closing", "line_no").alias("closing"))
    # An account without shorter forms is left to the join to drop: a filter
    # here would reach the scan, which then no longer serves both sides.
    sizes = F.when(F.length("account") > 1, F.sequence(F.lit(1), F.length("account") - 1))
    shorter = accounts.select("*", F.explode_outer(sizes).alias("size")).withColumn("above", F.substr("account", F.lit(1), F.col("size")))
    parents = accounts.select(*filing, F.col("account").alias("above"), F.col("closing").alias("balance"))
    nearest = shorter.join(parents, [*filing, "above"]).groupBy(*filing, "account").agg(
        F.max("size").alias("size"), F.max_by("balance", "size").alias("balance"), F.any_value("closing").alias("closing")
    )
    totals = nearest.groupBy(*filing, F.substr("account", F.lit(1), F.col("size")).alias("account")).agg(
        F.any_value("balance").alias("balance"),
        F.count(F.lit(1)).alias("children"),
        F.sum("closing").cast("decimal(38,2)").alias("children_total"),
    )
    return totals.filter(F.col("balance") != F.col("children_total"))


def missing_filings(snapshots: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Registered operators without a ledger record for a quarter, and when they last filed before it.

    A registry snapshot stands for the latest quarter that had ended by then
    (UTC); of several for one quarter the earliest counts. Any record counts as
    a filing, whatever its account or landing time. The quarters an operator
    filed for are a short set, gathered with partial sets, so one that holds
    much of the ledger never meets in one task.
    """
    ended = F.add_months(F.trunc(utc_date(F.col("snapshot_at")), "quarter"), -3)
    times = snapshots.select("snapshot_at").distinct().groupBy(ended.alias("ended")).agg(F.min("snapshot_at").alias("snapshot_at"))
    registered = (
        snapshots.select("snapshot_at", clean_text(F.col("registro_ans")).alias("reg_id"))
        .filter(F.col("reg_id").isNotNull())
        .join(times, "snapshot_at")
        .select("reg_id", period_key(F.year("ended"), F.quarter("ended")).alias("period"))
        .distinct()
    )
    archive = F.col("archive")
    filed = (
        ledger_rows.select(
            clean_reg_id(F.col("reg_ans")).alias("reg_id"), period_key(archive_year(archive), archive_quarter(archive)).alias("filed")
        )
        .filter(F.col("reg_id").isNotNull() & F.col("filed").isNotNull())
        .groupBy("reg_id")
        .agg(F.collect_set("filed").alias("filed"))
    )
    missing = registered.join(filed, "reg_id", "left").filter(~F.coalesce(F.array_contains("filed", F.col("period")), F.lit(False)))
    last = F.array_max(F.filter("filed", lambda p: p < F.col("period")))
    return missing.select("reg_id", "period", last.alias("last")).select(
        F.floor(F.col("period") / 10).cast("smallint").alias("year"),
        (F.col("period") % 10).cast("smallint").alias("quarter"),
        "reg_id",
        F.floor(F.col("last") / 10).cast("smallint").alias("last_year"),
        (F.col("last") % 10).cast("smallint").alias("last_quarter"),
    )
