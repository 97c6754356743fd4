"""Analytical queries over the loaded expenses and the summary.

``expenses`` has one row per (tax_id, year, quarter); ``summary`` one row
per (legal_name, state). Rankings break ties by their natural key ascending
with NULLs last, so results are deterministic. Table-wide bounds and means
are one-row or one-row-per-period aggregates and are broadcast, which is
safe because their size is bounded by the number of periods, not by the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsbook.functions.numbers import MONEY
from claimsbook.functions.periods import period_key

RANKING_SIZE = 5
ABOVE_MEAN_THRESHOLD = 2
TOTAL = "decimal(38,2)"


def _round_pct(num: Column, den: Column) -> Column:
    """100 * num / den rounded half up to two places; NULL when den is 0 or NULL.

    Narrow operand types leave many fraction digits in the quotient, so the
    final rounding is not preceded by a coarser one.
    """
    hundred = F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(num.try_cast("decimal(20,2)") * hundred, den.try_cast("decimal(20,2)")), 2).try_cast(MONEY)


def _ranked(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """Rank rows by ``order``; with ``n`` only the top n, planned as a top-k sort."""
    if n is not None:
        top = df.orderBy(*order).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def period_bounds(expenses: DataFrame) -> DataFrame:
    """First and last (year, quarter) in the expenses; one row, all NULL when empty."""
    k = period_key(F.col("year"), F.col("quarter"))
    b = expenses.agg(F.min(k).alias("lo"), F.max(k).alias("hi"))
    return b.select(
        (F.col("lo") / 10).cast("smallint").alias("first_year"),
        (F.col("lo") % 10).cast("smallint").alias("first_quarter"),
        (F.col("hi") / 10).cast("smallint").alias("last_year"),
        (F.col("hi") % 10).cast("smallint").alias("last_quarter"),
    )


def _bounds(expenses: DataFrame) -> tuple[Column, Column]:
    """First and last period keys as scalar subqueries, computed once and inlined."""
    k = period_key(F.col("year"), F.col("quarter"))
    return expenses.agg(F.min(k)).scalar(), expenses.agg(F.max(k)).scalar()


def endpoint_rows(expenses: DataFrame) -> DataFrame:
    """Expense rows of the first and the last period only."""
    lo, hi = _bounds(expenses)
    k = period_key(F.col("year"), F.col("quarter"))
    return expenses.filter((k == lo) | (k == hi))


def endpoint_totals(expenses: DataFrame) -> DataFrame:
    """Per (tax_id, legal_name): summed amounts of the first and last period, both > 0."""
    lo, hi = _bounds(expenses)
    k = period_key(F.col("year"), F.col("quarter"))
    rows = expenses.filter((k == lo) | (k == hi))
    zero = F.lit(0).cast(MONEY)
    grouped = rows.groupBy("tax_id", "legal_name").agg(
        F.sum(F.when(k == lo, F.col("amount")).otherwise(zero)).alias("first_amount"),
        F.sum(F.when(k == hi, F.col("amount")).otherwise(zero)).alias("last_amount"),
    )
    kept = grouped.filter((F.col("first_amount") > 0) & (F.col("last_amount") > 0))
    return kept.select(
        "tax_id",
        "legal_name",
        F.col("first_amount").cast(MONEY).alias("first_amount"),
        F.col("last_amount").cast(MONEY).alias("last_amount"),
    )


def growth_top(expenses: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    """The ``n`` operators whose expense grew most, in percent, between first and last period."""
    t = endpoint_totals(expenses).withColumn(
        "growth_pct", _round_pct(F.col("last_amount") - F.col("first_amount"), F.col("first_amount"))
    )
    order = [F.desc("growth_pct"), F.asc("tax_id"), F.asc_nulls_last("legal_name")]
    return _ranked(t, order, n).select("rank", "tax_id", "legal_name", "first_amount", "last_amount", "growth_pct")


def period_means(expenses: DataFrame) -> DataFrame:
    """Row count, total and mean amount per (year, quarter)."""
    g = expenses.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(TOTAL).alias("total")
    )
    return g.select("year", "quarter", "rows", "total", (F.col("total").cast("double") / F.col("rows")).alias("mean"))


def flag_above_mean(expenses: DataFrame) -> DataFrame:
    """Each expense flagged when strictly above its period's mean, compared exactly.

    ``amount * rows > total`` avoids rounding the mean. The per-period
    totals are one row per period, so broadcasting them is bounded.
    """
    per = expenses.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("amount").cast(TOTAL).alias("_total")
    )
    joined = expenses.join(F.broadcast(per), ["year", "quarter"], "inner")
    above = (F.col("amount").cast(TOTAL) * F.col("_rows")) > F.col("_total")
    return joined.select("tax_id", "year", "quarter", "legal_name", "amount", above.alias("above"))


def above_mean_count(flags: DataFrame, threshold: int = ABOVE_MEAN_THRESHOLD) -> DataFrame:
    """Number of (tax_id, legal_name) groups above their period mean in at least ``threshold`` periods."""
    per = flags.groupBy("tax_id", "legal_name").agg(F.count_if(F.col("above")).alias("_n"))
    return per.agg(F.count_if(F.col("_n") >= threshold).alias("operators"))


def state_totals(summary: DataFrame) -> DataFrame:
    """Total and summary-row count per non-blank state, largest first; unlimited."""
    rows = summary.filter(F.col("state").isNotNull() & (F.trim(F.col("state")) != ""))
    g = rows.groupBy("state").agg(F.sum("total").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("operators"))
    return _ranked(g, [F.desc("total"), F.asc("state")], None).select("rank", "state", "total", "operators")


def state_top(summary: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    """The ``n`` states with the largest total and their mean per summary row."""
    t = state_totals(summary).filter(F.col("rank") <= n)
    mean = F.round(F.try_divide(F.col("total").try_cast("decimal(28,2)"), F.col("operators")), 2).try_cast(MONEY)
    return t.select("rank", "state", "total", mean.alias("mean_per_operator"))


def operator_top(summary: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    """The ``n`` summary rows with the largest total; blank states included."""
    order = [F.desc("total"), F.asc_nulls_last("legal_name"), F.asc_nulls_last("state")]
    return _ranked(summary.select("legal_name", "state", "total"), order, n).select("rank", "legal_name", "state", "total")


def global_stats(summary: DataFrame) -> DataFrame:
    """Grand total and mean of summary totals over summary rows; zeros when empty."""
    g = summary.agg(F.sum("total").alias("_s"), F.count("total").alias("_n"))
    return g.select(
        F.coalesce(F.col("_s"), F.lit(0)).cast(TOTAL).alias("total"),
        F.coalesce(F.round(F.try_divide(F.col("_s"), F.col("_n")), 2), F.lit(0)).cast(MONEY).alias("mean"),
    )


def operator_totals(expenses: DataFrame) -> DataFrame:
    """Per tax id: the greatest name by code point and the total over all periods."""
    return expenses.groupBy("tax_id").agg(
        F.max("legal_name").alias("legal_name"), F.sum("amount").cast(TOTAL).alias("total")
    )


def operator_count(expenses: DataFrame) -> DataFrame:
    """Exact number of distinct tax ids; 0 when empty."""
    return expenses.agg(F.count_distinct("tax_id").alias("operators"))


def approx_operator_count(expenses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tax ids, one pass with mergeable partial sketches."""
    return expenses.agg(F.approx_count_distinct("tax_id", rsd).cast("double").alias("operators_estimate"))


def amount_quantiles(expenses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 amount per period with a rank error of 1/accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = expenses.groupBy("year", "quarter").agg(q.alias("_q"))
    return g.select(
        "year",
        "quarter",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"),
        F.col("_q")[2].cast(MONEY).alias("p99"),
    )


def quarter_changes(expenses: DataFrame) -> DataFrame:
    """Each expense against the same operator's immediately preceding calendar quarter.

    The previous quarter is found by an equi-join on the shifted period,
    which shuffles by tax id once and handles gaps exactly.
    """
    cur = expenses.select("tax_id", "year", "quarter", "amount")
    idx = F.col("year").cast("int") * 4 + F.col("quarter").cast("int")
    prev = cur.select(
        "tax_id", (idx + 1).alias("_idx"), F.col("amount").alias("prev_amount")
    )
    joined = cur.withColumn("_idx", idx).join(prev, ["tax_id", "_idx"], "left")
    change = _round_pct(F.col("amount") - F.col("prev_amount"), F.col("prev_amount"))
    return joined.select("tax_id", "year", "quarter", "amount", "prev_amount", change.alias("change_pct"))


def name_changes(expenses: DataFrame) -> DataFrame:
    """Tax ids filed under more than one distinct non-NULL name, with first and last name by period."""
    named = expenses.filter(F.col("legal_name").isNotNull())
    k = period_key(F.col("year"), F.col("quarter"))
    g = named.groupBy("tax_id").agg(
        F.count_distinct("legal_name").alias("names"),
        F.min_by("legal_name", k).alias("first_name"),
        F.max_by("legal_name", k).alias("last_name"),
    )
    return g.filter(F.col("names") > 1)


def dashboard_stats(summary: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    """One record: grand total, mean, the ``n`` largest summary rows and the totals per state.

    The two lists are scalar subqueries over already reduced results: at most
    ``n`` operators and one element per state.
    """
    top = operator_top(summary, n).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "legal_name", "state", "total"))),
            lambda s: F.struct(s["legal_name"].alias("legal_name"), s["state"].alias("state"), s["total"].alias("total")),
        )
    ).scalar()
    states = state_totals(summary).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "state", "total", "operators"))),
            lambda s: F.struct(s["state"].alias("state"), s["total"].alias("total"), s["operators"].alias("operators")),
        )
    ).scalar()
    return global_stats(summary).select("total", "mean", top.alias("top_operators"), states.alias("states"))


def expense_forecast(expenses: DataFrame, quarters: int = 2) -> DataFrame:
    """Forecast each operator's next quarter as the mean of its last ``quarters`` filed amounts.

    The mean of two evens out single high or low filings and still follows a
    trend. The next quarter is the one after the operator's own last filing,
    also for operators that have stopped filing. An operator's history is at
    most one row per quarter.
    """
    k = F.col("year").cast("int") * 4 + F.col("quarter").cast("int") - 1
    history = F.reverse(F.array_sort(F.collect_list(F.struct(k.alias("k"), "amount"))))
    g = expenses.groupBy("tax_id").agg(F.count(F.lit(1)).alias("history"), history.alias("filed"))
    recent = F.transform(F.slice("filed", 1, quarters), lambda x: x["amount"].cast("double"))
    mean = F.aggregate(recent, F.lit(0.0), lambda a, x: a + x) / F.size(recent)
    nxt = F.col("filed")[0]["k"] + 1
    return g.select(
        "tax_id",
        F.floor(nxt / 4).cast("smallint").alias("year"),
        (nxt % 4 + 1).cast("smallint").alias("quarter"),
        "history",
        F.col("filed")[0]["amount"].alias("last_amount"),
        F.round(mean, 2).try_cast(MONEY).alias("forecast"),
    )


def expense_forecast_accuracy(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Mean percentage error of the forecast for each operator's last quarter, per category.

    The last quarter is held out and forecast from the operator's earlier
    ones; ``baseline_mape`` is the error of repeating the latest earlier
    amount. Operators with one quarter, or nothing filed in the last, are not
    scored. Operators without a registered category are a group of their own.
    """
    k = period_key(F.col("year"), F.col("quarter"))
    held = expenses.groupBy("tax_id").agg(F.max(k).alias("held"), F.max_by("amount", k).cast("double").alias("actual"))
    earlier = expenses.join(held.select("tax_id", "held"), "tax_id").where(k < F.col("held")).select(*expenses.columns)
    scored = expense_forecast(earlier).join(held.where("actual > 0"), "tax_id")

    def error(guess: str) -> Column:
        return 100 * F.abs(F.col(guess).cast("double") - F.col("actual")) / F.col("actual")

    return (
        scored.join(operators.select("tax_id", "category"), "tax_id", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("operators"),
            F.avg(error("forecast")).alias("mape"),
            F.avg(error("last_amount")).alias("baseline_mape"),
        )
    )


def reconcile(ledger: DataFrame, published: DataFrame) -> DataFrame:
    """Amounts of the ledgers and of the published expenses side by side, per operator and quarter."""
    key = ["tax_id", "year", "quarter"]
    both = ledger.select(*key, F.col("amount").alias("ledger_amount")).join(
        published.select(*key, F.col("amount").alias("published_amount")), key, "full"
    )
    status = (
        F.when(F.col("published_amount").isNull(), "ledger_only")
        .when(F.col("ledger_amount").isNull(), "published_only")
        .when(F.col("ledger_amount") == F.col("published_amount"), "equal")
        .otherwise("different")
    )
    return both.select(*key, "ledger_amount", "published_amount", status.alias("status"))


def claims_ratio(claims: DataFrame, premiums: DataFrame, categories: DataFrame) -> DataFrame:
    """Claims as a share of premiums per operator and quarter, beside its category's share.

    Operators lacking either amount in a quarter are left out, also of the
    category's sums.
    """
    key = ["tax_id", "year", "quarter"]
    both = claims.select(*key, F.col("amount").alias("claims")).join(
        premiums.select(*key, F.col("amount").alias("premiums")), key
    )
    peers = Window.partitionBy("category", "year", "quarter")

    def share(part: Column, whole: Column) -> Column:
        return part.cast("double") / whole.cast("double")

    return both.join(categories.select("tax_id", "category"), "tax_id", "left").select(
        *key,
        "category",
        "claims",
        "premiums",
        share(F.col("claims"), F.col("premiums")).alias("ratio"),
        share(F.sum("claims").over(peers), F.sum("premiums").over(peers)).alias("category_ratio"),
    )


def operator_share_by_state(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Each operator's share of its state's claims expense per quarter, with its rank in the state.

    The state comes from the operator table by tax id; operators without a
    registered state form a NULL-state group. State totals are an aggregate
    joined back; the rank window spans the operators of one state and
    quarter, which is bounded by the number of operators, not by the data.
    """
    rows = expenses.join(operators.select("tax_id", "state"), "tax_id", "left")
    totals = rows.groupBy(
        F.col("state").alias("_state"), F.col("year").alias("_year"), F.col("quarter").alias("_quarter")
    ).agg(F.sum("amount").cast(TOTAL).alias("state_total"))
    cond = (
        F.col("state").eqNullSafe(F.col("_state"))
        & (F.col("year") == F.col("_year"))
        & (F.col("quarter") == F.col("_quarter"))
    )
    joined = rows.join(totals, cond, "inner")
    # Narrow operand types keep enough fraction digits in the quotient that
    # rounding to four places is not a second rounding.
    share = F.round(F.try_divide(F.col("amount") * F.lit(100), F.col("state_total").try_cast("decimal(28,2)")), 4)
    w = Window.partitionBy("state", "year", "quarter").orderBy(F.desc("amount"), F.asc("tax_id"))
    return joined.select(
        "state",
        "year",
        "quarter",
        "tax_id",
        "legal_name",
        "amount",
        "state_total",
        share.cast("decimal(9,4)").alias("share_pct"),
        F.rank().over(w).cast("int").alias("rank_in_state"),
    )
