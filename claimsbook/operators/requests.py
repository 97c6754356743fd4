"""Answers to the logged read requests, computed for the whole request log at once.

The request log holds listing, detail, history, statistics and search
requests. Each endpoint becomes one join of the requests against the
published tables, so a day of traffic is answered by a few shuffles rather
than one query per request. One tax id draws a large share of lookups, and
many searches ask for the same term, so requests are spread over a fixed
number of parts, each of which meets its own copy of the rows they ask for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsbook.functions.periods import utc_date
from claimsbook.functions.tax_id import digits, pad_tax_id
from claimsbook.functions.text import strip_ws
from claimsbook.operators.firstrow import first_per_key
from claimsbook.operators.ranking import running_max_before, with_positions
from claimsbook.session import scratch_path, ship_to_executors

DEFAULT_PAGE = 1
DEFAULT_PAGE_LIMIT = 10
MAX_PAGE_LIMIT = 100
LOOKUP_ENDPOINTS = ("detail", "expenses")
_INTEGER = r"^[+-]?[0-9]+$"


def _requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    return requests.filter(F.col("endpoint").isin(*endpoints))


def asked_tax_id(requests: DataFrame) -> DataFrame:
    """Requests with the asked tax id padded to 14 digits, never cut (NULL without digits)."""
    return requests.withColumn("asked", pad_tax_id(F.col("cnpj")))


# Parts that the requests for one operator or term are spread over.
PARTS = 16


def _answered(requests: DataFrame, answers: DataFrame, key: list[str]) -> DataFrame:
    """Join requests to the rows they ask for, with the requests of one key spread over several tasks."""
    part = F.pmod(F.xxhash64("request_id"), F.lit(PARTS)).cast("int")
    copies = answers.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return requests.withColumn("_part", part).join(copies, [*key, "_part"], "inner").drop("_part")


def _paging_value(c, default: int):
    s = strip_ws(c)
    return F.when(c.isNull(), F.lit(default)).when(s.rlike(_INTEGER), s.try_cast("int"))


def operator_page(requests: DataFrame, totals: DataFrame, count: DataFrame) -> DataFrame:
    """Each listing request with its page of operators ranked by total, and paging totals.

    Pages are at most 100 rows, so each valid request expands to its
    position range and meets the ranking by an equi-join on position.
    """
    reqs = _requests(requests, "operators").select(
        "request_id",
        _paging_value(F.col("page"), DEFAULT_PAGE).alias("page"),
        _paging_value(F.col("page_limit"), DEFAULT_PAGE_LIMIT).alias("page_limit"),
    )
    valid = reqs.filter((F.col("page") >= 1) & F.col("page_limit").between(1, MAX_PAGE_LIMIT))
    first = (F.col("page").cast("long") - 1) * F.col("page_limit") + 1
    wanted = valid.withColumn(
        "position", F.explode(F.sequence(first, first + F.col("page_limit") - 1))
    )
    ranked = with_positions(totals, [F.desc("total"), F.asc("tax_id")])
    operators = count.select(F.col("operators")).scalar()
    joined = wanted.join(ranked, "position", "inner")
    pages = F.greatest(F.lit(1), F.ceil(operators / F.col("page_limit"))).cast("bigint")
    return joined.select(
        "request_id",
        "position",
        "tax_id",
        "legal_name",
        "total",
        operators.alias("operators"),
        "page",
        "page_limit",
        pages.alias("pages"),
    )


def operator_history(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Each history request with the operator's quarterly expenses, oldest first.

    The sequence number is computed once per tax id (a window bounded by the
    number of periods), then joined to the requests.
    """
    reqs = asked_tax_id(_requests(requests, "expenses")).filter(F.col("asked").isNotNull())
    seq = F.row_number().over(Window.partitionBy("tax_id").orderBy("year", "quarter")).cast("int")
    hist = expenses.select("tax_id", "year", "quarter", "amount").withColumn("seq", seq)
    joined = _answered(reqs.select("request_id", F.col("asked").alias("tax_id")), hist, ["tax_id"])
    return joined.select("request_id", "seq", "year", "quarter", "amount")


def operator_detail(requests: DataFrame, operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Each detail request with the registry record, or the name from the expenses when unregistered.

    The choice is by row presence: a per-tax-id candidate table ranks the
    registry record before the expense name and keeps one per id.
    """
    reg = operators.select(
        "tax_id", "reg_id", "legal_name", "category", "state", F.lit("operators").alias("source"), F.lit(0).alias("_pri")
    )
    exp = expenses.groupBy("tax_id").agg(F.max("legal_name").alias("legal_name")).select(
        "tax_id",
        F.lit(None).cast("string").alias("reg_id"),
        "legal_name",
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("state"),
        F.lit("expenses").alias("source"),
        F.lit(1).alias("_pri"),
    )
    cand = first_per_key(reg.unionByName(exp), ["tax_id"], ["_pri"]).drop("_pri")
    reqs = asked_tax_id(_requests(requests, "detail")).filter(F.col("asked").isNotNull())
    joined = _answered(reqs.select("request_id", F.col("asked").alias("tax_id")), cand, ["tax_id"])
    return joined.select("request_id", "tax_id", "reg_id", "legal_name", "category", "state", "source")


# Lengths of the pieces that operators can be looked up by; the longest one that fits a term finds the fewest.
GRAM_SIZES = (1, 2, 3, 4, 6, 8)
# Tasks that search answers are made in; few bytes go into them and many rows come out.
SEARCH_TASKS = 128


def _grams(text: Column) -> Column:
    """All distinct substrings of ``text`` of the sizes in ``GRAM_SIZES``, as an array column."""
    n = F.length(text)

    def of_length(k: int) -> Column:
        starts = F.when(n >= k, F.sequence(F.lit(1), n - k + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: text.substr(i, F.lit(k)))

    return F.array_distinct(F.concat(*[of_length(k) for k in GRAM_SIZES]))


def _leading_gram(text: Column) -> Column:
    """The longest gram that ``text`` starts with."""
    size = F.lit(GRAM_SIZES[0])
    for k in GRAM_SIZES[1:]:
        size = F.when(F.length(text) >= k, k).otherwise(size)
    return text.substr(F.lit(1), size)


def _tests(term: Column) -> Column:
    """What an operator may meet to match ``term``, as an array of (kind, value)."""

    def test(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    numbers = F.coalesce(digits(term), F.lit(""))
    by_name = F.when(term == "", F.array(test("all", F.lit("")))).otherwise(F.array(test("name", F.lower(term))))
    return F.concat(by_name, F.filter(F.array(test("id", numbers)), lambda t: t["value"] != ""))


def _meets(test: Column) -> Column:
    """Whether the operator of a row (``tax_id``, lower-cased ``name``) meets ``test``."""
    in_name = F.coalesce(F.col("name").contains(test["value"]), F.lit(False))
    in_id = F.coalesce(F.col("tax_id").contains(test["value"]), F.lit(False))
    return F.when(test["kind"] == "name", in_name).when(test["kind"] == "id", in_id).otherwise(F.lit(True))


def search_operators(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Each search request with the operators whose name or tax id matches its term.

    A candidate matches when its lower-cased name contains the lower-cased
    term, or the term has digits and the tax id contains them; a blank term
    matches every operator. Requests for the same term are matched together,
    and both sides are keyed by short grams, so that a term is only tested on
    the operators holding its leading gram. The answers can be as many as
    requests times operators. They are therefore written out where they are
    found and never shuffled: a pair is given by the first test that the
    operator meets, which makes each one unique.
    """
    term = F.coalesce(strip_ws(F.col("term")), F.lit(""))
    asked = (
        _requests(requests, "search")
        .groupBy("request_id")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set(_tests(term))))).alias("tests"))
    )
    block = F.pmod(F.xxhash64("request_id"), F.lit(PARTS))
    alike = asked.groupBy("tests", block.alias("block")).agg(F.collect_list("request_id").alias("request_ids"))
    # Operators are dealt to parts, so that a term that many of them match is answered by many tasks.
    probes = alike.select("tests", "request_ids", F.posexplode("tests").alias("before", "test")).select(
        "*",
        F.col("test.kind").alias("kind"),
        _leading_gram(F.col("test.value")).alias("gram"),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"),
    )

    def tagged(kind: str, grams: Column) -> Column:
        return F.transform(grams, lambda g: F.struct(F.lit(kind).alias("kind"), g.alias("gram")))

    cand = totals.select("tax_id", F.lower(F.col("legal_name")).alias("name"))
    lists = [tagged("name", _grams(F.col("name"))), tagged("id", _grams(F.col("tax_id"))), tagged("all", F.array(F.lit("")))]
    part = F.pmod(F.xxhash64("tax_id"), F.lit(PARTS)).cast("int")
    keys = cand.select("tax_id", "name", part.alias("part"), F.inline(F.concat(*[F.coalesce(k, F.array()) for k in lists])))

    met_before = F.exists(F.slice("tests", F.lit(1), F.col("before")), _meets)
    key = ["kind", "gram", "part"]
    joined = probes.repartition(SEARCH_TASKS, *key).join(keys.repartition(SEARCH_TASKS, *key), key)
    found = joined.filter(_meets(F.col("test")) & ((F.col("before") == 0) | ~met_before))
    return found.select(F.explode("request_ids").alias("request_id"), "tax_id")


def request_lookup_top(requests: DataFrame, expenses: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most looked-up tax ids through detail and history requests, and whether they are known."""
    reqs = asked_tax_id(_requests(requests, *LOOKUP_ENDPOINTS)).filter(F.col("asked").isNotNull())
    counts = reqs.groupBy(F.col("asked").alias("tax_id")).agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.desc("requests"), F.asc("tax_id")).limit(n)
    known = expenses.select("tax_id").join(F.broadcast(top.select("tax_id")), "tax_id", "left_semi").distinct()
    flagged = top.join(known.withColumn("known", F.lit(True)), "tax_id", "left")
    ranked = flagged.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("tax_id"))).cast("int")
    )
    return ranked.select("rank", "tax_id", "requests", F.coalesce(F.col("known"), F.lit(False)).alias("known"))


LATE_AFTER_SECONDS = 3600


def request_daily_usage(requests: DataFrame) -> DataFrame:
    """Per (UTC day, endpoint): requests, distinct asked tax ids and late arrivals.

    A request is late when stamped more than an hour before the latest stamp
    of any request that arrived before it; the running maximum is a
    two-level prefix maximum, not a single-task window.
    """
    base = asked_tax_id(requests).select("request_id", "requested_at", "endpoint", "asked")
    with_prior = running_max_before(base, "request_id", "requested_at", "_prior")
    late = F.col("_prior").isNotNull() & (
        F.unix_micros("requested_at") < F.unix_micros("_prior") - F.lit(LATE_AFTER_SECONDS * 1_000_000)
    )
    day = utc_date(F.col("requested_at"))
    return with_prior.groupBy(day.alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("asked").alias("asked"),
        F.count_if(late).alias("late"),
    )


HEAVY_SHARE = 0.01
LIGHT_SHARE = 0.005
SKETCH_COUNTERS = 2000


def _misra_gries(batches, k: int):
    """Per partition: a Misra-Gries summary of at most ``k`` counters, merged batch by batch.

    Each Arrow batch's exact counts are merged into the summary, which is cut
    back to ``k`` counters by subtracting the (k+1)-th largest, so memory
    stays bounded by ``k`` plus one batch whatever the partition holds.
    """
    counts: dict[str, int] = {}
    n = 0
    for pdf in batches:
        vc = pdf["tax_id"].value_counts()
        n += int(vc.sum())
        for key, c in vc.items():
            counts[key] = counts.get(key, 0) + int(c)
        if len(counts) > k:
            cut = int(np.partition(np.fromiter(counts.values(), dtype="int64"), len(counts) - k - 1)[len(counts) - k - 1])
            counts = {key: c - cut for key, c in counts.items() if c > cut}
    # A row with a NULL id carries the partition's row count even when empty.
    yield pd.DataFrame(
        {
            "tax_id": [None, *counts.keys()],
            "count": np.array([0, *counts.values()], dtype="int64"),
            "n": np.array([n] + [0] * len(counts), dtype="int64"),
        }
    )


def request_heavy_hitters(requests: DataFrame, k: int = SKETCH_COUNTERS) -> DataFrame:
    """Tax ids drawing a large share of lookups, from mergeable Misra-Gries summaries.

    Each partition keeps at most ``k`` counters; summaries are merged by
    summing per id (a distributed aggregate) and one final subtraction of
    the (k+1)-th largest merged counter. Every estimate undercounts by at
    most n / (k + 1), so ids at 1 % or more are reported and ids under
    0.5 % are not when the report threshold is 0.75 %.
    """
    reqs = asked_tax_id(_requests(requests, *LOOKUP_ENDPOINTS)).filter(F.col("asked").isNotNull())
    ids = reqs.select(F.col("asked").alias("tax_id"))
    schema = T.StructType(
        [T.StructField("tax_id", T.StringType()), T.StructField("count", T.LongType()), T.StructField("n", T.LongType())]
    )
    ship_to_executors(_misra_gries)
    # Stored, as they are small and used three times: the log is read once.
    path = scratch_path(requests.sparkSession, "summaries")
    ids.mapInPandas(lambda it: _misra_gries(it, k), schema).write.parquet(path)
    summaries = requests.sparkSession.read.parquet(path)
    per_part = summaries.groupBy("tax_id").agg(F.sum("count").alias("count"))
    n = summaries.agg(F.sum("n")).scalar()
    merged = per_part.filter(F.col("tax_id").isNotNull())
    cut = merged.orderBy(F.desc("count")).offset(k).limit(1).agg(F.coalesce(F.max("count"), F.lit(0))).scalar()
    est = merged.select("tax_id", (F.col("count") - cut).alias("requests_estimate"))
    threshold = n * F.lit((HEAVY_SHARE + LIGHT_SHARE) / 2)
    return est.filter((F.col("requests_estimate") > 0) & (F.col("requests_estimate") >= threshold)).select(
        "tax_id", F.col("requests_estimate").cast("bigint").alias("requests_estimate")
    )


def lookup_bursts(requests: DataFrame, gap: str = "3 hours") -> DataFrame:
    """Lookups of one operator that follow each other in less than ``gap``, as one burst each.

    Returns ``tax_id``, ``started_at``, ``last_at`` and ``requests``. Lookups that
    ask for no digits are ignored.
    """
    asked = asked_tax_id(_requests(requests, *LOOKUP_ENDPOINTS)).filter(F.col("asked").isNotNull())
    # Session windows also join rows that lie exactly their length apart.
    session = F.session_window("requested_at", f"{gap} -1 microseconds")
    return asked.groupBy(F.col("asked").alias("tax_id"), session).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("last_at"), F.count(F.lit(1)).alias("requests")
    ).select("tax_id", "started_at", "last_at", "requests")


def join_bursts(bursts: DataFrame, gap: str = "3 hours") -> DataFrame:
    """Bursts of parts of a log joined to those of the whole."""
    in_order = Window.partitionBy("tax_id").orderBy("started_at", "last_at")
    before = F.max("last_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("started_at") >= before + F.expr(f"INTERVAL {gap}"))
    numbered = bursts.withColumn("_begins", begins.cast("int")).withColumn("_burst", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("tax_id", "_burst").agg(
        F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"), F.sum("requests").alias("requests")
    ).drop("_burst")
