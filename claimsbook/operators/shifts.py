"""Lasting level shifts in an operator's expenses: the best cut of its series into level stretches."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsbook.session import ship_to_executors

LEAST_STRETCH = 4
STRETCH_COST = 0.25
TIE = 1e-9


def best_cut(x: list[float], least: int = LEAST_STRETCH, price: float = STRETCH_COST) -> list[int]:
    """Where each stretch but the first begins, in the cheapest cut of ``x``.

    A cut costs the squared distances of all values from the mean of their
    stretch, and ``price`` for each stretch of ``least`` values or more. Of cuts
    that cost the same, the one with fewer stretches and then the earlier first
    differing shift is taken.
    """
    if len(x) < 2 * least:
        return []
    centre = sum(x) / len(x)
    sums = [0.0, *accumulate(v - centre for v in x)]
    squares = [0.0, *accumulate((v - centre) ** 2 for v in x)]
    # The best cut of each prefix: cost, stretches, shifts.
    best: list[tuple[float, int, list[int]] | None] = [(0.0, 0, [])] + [None] * len(x)
    for end in range(least, len(x) + 1):
        for start in range(end - least + 1):
            if best[start] is None:
                continue
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, stretches, shifts = best[start]
            found = (cost + spread + price, stretches + 1, [*shifts, start] if start else [])
            held = best[end]
            if held is None or found[0] < held[0] - TIE or (found[0] <= held[0] + TIE and found[1:] < held[1:]):
                best[end] = found
    return best[len(x)][2]


def _shifts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for tax_id, series in zip(frame["tax_id"], frame["series"]):
            x = [math.log(p["amount"]) for p in series]
            cuts = best_cut(x)
            levels = [math.exp(sum(x[a:b]) / (b - a)) for a, b in zip([0, *cuts], [*cuts, len(x)])]
            for at, before, after in zip(cuts, levels, levels[1:]):
                rows.append((tax_id, series[at]["year"], series[at]["quarter"], before, after))
        yield pd.DataFrame(rows, columns=["tax_id", "year", "quarter", "level_before", "level_after"])


def level_shifts(expenses: DataFrame) -> DataFrame:
    """The quarters in which an operator's expense moved to a lastingly other level.

    A series holds an operator's positive amounts by quarter, at most one for
    each, so it is short however large the table.
    """
    ship_to_executors(_shifts)
    point = F.struct("year", "quarter", F.col("amount").cast("double").alias("amount"))
    series = expenses.filter(F.col("amount") > 0).groupBy("tax_id").agg(F.sort_array(F.collect_list(point)).alias("series"))
    long_enough = series.filter(F.size("series") >= 2 * LEAST_STRETCH)
    return long_enough.mapInPandas(
        _shifts, "tax_id string, year smallint, quarter smallint, level_before double, level_after double"
    )
