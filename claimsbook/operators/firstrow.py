"""First (or last) row per key in source order.

Deduplication keeps one whole row per key, chosen by an ordering, and never
sums duplicates. It is a hash aggregate with ``min_by``/``max_by``, so each
task pre-aggregates its rows before the shuffle: a hot key that holds a
third of the input still reaches the reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], fn) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    picked = df.groupBy(*keys).agg(fn(F.struct(*[F.col(c) for c in others]), ordering).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the least ``order`` value."""
    return _pick(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` value."""
    return _pick(df, keys, order, F.max_by)
