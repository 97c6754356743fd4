"""Running Arrow functions on the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def ship_subpackage() -> None:
    """Send the subpackage's functions to the workers by value, so that they need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules["claimsbook.llm"])


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with the subpackage shipped by value."""
    ship_subpackage()
    return df.mapInArrow(fn, schema)


def worker_cache(name: str) -> dict:
    """A dict that lives as long as the Python worker.

    Functions shipped by value get fresh module globals in every task, so what
    one task learns for the next is kept on the ``pyarrow`` module instead.
    """
    return pa.__dict__.setdefault("_claimsbook_caches", {}).setdefault(name, {})


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are held as Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def sorted_runs(batches: Iterator[pa.RecordBatch], key: str, columns: list[str]) -> Iterator[dict]:
    """Runs of equal keys in a stream sorted by ``key``, as dicts of NumPy arrays (objects for lists and binary).

    A run is held as a whole, so callers bound the size of a key beforehand.
    """
    import numpy as np

    held: dict | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in [key, *columns]}
        if held is not None:
            cols = {c: np.concatenate([held[c], v]) for c, v in cols.items()}
        k = cols[key]
        cuts = np.flatnonzero(k[1:] != k[:-1]) + 1
        start = 0
        for end in cuts:
            yield {c: v[start:end] for c, v in cols.items()}
            start = end
        held = {c: v[start:] for c, v in cols.items()}
    if held is not None:
        yield held
