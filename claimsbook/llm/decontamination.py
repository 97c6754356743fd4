"""Finding benchmark passages in documents by the q-gram lemma.

Texts within k edits of each other share all but q * k of their q-grams, and
the shared ones lie on neighbouring diagonals. Shared q-grams are counted in
overlapping bands of diagonals; regions that reach the lemma's bound are
aligned within the band. Items too short for that are looked up word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from claimsbook.llm.workers import map_arrow

Q = 12
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# A block of items is sent to the workers at a time; this bounds its size.
BLOCK_CHARS = 4_000_000
# A q-gram that an item repeats more often does not tell where in the item it lies.
MOST_REPEATS = 8
# Characters of text that a repetitive item is aligned with at a time.
STRETCH = 1 << 16
# A word or a single other character.
WORD = re.compile(r"\w+|[^\w\s]")


def normalised(text: str) -> str:
    """Lower case, with runs of white space as one space."""
    return " ".join(text.lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def gram_names(points: np.ndarray) -> np.ndarray:
    """64-bit names of the overlapping q-grams."""
    if len(points) < Q:
        return np.empty(0, np.uint64)
    names, width = points.astype(np.uint64) + np.uint64(1), 1
    one = names * FACTOR
    one ^= one >> np.uint64(32)
    parts, names = {1: one}, one
    while width * 2 <= Q:  # a name of twice the width from two neighbours
        names = (names[:-width] * FACTOR) ^ (names[width:] + (names[:-width] >> np.uint64(31)))
        width *= 2
        parts[width] = names
    at, whole = 0, None
    for width in sorted(parts, reverse=True):
        if at + width <= Q:
            part = parts[width][at : at + len(points) - Q + 1]
            whole = part if whole is None else (whole * FACTOR) ^ (part + (whole >> np.uint64(31)))
            at += width
    return whole


def repeats(names: np.ndarray) -> np.ndarray:
    """How often each element occurs in the array."""
    _, code, times = np.unique(names, return_inverse=True, return_counts=True)
    return times[code]


def edits_within(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Fewest edits between ``item`` and any part of ``text``: (edits, start, end), or None above ``most``.

    Rows are the item's characters; a start is carried along with each cell.
    """
    columns = np.arange(len(text) + 1)
    cost, start = np.zeros(len(text) + 1, np.int64), columns.copy()
    for row, c in enumerate(item, 1):
        diagonal = cost[:-1] + (text != c)
        above = cost[1:] + 1
        best = np.concatenate([[row], np.minimum(diagonal, above)])
        begun = np.concatenate([[0], np.where(diagonal <= above, start[:-1], start[1:])])
        # Insertions run along the row: take the best cell so far, one edit a step.
        run = best - columns
        source = np.maximum.accumulate(np.where(run == np.minimum.accumulate(run), columns, 0))
        cost, start = run[source] + columns, begun[source]
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return (int(cost[end]), int(start[end]), end) if cost[end] <= most else None


def edits_near(item: np.ndarray, text: np.ndarray, low: int, width: int, most: int) -> tuple[int, int, int] | None:
    """As :func:`edits_within`, for alignments that stay on the ``width`` diagonals from ``low`` on.

    Row after row the band moves one character on, so a long item costs its
    length times the width. Beyond the text's ends lie characters that equal none.
    """
    whole = np.full(len(item) + width, 0xFFFFFFFF, np.uint32)
    begin, end = max(low, 0), min(low + len(whole), len(text))
    whole[begin - low : max(begin, end) - low] = text[begin : max(begin, end)]
    steps = np.arange(width, dtype=np.int32)
    cost, start = np.zeros(width, np.int32), steps + np.int32(low)
    for row, c in enumerate(item):
        diagonal = cost + (whole[row : row + width] != c)
        above = np.append(cost[1:] + 1, np.int32(1 << 30))
        best, begun = np.minimum(diagonal, above), np.where(diagonal <= above, start, np.append(start[1:], start[-1]))
        run = best - steps
        source = np.maximum.accumulate(np.where(run == np.minimum.accumulate(run), steps, 0))
        cost, start = run[source] + steps, begun[source]
        if cost.min() > most:
            return None
    at = int(cost.argmin())
    return int(cost[at]), max(int(start[at]), 0), min(low + len(item) + at, len(text))


class ShortItems:
    """Items that must occur unchanged, between word boundaries."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids: dict[str, list[int]] = {}
        self.sizes: dict[str, set[int]] = {}  # of the items that begin with a word
        for i, text in items:
            self.ids.setdefault(text, []).append(i)
            self.sizes.setdefault(WORD.match(text).group() if WORD.match(text) else text[0], set()).add(len(text))

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Items found in a normalised text: (item id, start, end, 0), each item's first place once."""
        seen = set()
        for word in WORD.finditer(text) if self.ids else ():
            start = word.start()
            for size in sorted(self.sizes.get(word.group(), ())):
                end, item = start + size, text[start : start + size]
                if item not in self.ids or item in seen or re.match(r"\w\w", text[end - 1 : end + 1]):
                    continue
                seen.add(item)
                for i in self.ids[item]:
                    yield i, start, end, 0


class Passages:
    """The q-grams of a block of benchmark items, ready for lookup; items below ``least_chars`` are found only unchanged."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, least_chars: int):
        least_chars = max(least_chars, Q)
        self.short = ShortItems([(i, t) for i, t in items if len(t) < least_chars])
        items = [(i, t) for i, t in items if len(t) >= least_chars]
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        self.points = [code_points(t) for t in self.texts]
        sizes = np.array([len(p) for p in self.points], np.int64)
        # The lemma needs a positive bound, which limits the edits of short items.
        self.edits = np.minimum((sizes * edit_share).astype(int), (sizes - Q) // Q)
        self.needed = sizes - Q + 1 - Q * self.edits
        names = [gram_names(p) for p in self.points]
        grams = np.concatenate([np.empty(0, np.uint64), *names])
        item = np.repeat(np.arange(len(items)), np.array([len(n) for n in names], np.int64))
        place = np.concatenate([np.empty(0, np.int64), *[np.arange(len(n)) for n in names]])
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[grams >> np.uint64(42)] = True
        # Q-grams that an item repeats a lot count as found wherever the others are.
        vague = np.concatenate([np.empty(0, bool), *[repeats(n) > MOST_REPEATS for n in names]])
        self.least = self.needed - np.bincount(item[vague], minlength=len(items))
        self.repetitive = [(k, np.unique(names[k])) for k in np.flatnonzero(self.least < 1)]
        clear = np.flatnonzero(~vague & (self.least[item] > 0))
        order = clear[np.argsort(grams[clear], kind="stable")]
        self.grams, self.item, self.place = grams[order], item[order], place[order]

    def search_repetitive(self, text: str, points: np.ndarray, names: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Items made of a few q-grams, aligned wherever the text holds enough of those close together."""
        for k, grams in self.repetitive:
            hits, span = at[np.isin(names[at], grams)], len(self.points[k]) + int(self.edits[k])
            dense = np.flatnonzero(hits[self.needed[k] - 1 :] - hits[: max(0, len(hits) - self.needed[k] + 1)] < span)
            found, done = None, -1
            for first in hits[dense]:
                if first < done or (found and found[0] == 0):
                    continue
                low, done = max(0, int(first) - span), int(first) + STRETCH
                exact = text.find(self.texts[k], low, done + span)
                region = (0, exact - low, exact - low + len(self.texts[k])) if exact >= 0 else None
                region = region or edits_within(self.points[k], points[low : done + span], int(self.edits[k]))
                if region and (found is None or region[0] < found[0]):
                    found = (region[0], low + region[1], low + region[2])
            if found:
                yield self.ids[k], found[1], found[2], found[0]

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Items found in a normalised text: (item id, start, end, edits), each item's best region once."""
        yield from self.short.search(text)
        points = code_points(text)
        names = gram_names(points)
        at = np.flatnonzero(self.maybe[names >> np.uint64(42)])
        yield from self.search_repetitive(text, points, names, at)
        first, last = (np.searchsorted(self.grams, names[at], side) for side in ("left", "right"))
        times = last - first
        if not times.any():
            return
        at = np.repeat(at, times)
        hit = np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(at))
        item, diagonal = self.item[hit], at - self.place[hit] + (1 << 20)
        # Bands twice as wide as the drift that the edits allow, each begun
        # halfway through the one before: one of them holds the whole region.
        width = self.edits[item] + 1
        band = np.concatenate([diagonal // width, diagonal // width - 1])
        key = np.stack([np.concatenate([item, item]), band])
        # A q-gram of the item counts once in a band, however often the text repeats it.
        key = np.unique(np.vstack([key, np.tile(self.place[hit], 2)]), axis=1)[:2]
        regions, counts = np.unique(key, axis=1, return_counts=True)
        best: dict[int, tuple[int, int, int]] = {}
        # The fullest bands first: later ones only need to be followed while they could be better.
        order = np.argsort(-counts, kind="stable")
        for (k, b), n in zip(regions.T[order], counts[order]):
            if n < self.least[k] or best.get(k, (1,))[0] == 0:
                continue
            w = int(self.edits[k]) + 1
            low = max(0, int(b) * w - (1 << 20) - w)
            high = int(b) * w - (1 << 20) + 3 * w + len(self.points[k])
            exact = text.find(self.texts[k], low, high)
            if exact >= 0:
                best[k] = (0, exact, exact + len(self.texts[k]))
                continue
            found = edits_near(self.points[k], points, (int(b) - 1) * w - (1 << 20), 4 * w, min(w, best.get(k, (w,))[0]) - 1)
            if found:
                best[k] = found
        for k, (edits, start, end) in sorted(best.items()):
            yield self.ids[k], start, end, edits


def blocks(benchmark: DataFrame, edit_share: float, least_chars: int, item_col: str, text_col: str) -> Iterator[Passages]:
    """The benchmark's searchable items in blocks of bounded size."""
    block, held = [], 0
    for item, text in benchmark.select(item_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        text = normalised(text)
        if not text:
            continue
        if block and held + len(text) > BLOCK_CHARS:
            yield Passages(block, edit_share, least_chars)
            block, held = [], 0
        block.append((item, text))
        held += len(text)
    if block:
        yield Passages(block, edit_share, least_chars)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.05,
    least_chars: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items that whole documents contain, up to an edit budget.

    Returns one row per document and item: the id column, the item column,
    ``start`` and ``end`` (characters of the document's normalised text) and
    ``edits`` (at most ``edit_share`` of the item's length). Texts are compared
    in lower case with white space evened out. Items of fewer than
    ``least_chars`` characters are found only unchanged and as whole words;
    null texts hold and match nothing; equal items are each reported. Documents
    without a passage give no row. The benchmark is searched in blocks of
    bounded size, each in one pass over the documents.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema[item_col].dataType
    id_kind, item_kind, item_arrow = docs.schema[id_col].dataType.simpleString(), item_type.simpleString(), to_arrow_type(item_type)
    schema = f"`{id_col}` {id_kind}, `{item_col}` {item_kind}, start int, end int, edits int"
    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, text_col)

    def search(passages: Passages) -> DataFrame:
        shipped = spark.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = enumerate(batch.column(1).to_pylist())
                rows = [(k, *found) for k, text in texts for found in shipped.value.search(normalised(text))]
                at, *columns = zip(*rows) if rows else [()] * 5
                kinds = [item_arrow, pa.int32(), pa.int32(), pa.int32()]
                ids = batch.column(0).take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, columns, kinds)], names=[id_col, item_col, "start", "end", "edits"]
                )

        return map_arrow(texts, run, schema)

    found = spark.createDataFrame([], schema)
    for passages in blocks(benchmark, edit_share, least_chars, item_col, item_text_col):
        found = found.union(search(passages))
    return found


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.05,
    least_chars: int = 40,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Passages are found as by :func:`find_passages`; rows are filtered where
    they are read, without an exchange. Null texts stay.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    at = docs.columns.index(text_col)
    for passages in blocks(benchmark, edit_share, least_chars, item_col, item_text_col):
        shipped = docs.sparkSession.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(at).to_pylist()
                clean = [next(shipped.value.search(normalised(t or "")), None) is None for t in texts]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = map_arrow(docs, run, schema)
    return docs
