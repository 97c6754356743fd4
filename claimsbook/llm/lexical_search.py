"""Ranked lexical search with K2-treaps over a grid of terms and documents.

A grid has a row for each term and a column for each document, and a filled
cell holds how much the term adds to the document's score. A K2-treap halves
both sides again and again, keeps only quarters that hold something, and stores
each one's greatest value. A query walks down the paths of all its terms at
once, always into the range of documents that promises most, and stops when no
range can beat the results found. Every task indexes and searches its own
documents, so nothing is exchanged but results.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from claimsbook.llm.workers import map_arrow, text_bytes
from claimsbook.session import scratch_path

# Letters and digits of ASCII, A-Z lower-cased, and all other characters make terms; the rest parts them.
TERM_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
# Long texts are read in pieces of about this many bytes.
PIECE = 1 << 20
# Queries are sent to the workers in blocks of at most this many bytes of text.
BLOCK_BYTES = 4_000_000
# Documents and filled cells of one treap.
MOST_COLUMNS, MOST_CELLS = 1 << 14, 1 << 22
# Ranges of documents that are halved together.
BEAM = 256
# How many of the four quarters are filled, for each way to fill them.
FILLED = np.array([bin(k).count("1") for k in range(16)], np.int64)


def count_terms(text: bytes, rows: dict[bytes, int]) -> tuple[int, Counter]:
    """Number of terms in a text, and how often it holds each of ``rows``."""
    text, total, times, at = text.translate(TERM_BYTES), 0, Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        words = text[at : end if end >= 0 else len(text)].split()
        total += len(words)
        times.update(map(rows.get, words))
        at = end if end >= 0 else len(text)
    times.pop(None, None)
    return total, times


def interleaved(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Z-order: the bits of row and column by turns."""

    def spread(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.uint64)
        for shift in (16, 8, 4, 2, 1):
            x = (x | x << np.uint64(shift)) & np.uint64((1 << 64) // ((1 << shift) + 1))
        return x

    return spread(rows) << np.uint64(1) | spread(columns)


class Treap:
    """K2-treap of the filled cells (row, column, value) of a square grid.

    For each level from the whole grid down: which quarters of a node are
    filled, where its children begin, and its greatest value. Index -1 stands
    for an empty quarter.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = int(max(rows.max(), columns.max())).bit_length()
        codes = interleaved(rows, columns)
        order = np.argsort(codes)
        codes, most = codes[order], values[order]
        self.most = [np.append(most, 0)]
        self.filled, self.first = [], []
        for _ in range(self.height):
            above, quarter = codes >> np.uint64(2), (codes & np.uint64(3)).astype(np.uint8)
            first = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
            codes, most = above[first], np.maximum.reduceat(most, first)
            self.filled.insert(0, np.append(np.bitwise_or.reduceat(np.uint8(1) << quarter, first), np.uint8(0)))
            self.first.insert(0, np.append(first, 0))
            self.most.insert(0, np.append(most, 0))

    def below(self, level: int, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The child of each node in a quarter (twice the row's half plus the column's), -1 if empty."""
        filled = self.filled[level][nodes]
        child = self.first[level][nodes] + FILLED[filled & ((1 << quarter) - 1)]
        return np.where(filled >> quarter & 1, child, -1)

    def best(self, rows: np.ndarray, weights: np.ndarray, least: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``limit`` greatest weighted sums over ``rows``, from ``least`` on, and these sums.

        Greatest first, equal sums by column.
        """
        columns, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        inside = rows < 1 << self.height  # the others hold nothing
        rows, weights = rows[inside], weights[inside]
        # Ranges of columns with their nodes in all rows and their bounds, the most promising first.
        whole = np.zeros((1, len(rows)), np.int64)
        bound = self.most[0][whole] @ weights
        waiting, pushed = [(-int(bound[0]), 0, 0, np.zeros(1, np.int64), whole, bound)], 0
        while waiting and -waiting[0][0] >= least:
            _, _, level, ranges, nodes, bound = heapq.heappop(waiting)
            able = bound >= least
            ranges, nodes = ranges[able], nodes[able]
            if level == self.height:
                columns, sums = np.append(columns, ranges), np.append(sums, bound[able])
                order = np.lexsort((columns, -sums))[:limit]
                columns, sums = columns[order], sums[order]
                least = max(least, int(sums[-1])) if len(sums) == limit else least
                continue
            half = 2 * (rows >> (self.height - level - 1) & 1)
            nodes = np.concatenate([self.below(level, nodes, half), self.below(level, nodes, half + 1)])
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
            bound = self.most[level + 1][nodes] @ weights
            order = np.argsort(-bound, kind="stable")
            for at in range(0, len(order), BEAM):
                few = order[at : at + BEAM]
                if bound[few[0]] < least:
                    break
                pushed += 1
                heapq.heappush(waiting, (-int(bound[few[0]]), pushed, level + 1, ranges[few], nodes[few], bound[few]))
        return columns, sums


def list_array(lists: list, kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    flat = np.fromiter((x for part in lists for x in part), kind.to_pandas_dtype(), int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))


def postings(docs: DataFrame, rows: dict[bytes, int]) -> DataFrame:
    """Term counts of ``id``, ``text`` rows over the vocabulary ``rows``, and sums for each task.

    A document's row has ``size`` (its terms), ``terms`` and ``times``. A task
    adds one row in which ``documents`` is not null: documents with a term,
    their terms in all, and the number of documents that hold each term.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(rows)
    kind = docs.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "documents", "size", "terms", "times"]
        documents, size, holding = 0, 0, Counter()
        for batch in batches:
            counted = [count_terms(t, shipped.value) for t in text_bytes(batch.column(1))]
            documents += sum(n > 0 for n, _ in counted)
            size += sum(n for n, _ in counted)
            for _, times in counted:
                holding.update(times.keys())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.nulls(len(counted), pa.int64()),
                    pa.array([n for n, _ in counted], pa.int64()),
                    list_array([t.keys() for _, t in counted], pa.int32()),
                    list_array([t.values() for _, t in counted], pa.int64()),
                ],
                names=names,
            )
        sums = [pa.nulls(1, to_arrow_type(kind)), pa.array([documents], pa.int64()), pa.array([size], pa.int64())]
        lists = [list_array([holding.keys()], pa.int32()), list_array([holding.values()], pa.int64())]
        yield pa.RecordBatch.from_arrays([*sums, *lists], names=names)

    schema = f"id {kind.simpleString()}, documents long, size long, terms array<int>, times array<long>"
    return map_arrow(docs.select("id", "text"), run, schema)


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents gathered until one treap is full, sorted by id."""
    held, rows, cells = [], 0, 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            held.append(part)
            rows += part.num_rows
            cells += len(part["terms"].flatten())
            if rows >= MOST_COLUMNS or cells >= MOST_CELLS:
                yield pa.Table.from_batches(held).sort_by("id")
                held, rows, cells = [], 0, 0
    if held:
        yield pa.Table.from_batches(held).sort_by("id")


def search_block(docs: DataFrame, queries: list[tuple[object, list[bytes]]], item_type: DataType, limit: int) -> DataFrame:
    """The best documents for each of ``queries`` (name, distinct terms): item, rank, id, score."""
    spark = docs.sparkSession
    rows = {term: k for k, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    path = scratch_path(spark, "postings")
    postings(docs, rows).write.parquet(path)
    stored = spark.read.parquet(path)
    by_task = stored.where("documents IS NOT NULL")
    documents, total = by_task.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    # As many rows as the queries have terms.
    held = by_task.select(F.explode(F.arrays_zip("terms", "times")).alias("t")).groupBy("t.terms").agg(F.sum("t.times"))
    holding = np.zeros(len(rows), np.int64)
    for term, n in held.collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    wanted = [np.array([rows[t] for t in terms], np.int64) for _, terms in queries]
    names = pa.array([name for name, _ in queries], to_arrow_type(item_type))
    shipped = spark.sparkContext.broadcast((weights, wanted))
    schema = f"number long, item {item_type.simpleString()}, id {docs.schema['id'].dataType.simpleString()}, score long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shipped.value
        scores = [np.zeros(limit, np.int64) for _ in wanted]  # the best so far in this task
        for block in in_blocks(batches):
            terms, times = block["terms"].combine_chunks(), block["times"].combine_chunks()
            if not len(terms.flatten()):
                continue
            column = np.repeat(np.arange(len(block)), np.diff(terms.offsets.to_numpy()))
            times = times.flatten().to_numpy()
            length = 10 + 90 * block["size"].to_numpy() * documents // total
            gain = 1_000_000_000 * times // (1000 * times + 8 * length[column])
            treap = Treap(terms.flatten().to_numpy(), column, gain)
            found = []
            for number, of_item in enumerate(wanted):
                columns, sums = treap.best(of_item, weights[of_item], max(1, int(scores[number].min())), limit)
                scores[number] = np.sort(np.append(scores[number], sums))[-limit:]
                found.append((np.full(len(columns), number), columns, sums))
            number, columns, sums = map(np.concatenate, zip(*found))
            ids = pc.take(block["id"].combine_chunks(), pa.array(columns))
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), names.take(pa.array(number)), ids, pa.array(sums)], names=["number", "item", "id", "score"]
            )

    found = map_arrow(stored.where("documents IS NULL"), run, schema)
    best = Window.partitionBy("number").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select("item", "rank", "id", "score")


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Name and distinct terms of all queries that have any, in blocks of bounded size."""
    block, held = [], 0
    for item, text in queries.toLocalIterator():
        terms = sorted(set((text or "").encode().translate(TERM_BYTES).split()))
        if block and held + len(text or "") > BLOCK_BYTES:
            yield block
            block, held = [], 0
        if terms:
            block.append((item, terms))
            held += len(text)
    if block:
        yield block


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    limit: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``limit`` documents that match each query's terms best.

    A term weighs more the fewer documents hold it, and counts for more the
    more often a document repeats it and the shorter the document is. Each of
    a query's terms counts once. Terms are runs of letters, digits and
    characters beyond ASCII, with A-Z lower-cased.

    Returns the item column, ``rank`` (from 1), the id column and ``score``
    (above 0). Equal scores are ranked by id, nulls last. Null texts hold and
    ask for nothing; queries without a match give no row; repeated rows of
    either table count each. Queries are answered in blocks of bounded size,
    each in one pass over the texts.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = queries.schema[item_col].dataType
    schema = f"item {item_type.simpleString()}, rank int, id {docs.schema['id'].dataType.simpleString()}, score long"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in query_blocks(queries.select(item_col, item_text_col)):
        result = result.union(search_block(docs, block, item_type, limit))
    return result.toDF(item_col, "rank", id_col, "score")
