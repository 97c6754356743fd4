"""Near duplicates by SimHash fingerprints and Burkhard-Keller trees.

A fingerprint has a bit for each majority among the hashes of a text's
shingles, so similar texts differ in few bits. In a Burkhard-Keller tree the
children of a node are keyed by their distance to it, and a search for
neighbours within a radius follows only the edges that can lead to one.

No tree holds all fingerprints. Two that differ in at most r bits agree on some
two of r + 2 parts, so every choice of two parts makes shards of those that
agree on them. The first level of a shard's tree is cut into tables: each
subtree is built where the fingerprints that may have a neighbour in it meet it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsbook.llm.workers import map_arrow, text_bytes
from claimsbook.operators.components import connected_components
from claimsbook.session import scratch_path

SEED = 42
# Long texts are read in pieces of this many bytes.
PIECE = 1 << 20
# A shard of more fingerprints is dealt to several trees of about this size.
TREE_SIZE = 1 << 15
# Pairs of a fingerprint and a node that are looked at together.
MOST_PAIRS = 1 << 22


def shingle_runs(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """The text's word shingles in order, piece by piece; a shorter text is one shingle."""
    held: list[bytes] = []
    rest, whole = b"", True
    for at in range(0, len(text), PIECE):
        piece = rest + text[at : at + PIECE].lower()
        words, rest = piece.split(), b""
        if at + PIECE < len(text) and not piece[-1:].isspace():
            rest = words.pop()
        held += words
        if len(held) >= size:
            yield map(b" ".join, zip(*(held[k:] for k in range(size))))
            held, whole = held[len(held) - size + 1 :], False
    if held and whole:
        yield iter([b" ".join(held)])


def fingerprint(text: bytes, size: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' XXH64 values; 0 without words."""
    from xxhash import xxh64_digest

    ones, total = np.zeros(64, np.int64), 0
    for shingles in shingle_runs(text, size):
        hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``id`` and ``print`` (a signed long) of every row of ``id``, ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, size) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])

    return map_arrow(docs.select("id", "text"), run, "id long, print long")


class Forest:
    """One Burkhard-Keller tree for each value of ``tree``, built level by level for all of them at once."""

    def __init__(self, tree: np.ndarray, prints: np.ndarray):
        self.prints = prints
        pending, slots, children, nodes = np.arange(len(prints)), tree, [], []
        while len(pending):
            # The first of those that want the same place takes it; the others go below it.
            taken, first, want = np.unique(slots, return_index=True, return_inverse=True)
            children.append(taken)
            nodes.append(pending[first])
            above = pending[first][want]
            below = np.ones(len(pending), bool)
            below[first] = False
            pending, above = pending[below], above[below]
            slots = above * 65 + np.bitwise_count(prints[pending] ^ prints[above])
        self.trees, self.roots = (children.pop(0), nodes.pop(0)) if nodes else (tree, pending)
        places = np.concatenate([np.empty(0, np.int64), *children])
        order = np.argsort(places)
        self.places, self.nodes = places[order], np.concatenate([np.empty(0, np.int64), *nodes])[order]

    def near(self, tree: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (index into ``prints``, index of a member of its tree) that differ in at most ``radius`` bits."""
        at = np.minimum(np.searchsorted(self.trees, tree), len(self.trees) - 1)
        query = np.flatnonzero(self.trees[at] == tree) if len(self.trees) else at[:0]
        node = self.roots[at[query]]
        while len(query):
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            close = distance <= radius
            yield query[close], node[close]
            low = np.searchsorted(self.places, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.places, node * 65 + np.minimum(distance + radius, 64), "right")
            edges = high - low
            query = np.repeat(query, edges)
            node = self.nodes[np.repeat(high - np.cumsum(edges), edges) + np.arange(len(query))]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connect ``a`` with ``b`` pair by pair; the least index of each component is its members' label."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_pairs = low < high
        if not open_pairs.any():
            return label
        a, b = a[open_pairs], b[open_pairs]
        np.minimum.at(label, high[open_pairs], low[open_pairs])
        while (label[label] != label).any():
            label = label[label]


def whole_tasks(batches: Iterator[pa.RecordBatch], least_rows: int = 1 << 16) -> Iterator[list[np.ndarray]]:
    """Columns of a stream sorted by its first one, cut only where that changes."""
    held = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns)]
        cut = np.searchsorted(held[0], held[0][-1]) if len(held[0]) >= least_rows else 0
        if cut:
            yield [c[:cut] for c in held]
            held = [c[cut:] for c in held]
    if held is not None:
        yield held


def shards(prints: DataFrame, radius: int) -> DataFrame:
    """Deal distinct fingerprints to search tasks: ``task``, ``print`` and whether it is a ``member`` of the task's tree."""
    parts = [(1 << 64 * (k + 1) // (radius + 2)) - (1 << 64 * k // (radius + 2)) for k in range(radius + 2)]
    masks = [a | b for a, b in combinations(parts, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    agreed = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])
    keys = prints.select("print", F.explode(agreed).alias("shard"))
    path = scratch_path(prints.sparkSession, "shards")
    sizes = keys.groupBy("shard").agg(F.count(F.lit(1)).alias("size"), F.min("print").alias("root"))
    sizes.where("size > 1").write.parquet(path)
    # A pair meets in the subtree of the one that is farther from the root.
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("root")))
    trees = F.ceil(F.col("size") / TREE_SIZE).cast("int")
    return (
        keys.join(prints.sparkSession.read.parquet(path), "shard")
        .select("shard", "print", distance.alias("edge"), trees.alias("trees"), F.pmod(F.xxhash64("print"), trees).alias("own"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("farther"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
        .select(
            F.xxhash64("shard", F.col("edge") + F.col("farther"), "tree").alias("task"),
            "print",
            ((F.col("farther") == 0) & (F.col("tree") == F.col("own"))).alias("member"),
        )
    )


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits of each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, value, member in whole_tasks(batches):
            names, code = np.unique(value, return_inverse=True)
            label = np.arange(len(names))
            trees, member = np.unique(task, return_inverse=True)[1], np.flatnonzero(member)
            forest = Forest(trees[member], value[member])
            # As many searches at once as could at most visit a bounded number of nodes.
            visits = np.cumsum(np.bincount(trees[member], minlength=trees[-1] + 1)[trees]) // MOST_PAIRS
            for few in np.split(np.arange(len(value)), np.flatnonzero(np.diff(visits)) + 1):
                for query, node in forest.near(trees[few], value[few], radius):
                    label = join_labels(label, code[few[query]], code[member[node]])
            linked = np.flatnonzero(label != np.arange(len(names)))
            yield pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[label[linked]])], names=["a", "b"])

    return map_arrow(shards(prints, radius).repartition("task").sortWithinPartitions("task"), run, "a long, b long")


def group_by_fingerprint(
    docs: DataFrame, radius: int = 3, words_per_shingle: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Shingles keep their repeats; A-Z are lower-cased and white space is one
    space. Null texts and texts without words have fingerprint zero, which is
    linked like any other.

    Returns per input row the id column (an integer), ``fingerprint`` (16 hexadecimal
    digits) and ``component_id`` (the smallest id reachable over links, itself
    included). A row without an id gets the component of its text; rows with
    equal ids stay apart. Other columns are not read; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    fingerprints(texts, words_per_shingle).write.parquet(path)
    signed = spark.read.parquet(path)

    # Many documents may share a fingerprint; they meet its component slot by slot.
    slot = F.pmod(F.xxhash64("id"), F.lit(64)).cast("int")
    path = scratch_path(spark, "distinct-fingerprints")
    signed.groupBy("print").agg(F.min("id").alias("first_id"), F.collect_set(slot).alias("slots")).write.parquet(path)
    distinct = spark.read.parquet(path)

    found = connected_components(links(distinct.select("print"), radius))
    linked = distinct.join(found, F.col("print") == F.col("node")).select("print", "first_id", "component")
    least = linked.groupBy("component").agg(F.min("first_id").alias("least_id"))
    component = distinct.join(linked.join(least, "component").select("print", "least_id"), "print", "left").select(
        "print", F.explode("slots").alias("slot"), F.coalesce("least_id", "first_id").alias("component_id")
    )
    return (
        signed.withColumn("slot", slot)
        .join(component, ["print", "slot"])
        .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
    )
