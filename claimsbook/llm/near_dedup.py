"""Near duplicates by MinHash bands, odd sketches and full comparison.

A document is its set of distinct word shingles. MinHash samples of the set are
cut into bands, and documents that share a band are candidates. The samples are
also folded into a parity bitmap, an odd sketch: the population count of two
sketches' XOR estimates a high similarity closely, so only close candidates
form families. Within a family pairs are compared on their full sets, and the
links found join documents into components.

A large group of candidates is first compared with a few of its own members.
What these connect needs no further comparison with each other, so a template
shared by very many documents takes work in proportion to them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsbook.llm.workers import map_arrow, sorted_runs, text_bytes
from claimsbook.operators.components import connected_components
from claimsbook.session import scratch_path

# Bands miss at most about this share of the links right at the threshold.
MISSED = 1e-6
# Longer bands give fewer false candidates but take more samples; this bounds them.
MOST_SAMPLES = 288
SKETCH_BITS = 1024
# The sketch's estimate varies by about 0.025; candidates this far below the
# threshold are still compared in full.
MARGIN = 0.12
# Members of a group, and shingles of their sets, that are compared within one
# task; larger groups are compared block by block.
BLOCK = 256
BLOCK_SHINGLES = 1 << 20
HUBS = 8  # members of a large group that all others are compared with first


def banding(threshold: float) -> tuple[int, int]:
    """Number of bands and samples in each, the longest bands that find links at ``threshold``."""
    best = None
    for rows in range(1, 9):
        passed = 1 - min(threshold, 0.999) ** rows
        bands = math.ceil(math.log(MISSED) / math.log(passed))
        if best is None or bands * rows <= MOST_SAMPLES:
            best = bands, rows
    return best


def sampling(samples: int) -> np.ndarray:
    """Fixed draws for the sampling functions: a factor and a shift for each."""
    return np.random.default_rng(7).integers(0, 1 << 32, (2, samples), np.uint32) | np.uint32(1)


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit names of a text's word shingles, A-Z lower-cased."""
    from xxhash import xxh3_64_digest

    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    names = np.frombuffer(b"".join(map(xxh3_64_digest, words)), "<u8")
    n = min(words_per_shingle, len(names))
    mixed = np.full(len(names) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + names[k : len(names) - n + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def min_hashes(shingles: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """The least value of each of the sampling functions over the set."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    factor, shift = functions
    least = np.full(len(factor), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 256):
        # Two multiplied halves: one alone would tie the functions' orders together.
        values = low[at : at + 256, None] * factor + (high[at : at + 256, None] ^ shift) * factor[::-1]
        np.minimum(least, values.min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """Parity bitmap: each sample flips the bit that it and its function's number hash to."""
    mixed = (samples.astype(np.uint64) << np.uint64(16) | np.arange(len(samples), dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    flips = np.bincount((mixed >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits(flips & 1).tobytes()


def estimated_similarity(different_bits: np.ndarray, samples: int) -> np.ndarray:
    """Jaccard similarity from the number of bits in which two odd sketches of so many samples differ."""
    rest = np.maximum(1 - 2 * different_bits / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * samples) * np.log(rest)


def signatures(docs: DataFrame, words_per_shingle: int, threshold: float) -> DataFrame:
    """Per document: id, n_shingles, a digest of its set (null if empty), its bands and its odd sketch."""
    bands, length = banding(threshold)
    functions = sampling(bands * length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            rows = []
            for text in text_bytes(batch.column(1)):
                shingles = shingle_set(text, words_per_shingle)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                samples = min_hashes(shingles, functions)
                mixed = np.arange(bands, dtype=np.uint32)
                for k in range(length):
                    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B) + samples[k::length]
                rows.append((len(shingles), xxh3_128_digest(shingles.tobytes()), mixed.tobytes(), odd_sketch(samples)))
            sizes, digests, banded, sketches = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(banded, pa.binary()),
                    pa.array(sketches, pa.binary()),
                ],
                names=["id", "n_shingles", "digest", "bands", "sketch"],
            )

    return map_arrow(docs.select("id", "text"), run, "id long, n_shingles long, digest binary, bands binary, sketch binary")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back, so that it is worked out once."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def blocks_needed() -> Column:
    """Blocks for a group, from its members and their weight."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("weight") / BLOCK_SHINGLES)).alias("blocks")


def around_hubs(crowd: DataFrame) -> DataFrame:
    """Tasks that compare a few members of each large group, drawn by hash, with a slice of the group."""
    draws = [F.min(F.struct(F.xxhash64("id", F.lit(k)), "id"))["id"] for k in range(HUBS)]
    hubs = crowd.groupBy("group", "blocks").agg(F.array_distinct(F.array(*draws)).alias("hubs"))
    hubs = hubs.select("group", F.explode("hubs").alias("id"), "blocks")
    hubs = hubs.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    others = crowd.withColumn("part", F.pmod(F.xxhash64("id"), "blocks"))
    task = F.xxhash64("group", "part").alias("task")
    return hubs.select("id", F.lit(0).cast("long").alias("block"), task).union(
        others.select("id", F.lit(1).cast("long").alias("block"), task)
    )


def in_blocks(crowd: DataFrame, threshold: float) -> DataFrame:
    """Deal members of large groups to tasks of one or two blocks: ``id``, ``block``, ``task``.

    Blocks hold sets of similar size. Two blocks meet unless their sizes are
    too far apart for ``threshold``, or both hold ``settled`` members, which
    are known to be connected.
    """
    width = max(-math.log(threshold), 0.01) * (1 + 1e-6)
    crowd = crowd.withColumn("kind", F.floor(F.log("size") / width) * 2 + F.col("settled").cast("int"))
    parts = crowd.groupBy("group", "kind").agg(blocks_needed())
    parts = stored(parts.groupBy("group").agg(F.collect_list(F.struct("kind", "blocks")).alias("parts")), "parts")
    meets = "abs(p.kind div 2 - kind div 2) <= 1 AND NOT (p.kind % 2 = 1 AND kind % 2 = 1)"
    number = "transform(sequence(0L, p.blocks - 1), b -> shiftleft(p.kind, 32) + b)"
    return (
        crowd.drop("blocks")
        .join(parts, "group")
        .withColumn("own", F.expr("filter(parts, p -> p.kind = kind)[0].blocks"))
        .withColumn("block", F.expr("shiftleft(kind, 32) + pmod(xxhash64(id), own)"))
        .withColumn("other", F.explode(F.expr(f"flatten(transform(filter(parts, p -> {meets}), p -> {number}))")))
        .select("id", "block", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("task"))
    )


def links_in_groups(members: DataFrame, threshold: float, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (``a``, ``b``) that connect all linked members of each group.

    ``members`` has ``id``, ``group``, ``size`` (shingles of the set) and
    ``weight`` (shingles that a task must hold for it). ``compare`` takes rows
    of ``id``, ``block`` and ``task`` and returns links between members of a
    task; in a task of two blocks only those across them.
    """
    groups = members.groupBy("group").agg(blocks_needed(), F.count(F.lit(1)).alias("members"))
    groups = stored(groups.where("members > 1").drop("members"), "groups")
    small = members.join(groups.where("blocks = 1"), "group")
    small = small.select("id", F.lit(0).cast("long").alias("block"), F.xxhash64("group").alias("task"))
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return compare(small)

    crowd = stored(members.join(large, "group"), "crowd")
    first = stored(compare(around_hubs(crowd)), "first-links")
    known = connected_components(first).withColumnRenamed("node", "id")
    crowd = stored(crowd.join(known, "id", "left"), "crowd")
    # Most members of a group are usually in one component by now.
    main = stored(crowd.groupBy("group").agg(F.mode("component").alias("main")), "main")
    crowd = crowd.join(main, "group").withColumn("settled", F.coalesce(F.col("component") == F.col("main"), F.lit(False)))
    return first.union(compare(small.union(in_blocks(crowd, threshold))))


def spanning_links(ids: np.ndarray, block: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what all links of a task connect, at most one fewer than there are members.

    ``linked(i, j)`` tells which of the members j are linked with i. In a task
    of two blocks only pairs across them count, as each block has a task too.
    """
    label, found = np.arange(len(ids)), []
    across = block.min() != block.max()
    for i in range(len(ids) - 1):
        j = np.arange(i + 1, len(ids))
        j = j[(label[j] != label[i]) & ~(across & (block[j] == block[i]))]
        j = j[linked(i, j)] if len(j) else j
        for k in j[np.unique(label[j], return_index=True)[1]]:
            found.append((int(ids[i]), int(ids[k])))
            label[label == label[k]] = label[i]
    return found


def link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def shared_bands(signed: DataFrame) -> DataFrame:
    """Sets that share a band with another one: ``id`` and ``group``, once for each such band.

    Every set has dozens of bands, and most are its own. So all are dealt out
    by value just once, with nothing but the id, and only shared ones go on.
    """
    value = F.split(F.regexp_replace(F.hex("bands"), "(.{8})(?=.)", "$1 "), " ")
    keys = signed.select("id", F.posexplode(value).alias("band", "value"))
    keys = keys.select("id", F.xxhash64("band", "value").alias("group"))
    members = F.count(F.lit(1)).over(Window.partitionBy("group"))
    return keys.withColumn("members", members).where("members > 1").drop("members")


def candidates(signed: DataFrame, threshold: float) -> DataFrame:
    """Links between sets that share a band and whose sketches are close.

    Not every such pair is returned, but enough to connect all of them.
    """
    samples = math.prod(banding(threshold))
    shared = stored(shared_bands(signed), "shared-bands")
    sketches = signed.select("id", "n_shingles", "sketch").join(shared.select("id").distinct(), "id")
    sketches = stored(sketches, "sketches")
    members = shared.join(sketches.select("id", F.col("n_shingles").alias("size"), F.lit(0).alias("weight")), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in sorted_runs(batches, "task", ["id", "block", "n_shingles", "sketch"]):
            n, size = len(r["id"]), r["n_shingles"]
            sketch = np.frombuffer(b"".join(r["sketch"]), np.uint64).reshape(n, -1)

            def close(i: int, j: np.ndarray) -> np.ndarray:
                near = np.minimum(size[i], size[j]) >= threshold * np.maximum(size[i], size[j]) - 1e-9
                different = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1)
                return near & (estimated_similarity(different, samples) >= threshold - MARGIN)

            found = spanning_links(r["id"], r["block"], close)
            if found:
                yield link_batch(found)

    def compare(dealt: DataFrame) -> DataFrame:
        rows = dealt.join(sketches, "id")
        return map_arrow(rows.repartition("task").sortWithinPartitions("task"), run, "a long, b long")

    return links_in_groups(members, threshold, compare)


def shared_counts(sets: list[np.ndarray], split: int = 0) -> np.ndarray:
    """How many elements each pair of sets shares; with ``split``, each of the first ``split`` sets with each other one."""
    names, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # Elements of one set only are shared by no pair.
    place = np.cumsum(times > 1) - 1
    several = times[code] > 1
    owner, code = owner[several], place[code[several]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    width = 8192
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        own = slice(*np.searchsorted(code, (low, low + width)))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[own], code[own] - low] = 1
        if split:
            shared[:split, split:] += held[:split] @ held[split:].T
        else:
            shared += held @ held.T
    return shared


def confirmed(families: DataFrame, docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links between members of a family whose full sets share at least ``percent`` per cent of their union.

    ``families`` has ``id``, ``group`` and ``size``. Pairs are compared, and links
    returned, as far as they can connect more than the others do.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingle_set(t, words_per_shingle).tobytes() for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "shingles"])

    texts = docs.join(families.select("id"), "id", "left_semi").select("id", "text")
    shingles = stored(map_arrow(texts, sets, "id long, shingles binary"), "shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in sorted_runs(batches, "task", ["id", "block", "shingles"]):
            if len(r["id"]) < 2:
                continue
            # In order of blocks, a task of two compares the first with the second.
            order = np.argsort(r["block"], kind="stable")
            r = {c: v[order] for c, v in r.items()}
            members = [np.frombuffer(x, np.uint64) for x in r["shingles"]]
            split = int(np.count_nonzero(r["block"] == r["block"][0])) % len(members)
            size, shared = np.array([len(m) for m in members]), shared_counts(members, split)

            def alike(i: int, j: np.ndarray) -> np.ndarray:
                return 100 * shared[i, j] >= percent * (size[i] + size[j] - shared[i, j])

            found = spanning_links(r["id"], r["block"], alike)
            if found:
                yield link_batch(found)

    def compare(dealt: DataFrame) -> DataFrame:
        rows = dealt.join(shingles, "id")
        return map_arrow(rows.repartition("task").sortWithinPartitions("task"), run, "a long, b long")

    return links_in_groups(families.withColumn("weight", F.col("size")), percent / 100, compare)


def group_near_copies(
    docs: DataFrame, percent: int = 85, words_per_shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents linked by near-equal texts.

    Two documents are linked if their shingle sets share at least ``percent``
    per cent of their union; the sets are compared in full. A text with fewer
    words than a shingle is one shingle; null texts and texts without words
    are linked with nothing.

    Returns per input row the id column (integers, unique), ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether that is its own). Rows with a null id are left out.
    Other columns are not read; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    signed = stored(signatures(docs, words_per_shingle, percent / 100), "signatures")

    # Equal sets are one class, which its smallest id stands for. A class may
    # hold much of the corpus, so its rows meet it slot by slot.
    slot = F.pmod(F.xxhash64("id"), F.lit(64)).cast("int")
    classes = (
        signed.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.collect_set(slot).alias("slots"))
    )
    classes = stored(classes, "classes")

    firsts = signed.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    # Candidates fall into families, and each family is compared in full: sets
    # travel once for their family instead of once for every candidate pair.
    families = connected_components(candidates(firsts, percent / 100))
    families = families.select(F.col("node").alias("id"), F.col("component").alias("group"))
    families = stored(families.join(signed.select("id", F.col("n_shingles").alias("size")), "id"), "families")
    found = connected_components(confirmed(families, docs, words_per_shingle, percent))

    component = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.explode("slots").alias("slot"), F.coalesce("component", "first_id").alias("component")
    )
    return (
        signed.select("id", "n_shingles", "digest", slot.alias("slot"))
        .join(component, ["digest", "slot"], "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
