"""Removing long byte strings that occur more than once, by a distributed suffix sort.

Sorting every suffix of a corpus would move each byte hundreds of times. Here
only suffixes at positions that their own content picks are sorted: equal
strings pick equal positions, so every repeat of ``length`` bytes shares such a
suffix. Suffixes whose first bytes are unique are dropped by a count, and equal
surroundings are kept once. The rest are sorted by a distributed merge sort:
each task sorts its part and sends it front-coded, as the length of the prefix
shared with the string before plus what follows it, and loser trees merge the
runs without comparing a known prefix again. The prefixes shared by neighbours
then tell, together with what precedes each suffix, which strings repeat.
Only suffixes with equal first halves can share such a string, so a hash of that
half deals them to parts, and the order of one part against another is not needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsbook.llm.workers import few_rows, map_arrow, text_bytes
from claimsbook.session import scratch_path

GRAM = 16  # bytes whose hash decides whether a position is picked
ODD = np.uint64(0xD6E8FEB86659FD93)
ODD_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
BYTE_NAMES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
PART_SUFFIXES = 5000  # suffixes merged at a time, a few megabytes of text
MERGE_TASKS = 20_000  # at most so many tasks merge parts, one part after another
STRETCH = 1 << 22  # windows of a text that are looked at together; each takes some 80 bytes


def mix(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    names = (names ^ (names >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return names ^ (names >> np.uint64(31))


class Hashes:
    """64-bit names of any substrings of a text, from running sums over its bytes."""

    def __init__(self, text: bytes):
        n = len(text)
        powers = np.full(n + 1, ODD)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.inverse = np.full(n + 1, ODD_INVERSE)
        self.inverse[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_NAMES[np.frombuffer(text, np.uint8)] * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def picked(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Hashes]:
    """Picked positions, and the first and last window that each stands for.

    A window is a string of ``length`` bytes, named by its start. It is stood
    for by the place, in its first half, of the least hashed gram; so equal
    windows are stood for at equal distances.
    """
    n, half = len(text), length // 2
    hashes = Hashes(text)
    start = np.arange(n - GRAM + 1)
    # The hash in the high bits and the place in the low ones: the least value
    # of a stretch tells its own place, and of equal grams the first counts.
    least = (hashes.of(start, start + GRAM) & np.uint64(0xFFFFFFFF << 32)) | start.astype(np.uint64)
    width = 1
    while width * 2 <= half:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < half:
        least = np.minimum(least[: width - half], least[half - width :])
    at = (least[: n - length + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    last = np.concatenate([first[1:] - 1, [len(at) - 1]])
    return at[first], first, last, hashes


def picked_by_stretch(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Place, first and last window, and names of first half and block, of the picked suffixes.

    Long texts are handled in stretches. What a window picks depends on its
    bytes alone, so a stretch's border only splits the windows of one suffix.
    """
    for start in range(0, len(text) - length + 1, STRETCH):
        at, first, last, hashes = picked(text[start : start + STRETCH + length - 1], length)
        block = hashes.of(first, last + length) + ((at - first) * length + last - first).astype(np.uint64) * ODD
        yield at + start, first + start, last + start, hashes.of(at, at + length // 2), mix(block)


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes already."""
    n = min(len(a), len(b))
    x, y = a[known:n], b[known:n]
    if x == y:
        return n
    return n - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8


def front_code(keys: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Shared prefix lengths, what follows them, and the lengths of that, for sorted strings."""
    shared, rest, before = [], [], b""
    for key in keys:
        n = shared_prefix(before, key, 0)
        shared.append(n)
        rest.append(key[n:])
        before = key
    return shared, b"".join(rest), [len(r) for r in rest]


class Run:
    """A front-coded run, decoded string by string."""

    def __init__(self, shared: list[int], rest: bytes, sizes: list[int], number: int):
        self.shared, self.rest, self.sizes, self.number = shared, rest, sizes, number
        self.place, self.read, self.key = -1, 0, b""
        self.known = 0  # bytes shared with the string that was merged last
        self.advance()

    def advance(self) -> None:
        self.place += 1
        if self.place == len(self.sizes):
            self.key = None
            return
        n, size = self.shared[self.place], self.sizes[self.place]
        self.key = self.key[:n] + self.rest[self.read : self.read + size]
        self.read += size
        self.known = n


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded runs with a loser tree: (run, place, bytes shared with the one before, string).

    Every run knows how much its head shares with the string merged last. Of
    two heads, the one that shares more comes first; only if both share the
    same are bytes compared, and only those after it.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = runs + [None] * (size - len(runs))

    def play(a: Run | None, b: Run | None) -> tuple[Run | None, Run | None]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if b is None or b.key is None:
            return a, b
        if a is None or a.key is None:
            return b, a
        if a.known != b.known:
            return (a, b) if a.known > b.known else (b, a)
        n = shared_prefix(a.key, b.key, a.known)
        if a.key[n : n + 1] <= b.key[n : n + 1]:
            b.known = n
            return a, b
        a.known = n
        return b, a

    for run in runs:
        if run is not None:
            run.known = 0
    losers: list[Run | None] = [None] * size
    level = runs
    at = size
    while len(level) > 1:
        at //= 2
        games = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[at : at + len(games)] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    place = {id(run): size + i for i, run in enumerate(runs) if run is not None}
    winner = level[0]
    while winner is not None and winner.key is not None:
        yield winner.number, winner.place, winner.known, winner.key
        node = place[id(winner)]
        winner.advance()
        while node > 1:
            node //= 2
            winner, losers[node] = play(winner, losers[node])


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes. Strings do not cross documents, may repeat
    within one and may overlap, and are judged on the input as it is.

    Returns per input row the id column, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` (lower-case hex digest of the
    remaining bytes), ``removed_spans`` (their start and end bytes) and
    ``kept_bytes`` (what remains; a cut may fall within a character). Null texts
    count as empty. Repeated rows repeat each other's text, so all of it goes.
    Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A name for each row that also holds where ids repeat or are null.
    texts = texts.withColumn("row", F.xxhash64("id", "text"))

    def store(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    # Suffixes that share their first half with another one, anywhere.
    suffixes = store(pick_suffixes(texts, length), "suffixes")
    seeds = store(suffixes.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"), "seeds")
    suffixes = store(suffixes.join(seeds, "seed"), "repeated")

    # A block is a suffix with all the windows it stands for. Equal blocks
    # repeat as a whole; different blocks with equal first halves are sorted.
    blocks = store(
        suffixes.groupBy("seed", "block").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "at", "first", "last")).alias("one")
        ),
        "blocks",
    )
    mixed = store(blocks.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "mixed")
    compared = blocks.join(mixed, "seed").select("seed", "block", "one.*", "kinds")

    # Texts without a repeated first half are done; only the others move on.
    wanted = compared.groupBy("row").agg(F.collect_list(F.struct("seed", "block", "at", "first", "last", "kinds")).alias("wanted"))
    touched = suffixes.select("row").distinct().join(wanted, "row", "left").withColumn("touched", F.lit(1))
    path = scratch_path(spark, "texts")
    dealt = (
        texts.join(touched, "row", "left")
        .select(
            "id",
            "row",
            F.octet_length("text").cast("long").alias("n_bytes"),
            "text",
            F.when(F.col("touched").isNull(), F.sha2("text", 256)).alias("sha"),
            "wanted",
            F.coalesce("touched", F.lit(0)).alias("touched"),
        )
    )
    dealt.write.partitionBy("touched").parquet(path, compression="zstd")
    texts = spark.read.schema(dealt.schema).parquet(path)  # an empty table leaves no file to take it from

    repeated = blocks.where("copies > 1").select(
        "seed", "block", F.lit(0).alias("start"), (F.col("one.last") - F.col("one.first")).cast("int").alias("end")
    )
    repeated = store(repeated.union(sorted_repeats(texts.where("touched = 1"), length)), "repeats")
    spans = (
        suffixes.join(repeated, ["seed", "block"])
        .select("row", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end") + length).alias("end"))
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed_spans array<struct<start:int,end:int>>, kept_bytes binary"
    cut = map_arrow(texts.where("touched = 1").select("id", "row", "text").join(spans, "row", "left").select("id", "text", "spans"), cut_spans, columns)
    whole = texts.where("touched = 0").select(
        F.col("id").alias(id_col),
        "n_bytes",
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.col("sha").alias("kept_sha256"),
        F.array().cast("array<struct<start:int,end:int>>").alias("removed_spans"),
        F.col("text").cast("binary").alias("kept_bytes"),
    )
    return whole.union(cut)


def pick_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Picked suffixes: row, place ``at``, windows ``first`` to ``last``, and names of its first half and its block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            parts = []
            for k, text in enumerate(text_bytes(batch.column(1))):
                parts += [(np.full(len(found[0]), k), *found) for found in picked_by_stretch(text, length)]
            if parts:
                k, at, first, last, seed, block = map(np.concatenate, zip(*parts))
                numbers = [pa.array(x.astype(np.int32)) for x in (at, first, last)]
                names = [pa.array(x.view(np.int64)) for x in (seed, block)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(k)), *numbers, *names], names=["row", "at", "first", "last", "seed", "block"]
                )

    return map_arrow(texts.select("row", "text"), run, "row long, at int, first int, last int, seed long, block long")


def sorted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Sort the wanted suffixes and find windows that different blocks share: seed, block, ``start`` and ``end``.

    The two count from the block's first window, and ``end`` is included.
    """
    spark = texts.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort key of each wanted suffix: what follows, then what precedes it, backwards."""
        for batch in few_rows(batches):
            rows = []
            for text, wanted in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
                for w in wanted or ():
                    at, first = w["at"], w["first"]
                    after, before = text[at : at + length], text[first:at][::-1]
                    rows.append((w["seed"], w["block"], after + before, len(after), at - w["last"], w["kinds"]))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64())
                names = ["seed", "block", "key", "after", "nearest", "kinds"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    columns = "seed long, block long, key binary, after int, nearest int, kinds long"
    path = scratch_path(spark, "keys")
    map_arrow(texts.where("wanted IS NOT NULL").select("text", "wanted"), cut, columns).write.parquet(path)
    keys = spark.read.parquet(path)

    # Suffixes that share their first half stay together, unless they fill whole
    # parts; then their blocks are dealt over as many parts as they fill.
    parts = max(1, -(-keys.count() // PART_SUFFIXES))
    filled = F.ceil(F.col("kinds") / PART_SUFFIXES)
    together = F.when(filled > 1, F.xxhash64("seed", F.pmod("block", filled))).otherwise(F.col("seed"))
    dealt = keys.select(F.pmod(together, F.lit(parts)).alias("part"), "key", "seed", "block", "after", "nearest", (filled > 1).alias("split"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort a batch and send it as one front-coded run per part."""
        for batch in batches:
            part, key = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            order = sorted(range(len(key)), key=lambda i: (part[i], key[i]))
            rows = []
            for number, group in groupby(order, key=part.__getitem__):
                own = list(group)
                shared, rest, sizes = front_code([key[i] for i in own])
                info = {name: batch.column(name).take(pa.array(own)).to_pylist() for name in ("seed", "block", "after", "nearest", "split")}
                rows.append(dict(part=number, shared=shared, rest=rest, sizes=sizes, **info))
            yield pa.RecordBatch.from_pylist(rows, schema=RUN_TYPE)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the runs of each part, which follow one another."""
        runs = (run for batch in batches for run in batch.to_pylist())
        for _, own in groupby(runs, key=itemgetter("part")):
            yield from compare_part(list(own), length)

    runs = map_arrow(dealt, send, RUN_COLUMNS).repartition(min(parts, MERGE_TASKS), "part").sortWithinPartitions("part")
    found = map_arrow(runs, merge, "seed long, block long, start int, end int, window long")
    path = scratch_path(spark, "found")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    # Windows of suffixes that fill whole parts are matched across the parts.
    open_ = found.where("window IS NOT NULL")
    again = open_.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("window")
    across = open_.where("block IS NOT NULL").join(again, "window")
    return found.where("window IS NULL").select("seed", "block", "start", "end").union(across.select("seed", "block", "start", "end"))


RUN_COLUMNS = (
    "part long, shared array<int>, rest binary, sizes array<int>, seed array<long>, block array<long>, after array<int>, nearest array<int>, "
    "split array<boolean>"
)
RUN_TYPE = pa.schema(
    [("part", pa.int64()), ("shared", pa.list_(pa.int32())), ("rest", pa.binary()), ("sizes", pa.list_(pa.int32()))]
    + [("seed", pa.list_(pa.int64())), ("block", pa.list_(pa.int64())), ("after", pa.list_(pa.int32())), ("nearest", pa.list_(pa.int32()))]
    + [("split", pa.list_(pa.bool_()))]
)


def compare_part(runs: list[dict], length: int) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one part and report the windows that its blocks share.

    A window at distance d before a suffix repeats if another suffix shares the
    next length - d bytes and the d bytes before. Neighbours' shared prefixes
    give classes of the first; hashes of the second are compared within them.
    """
    half = length // 2
    merged = list(merge_runs([Run(r["shared"], r["rest"], r["sizes"], k) for k, r in enumerate(runs)]))
    n = len(merged)

    def column(name: str) -> np.ndarray:
        return np.array([runs[k][name][i] for k, i, _, _ in merged], np.int64)

    seed, block, after, nearest = map(column, ("seed", "block", "after", "nearest"))
    # As merged, on whole keys: a suffix at a text's end may lie between two that
    # share more than its own bytes, and must not part them.
    shared = np.array([s for _, _, s, _ in merged])
    furthest = np.array([len(key) for *_, key in merged]) - after
    # Names of the bytes before each suffix, for every distance, and of the windows' whole strings.
    before = np.zeros((n, half), np.uint64)
    edge = column("split").astype(bool)
    windows = np.zeros((n, half), np.uint64) if edge.any() else None
    for i, (_, _, _, key) in enumerate(merged):
        far = int(furthest[i])
        hashes = Hashes(key[after[i] :][::-1] + key[: after[i]] if edge[i] else key[after[i] :])
        d = np.arange(far + 1)
        if edge[i]:
            ends = np.minimum(far - d + length, len(key))
            windows[i, : far + 1] = hashes.of(far - d, ends)
            before[i, : far + 1] = hashes.of(far - d, np.full(far + 1, far))
        else:
            before[i, : far + 1] = hashes.sums[d]
    repeats = np.zeros((n, half), bool)
    for d in range(half):
        own = np.flatnonzero((nearest <= d) & (d <= furthest))
        if len(own) < 2:
            continue
        classes = np.cumsum(shared < length - d)[own].astype(np.uint64)
        _, which, times = np.unique(mix(before[own, d] * ODD + classes), return_inverse=True, return_counts=True)
        repeats[own[times[which] > 1], d] = True

    rows: list[tuple] = []
    for i in range(n):
        d = np.flatnonzero(repeats[i])
        if len(d):  # runs of neighbouring distances, as windows from the block's first
            cuts = np.flatnonzero(np.diff(d) > 1)
            for low, high in zip(np.concatenate([[0], cuts + 1]), np.concatenate([cuts, [len(d) - 1]])):
                rows.append((seed[i], block[i], furthest[i] - d[high], furthest[i] - d[low], None))
    if rows:
        yield report(rows)
    if windows is not None:
        own = (np.arange(half) >= nearest[:, None]) & (np.arange(half) <= furthest[:, None]) & edge[:, None]
        # Each window once from this part, with its block only where that is still open.
        i, d = np.nonzero(own & ~repeats)
        place = (furthest[i] - d).astype(np.int32)
        done = np.unique(windows[own & repeats])
        nothing = pa.nulls(len(done))
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(seed[i]), nothing.cast(pa.int64())]),
                pa.concat_arrays([pa.array(block[i]), nothing.cast(pa.int64())]),
                pa.concat_arrays([pa.array(place), nothing.cast(pa.int32())]),
                pa.concat_arrays([pa.array(place), nothing.cast(pa.int32())]),
                pa.array(np.concatenate([windows[i, d], done]).view(np.int64)),
            ],
            names=["seed", "block", "start", "end", "window"],
        )


def report(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["seed", "block", "start", "end", "window"])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping spans, cut them out and return what is left, with its digest."""
    from hashlib import sha256

    for batch in few_rows(batches):
        rows = []
        for text, spans in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
            joined: list[list[int]] = []
            for s in sorted((s["start"], s["end"]) for s in spans or ()):
                if joined and s[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], s[1])
                else:
                    joined.append(list(s))
            starts, ends = [0, *(end for _, end in joined)], [*(start for start, _ in joined), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(starts, ends))
            removed = [{"start": a, "end": b} for a, b in joined]
            rows.append((len(text), len(text) - len(kept), len(joined), sha256(kept).hexdigest(), removed, kept))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span), pa.binary())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "removed_spans", "kept_bytes"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[batch.schema.names[0], *names])
