"""Scoring texts with a word-pair model held in log-frequency Bloom filters.

Counts of word pairs are quantised on a logarithmic scale, and a pair of level
n is put into a filter n times, once per level. A count is read back by asking
for level 1, 2, ... until the answer is no. A pair's probability joins its count
with the frequency of its second word, as if that had been seen a further
``prior`` times after the first word; the prior is the one under which the
training pairs, each left out in turn, are most probable.

Every pair of the corpus is counted. Pairs are dealt by hash to as many filters
as keep each of them small, and texts send their pairs, packed, to the filters
and get sums back. Words above a fixed share of all tokens are known to every
worker; the counts of all others are kept beside the filters of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsbook.llm.workers import map_arrow, sorted_runs, text_bytes
from claimsbook.session import scratch_path

# At most this many words can reach their share of all tokens.
MOST_WORDS = 2_000_000
# Tokens for each filter, and the least number of filters.
FILTER_TOKENS, LEAST_FILTERS = 4_000_000, 32
STEP = 2**0.5  # ratio of neighbouring count levels
PROBES = 6
BITS_PER_ENTRY = 24
PRIORS = 10.0 ** np.arange(0, 12.5, 0.5)
# Tokens counted, and texts scored, together in a worker's memory.
TOKENS_AT_ONCE, TEXTS_AT_ONCE = 1_500_000, 500
END = b" "  # stands for the end of a text; no word holds a space
# Frequencies and counts travel as steps of a logarithmic scale, one byte each.
STEPS_PER_DECADE = 18
RARE = 255  # in place of a frequency: not both words are frequent, so the pair has no part in fitting the prior
FILTER, WORD, REQUEST, TEXT = range(4)  # kinds of rows that meet at a filter, in this order


def word_names(text: bytes) -> np.ndarray:
    """64-bit names of a text's words, A-Z lower-cased, and of its end."""
    from xxhash import xxh3_64_digest

    return np.frombuffer(b"".join(map(xxh3_64_digest, [*text.lower().split(), END])), "<i8")


def packed_log(x: np.ndarray) -> np.ndarray:
    """Positive numbers up to 1e14, or frequencies down to 1e-14, as bytes."""
    return np.clip(np.rint(np.abs(np.log10(x)) * STEPS_PER_DECADE), 0, 254).astype(np.uint8)


def before(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Place of the token before each one, in texts laid end to end; a text starts where it ends."""
    previous = np.arange(len(names)) - 1
    previous[starts] = np.append(starts[1:], len(names)) - 1
    return previous


@dataclass
class Vocabulary:
    """Counts of the frequent words, whose names are sorted, and of the corpus."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    filters: int
    prior: float = 1.0

    def frequency(self, count: np.ndarray) -> np.ndarray:
        """Smoothed frequencies of words with these counts."""
        return (count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))

    def weight(self, count: np.ndarray) -> np.ndarray:
        """log10 of what the prior leaves to each word after any other, and of what it takes from those after it."""
        return np.log10(self.frequency(count)) - np.log10(1 + count / self.prior)

    def look_up(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is frequent, and its count if so."""
        if not len(self.words):
            return np.zeros(len(names), bool), np.zeros(len(names), np.int64)
        at = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
        held = self.words[at] == names
        return held, np.where(held, self.counts[at], 0)

    def pairs(self, first: np.ndarray, second: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter of each pair and its 32-bit name there. Pairs that end in a rare word lie with that word."""
        mixed = first.astype(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + second.astype(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(31)
        place = np.where(frequent, mixed >> np.uint64(32), second.astype(np.uint64) >> np.uint64(32))
        return (place % np.uint64(self.filters)).astype(np.int32), mixed.astype(np.uint32)


def mixed_names(pairs: np.ndarray) -> np.ndarray:
    mixed = (pairs.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def marks(cells: np.ndarray, mixed: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit cell of each pair at a level, and the bits that are set there for it."""
    mixed = (mixed + np.uint64(level * 0xD6E8FEB86659FD93 % (1 << 64))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    bits = np.uint64(1) << (mixed & np.uint64(63))
    for shift in range(6, 6 * PROBES, 6):
        bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    at = (mixed >> np.uint64(6 * PROBES)) * np.uint64(len(cells)) >> np.uint64(64 - 6 * PROBES)
    return at, bits


def filled_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter that holds each pair once for every level that its count reaches."""
    levels = np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64) + 1
    cells = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    mixed = mixed_names(pairs)
    for level in range(1, int(levels.max(initial=0)) + 1):
        np.bitwise_or.at(cells, *marks(cells, mixed[levels >= level], level))
    return cells


def read_levels(cells: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Level of each pair, by repeated membership probes; 0 if the filter does not hold it."""
    found, alive, mixed, level = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), mixed_names(pairs), 0
    while len(alive):
        level += 1
        at, bits = marks(cells, mixed, level)
        held = cells[at] & bits == bits
        alive, mixed = alive[held], mixed[held]
        found[alive] = level
    return found


def counts_of(levels: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the middle of its range, and 0 for level 0."""
    low = np.ceil(STEP ** (levels - 1.0) - 1e-9)
    return np.where(levels > 0, np.sqrt(low * np.maximum(low, np.ceil(STEP**levels - 1e-9) - 1)), 0)


def laid_out(texts: Iterator[bytes], most_tokens: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word names of many texts end to end and where each text starts, in parts of bounded size."""
    held, size = [], 0
    for text in texts:
        held.append(word_names(text))
        size += len(held[-1])
        if size > most_tokens:
            yield np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])


def by_filter(place: np.ndarray, filters: int) -> tuple[np.ndarray, Iterator[tuple[int, slice]]]:
    """An order that sorts by filter, and the filters that occur with their part of it."""
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(filters + 1))
    return order, ((k, slice(ends[k], ends[k + 1])) for k in range(filters) if ends[k] < ends[k + 1])


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its name) and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, _ in laid_out((t for b in batches for t in text_bytes(b.column(0))), TOKENS_AT_ONCE):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(names, return_counts=True))), names=["word", "n"])

    return map_arrow(texts, run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fill_filters(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count all pairs and put them into filters: ``place``, ``bits``, and how probable each prior makes its pairs."""
    shipped = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for names, starts in laid_out((t for b in batches for t in text_bytes(b.column(0))), TOKENS_AT_ONCE):
            frequent, counts = known.look_up(names)
            previous = before(names, starts)
            place, pair = known.pairs(names[previous], names, frequent)
            key, at, n = np.unique(place.astype(np.uint64) << np.uint64(32) | pair, return_index=True, return_counts=True)
            first, second = packed_log(np.maximum(counts[previous[at]], 1)), packed_log(known.frequency(counts[at]))
            second[counts[previous[at]] * counts[at] == 0] = RARE
            _, parts = by_filter(place[at], known.filters)
            rows = [
                (k, key[s].astype("<u4").tobytes(), n[s].astype("<u4").tobytes(), first[s].tobytes(), second[s].tobytes())
                for k, s in parts
            ]
            kinds = [pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names=["place", "pairs", "n", "first", "second"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in sorted_runs(batches, "place", ["pairs", "n", "first", "second"]):
            whole = {c: np.frombuffer(b"".join(run[c]), "<u4" if c in ("pairs", "n") else np.uint8) for c in run if c != "place"}
            pairs, at, where = np.unique(whole["pairs"], return_index=True, return_inverse=True)
            n = np.bincount(where, whole["n"])
            first = 10 ** (whole["first"][at] / STEPS_PER_DECADE)
            second = 10 ** (-(whole["second"][at] / STEPS_PER_DECADE))
            fitted = n * (whole["second"][at] != RARE)
            fit = [float((fitted * np.log10((n - 1 + p * second) / (np.maximum(first, n) - 1 + p))).sum()) for p in PRIORS]
            bits = filled_filter(pairs, n).tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([run["place"][0]], pa.int32()), pa.array([bits], pa.binary()), pa.array([fit], pa.list_(pa.float64()))],
                names=["place", "bits", "fit"],
            )

    counted = map_arrow(texts, count, "place int, pairs binary, n binary, first binary, second binary")
    counted = counted.repartitionById(vocabulary.filters, F.col("place")).sortWithinPartitions("place")
    path = scratch_path(texts.sparkSession, "filters")
    map_arrow(counted, fill, "place int, bits binary, fit array<double>").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def learn_model(docs: DataFrame, text_col: str = "text") -> tuple[Vocabulary, DataFrame]:
    """Count words and pairs over all of ``docs``: what every worker knows, and a table of all the rest.

    The table has a row for each filter of pairs and for each rare word. Null
    texts count as empty: an end and no word.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    path = scratch_path(spark, "words")
    count_words(texts).write.parquet(path)
    table = spark.read.parquet(path)
    tokens, distinct = (int(x or 0) for x in table.agg(F.sum("n"), F.count(F.lit(1))).first())

    often = F.col("n") >= max(1.0, tokens / MOST_WORDS)
    frequent = table.where(often).toArrow().sort_by("word")
    filters = max(LEAST_FILTERS, tokens // FILTER_TOKENS)
    vocabulary = Vocabulary(frequent["word"].to_numpy(), frequent["n"].to_numpy(), tokens, distinct, filters)
    filled = fill_filters(texts, vocabulary)
    fit = filled.select(F.posexplode("fit").alias("prior", "fit")).groupBy("prior").agg(F.sum("fit").alias("fit")).collect()
    vocabulary.prior = float(PRIORS[max(fit, key=lambda r: r.fit).prior]) if fit else 1.0

    place = F.pmod(F.shiftrightunsigned("word", 32), F.lit(filters)).cast("int")
    rare = table.where(~often).select(place.alias("place"), F.lit(WORD).alias("kind"), "word", "n")
    filled = filled.select("place", F.lit(FILTER).alias("kind"), "bits")
    return vocabulary, filled.unionByName(rare, allowMissingColumns=True)


def score_texts(
    docs: DataFrame, vocabulary: Vocabulary, table: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """log10 probability of every whole text.

    ``vocabulary`` and ``table`` come from :func:`learn_model`. Returns per input
    row the id column, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training held), ``train_tokens``, ``base_score`` (by smoothed word
    frequencies alone) and ``score`` (by the pair model). Null texts count as
    empty. Rows are scored one by one, so repeated and null ids are kept.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()
    sums = f"part long, text int, id {id_type}, n_tokens long, known long, base double, score double"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known, part = shipped.value, TaskContext.get().partitionId() << 32
        for whole in batches:
            for low in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch, part = whole.slice(low, TEXTS_AT_ONCE), part + 1
                (names, starts), = laid_out(iter(text_bytes(batch.column(1))), 1 << 62)
                frequent, counts = known.look_up(names)
                base = np.where(frequent, np.log10(known.frequency(counts)), 0)
                score = np.where(frequent, known.weight(counts), 0)
                size = np.diff(np.append(starts, len(names)))
                text = np.repeat(np.arange(len(starts), dtype=np.uint16), size)
                place, pair = known.pairs(names[before(names, starts)], names, frequent)
                worth = packed_log(known.frequency(counts))
                order, parts = by_filter(place, known.filters)
                rows = []
                for k, s in parts:
                    few = order[s]
                    # Frequent second words first; of the others, their names are sent.
                    few = np.concatenate([few[frequent[few]], few[~frequent[few]]])
                    rare = names[few[~frequent[few]]]
                    rows.append((k, text[few].tobytes(), pair[few].astype("<u4").tobytes(), worth[few].tobytes(), rare.tobytes()))
                n = len(starts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "place": pa.array([*(np.arange(n) % known.filters), *(r[0] for r in rows)], pa.int32()),
                        "kind": pa.array([TEXT] * n + [REQUEST] * len(rows), pa.int32()),
                        "part": pa.array([part] * (n + len(rows)), pa.int64()),
                        "text": pa.array([*range(n), *[None] * len(rows)], pa.int32()),
                        "id": pa.concat_arrays([batch.column(0), pa.nulls(len(rows), batch.column(0).type)]),
                        "n_tokens": pa.array([*size, *[None] * len(rows)], pa.int64()),
                        "known": pa.array([*np.add.reduceat(frequent.astype(np.int64), starts), *[None] * len(rows)], pa.int64()),
                        "base": pa.array([*np.add.reduceat(base, starts), *[None] * len(rows)], pa.float64()),
                        "score": pa.array([*np.add.reduceat(score, starts), *[None] * len(rows)], pa.float64()),
                        **{
                            c: pa.array([None] * n + [r[at] for r in rows], pa.binary())
                            for at, c in enumerate(("texts", "pairs", "worth", "words"), 1)
                        },
                    }
                )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        columns = ["part", "text", "id", "n_tokens", "known", "base", "score"]
        place, bits, words, counts = None, None, [], []
        for batch in batches:
            key = batch["place"].to_numpy().astype(np.int64) * 4 + batch["kind"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                now, kind = divmod(int(key[start]), 4)
                if now != place:
                    place, bits, words, counts = now, np.zeros(1, np.uint64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                rows = batch.slice(start, end - start)
                if kind == FILTER:
                    bits = np.frombuffer(rows["bits"][0].as_py(), np.uint64)
                elif kind == WORD:
                    words.append(rows["word"].to_numpy())
                    counts.append(rows["n"].to_numpy())
                elif kind == TEXT:
                    yield rows.select(columns)
                else:
                    if len(words) > 1 or len(words[0]) == 0:
                        order = np.argsort(np.concatenate(words))
                        words, counts = [np.concatenate(words)[order]], [np.concatenate(counts)[order]]
                    listed = Vocabulary(words[0], counts[0], known.tokens, known.distinct, known.filters, known.prior)
                    for row in rows.select(["part", "texts", "pairs", "worth", "words"]).to_pylist():
                        yield sums_of(row, bits, listed).cast(rows.select(columns).schema)

    def sums_of(row: dict, bits: np.ndarray, listed: Vocabulary) -> pa.RecordBatch:
        """What a request adds to each of its texts."""
        text, pairs = np.frombuffer(row["texts"], np.uint16), np.frombuffer(row["pairs"], "<u4")
        frequency = 10 ** -(np.frombuffer(row["worth"], np.uint8) / STEPS_PER_DECADE)
        rare = np.frombuffer(row["words"], np.int64)
        _, counts = listed.look_up(rare)
        ends = slice(len(text) - len(rare), None)
        frequency[ends] = listed.frequency(counts)
        score = np.log10(1 + counts_of(read_levels(bits, pairs)) / (listed.prior * frequency))
        score[ends] += listed.weight(counts)
        found, at = np.unique(text, return_inverse=True)
        held, base = np.zeros(len(text)), np.zeros(len(text))
        held[ends], base[ends] = counts > 0, np.log10(listed.frequency(counts))
        summed = [np.bincount(at, x, len(found)) for x in (held, base, score)]
        none = pa.nulls(len(found))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), row["part"])), pa.array(found.astype(np.int32)), none, none, pa.array(summed[0].astype(np.int64)), *map(pa.array, summed[1:])],
            names=["part", "text", "id", "n_tokens", "known", "base", "score"],
        )

    asked = map_arrow(
        docs.select(id_col, text_col), ask, f"place int, kind int, {sums}, texts binary, pairs binary, worth binary, words binary"
    )
    met = asked.unionByName(table, allowMissingColumns=True).repartitionById(vocabulary.filters, F.col("place")).sortWithinPartitions("place", "kind")
    scored = map_arrow(met, answer, sums).groupBy("part", "text").agg(
        F.max("id").alias("id"), *[F.sum(c).alias(c) for c in ("n_tokens", "known", "base", "score")]
    )
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )
