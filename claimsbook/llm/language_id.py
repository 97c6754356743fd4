"""Language identification with bit-sliced Bloom filters over byte n-grams.

Each filter slot holds one bit per language. Looking an n-gram up in its slots
and combining them by AND gives all languages that may contain it; a text's
language is the one that contains most of its n-grams after the expected
false positives are taken off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsbook.llm.workers import few_rows, map_arrow, text_bytes
from claimsbook.session import scratch_path

GRAM_BITS = 20  # n-grams are named by a hash of this many bits
PROBES = 3
SLOTS_PER_GRAM = 16
MASK_BITS = 56  # languages in one mask, a multiple of 8
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
# ASCII signs, digits and white space all count as a gap between words.
GAPS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def grams(text: bytes) -> np.ndarray:
    """Hashed names of the overlapping 4-byte n-grams of a text, lower-cased."""
    data = (b" " + text.decode("utf-8", "replace").lower().encode() + b" ").translate(GAPS)
    if len(data) < 4:
        return np.empty(0, np.uint32)
    words = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    words = words[words != 0x20202020]
    return (words * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``slices[s][slot]`` holds the bits of languages 8s to 8s+7."""

    languages: list[str]
    slices: np.ndarray
    false_rates: np.ndarray

    @staticmethod
    def slots(names: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """The slots of each n-gram, one array per probe; ``size`` is a power of two."""
        for factor in (0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)[:PROBES]:
            mixed = names.astype(np.uint32) * np.uint32(factor)
            yield (mixed ^ (mixed >> np.uint32(15))) & np.uint32(size - 1)

    @classmethod
    def build(cls, languages: list[str], names: np.ndarray, word: np.ndarray, mask: np.ndarray) -> LanguageFilters:
        """Filters from n-grams and their language masks, sized by the fullest language.

        Bit k of a mask of word w stands for language ``w * MASK_BITS + k``.
        """
        fullest = 1
        for w in range(-(-len(languages) // MASK_BITS)):
            own = mask[word == w]
            fullest = max([fullest, *(int((own >> k & 1).sum()) for k in range(MASK_BITS))])
        size = 1 << max(10, (fullest * SLOTS_PER_GRAM - 1).bit_length())
        slices = np.zeros((max(1, -(-len(languages) // 8)), size), np.uint8)
        for s, held in enumerate(slices):
            w, first = divmod(8 * s, MASK_BITS)
            own = word == w
            bits = (mask[own] >> first & 255).astype(np.uint8)
            for at in cls.slots(names[own], size):
                np.bitwise_or.at(held, at, bits)
        fill = np.array([np.mean(slices[k // 8] >> (k % 8) & 1) for k in range(len(languages))])
        return cls(languages, slices, fill**PROBES)

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it contains."""
        if not self.languages or not LETTER.search(text.decode("utf-8", "replace")):
            return UNKNOWN, 0.0
        names = grams(text)
        slots = list(self.slots(names, self.slices.shape[1]))
        counts = []
        for held in self.slices:
            found = held[slots[0]]
            for at in slots[1:]:
                found &= held[at]
            by_mask = np.bincount(found, minlength=256)
            counts += [int(by_mask[np.arange(256) >> k & 1 == 1].sum()) for k in range(8)]
        share = np.array(counts[: len(self.languages)]) / max(1, len(names))
        share = np.clip((share - self.false_rates) / (1 - self.false_rates), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def learn_filters(
    docs: DataFrame, least_share: float = 0.5, least_count: int = 3, lang_col: str = "lang", text_col: str = "text"
) -> LanguageFilters:
    """Filters from all labelled rows of ``docs``; rows without a label are left out.

    An n-gram belongs to each language in which it is at least ``least_share``
    times as frequent as in the language where it is most frequent, if it
    occurs ``least_count`` times there. The executors fold the languages of each
    n-gram into a mask, so at most 2^20 rows for every 56 languages reach the
    driver, whatever the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, n in held.items():
                names = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(names), pa.string()), pa.array(names.astype(np.int32)), pa.array(n[names])],
                    names=["lang", "gram", "n"],
                )
            held.clear()

        for batch in few_rows(batches):
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                if lang not in held and len(held) >= 16:  # bounds the worker's memory
                    yield from flush()
                n = held.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                np.add.at(n, grams(text), 1)
        yield from flush()

    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col))
    spark = docs.sparkSession
    path = scratch_path(spark, "ngram-counts")
    counts = map_arrow(labelled, count, "lang string, gram int, n long")
    counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)

    totals = sorted(map(tuple, counts.groupBy("lang").agg(F.sum("n")).collect()))
    places = [(lang, total, k // MASK_BITS, 1 << k % MASK_BITS) for k, (lang, total) in enumerate(totals)]
    known = spark.createDataFrame(places, "lang string, total long, word int, bit long")
    rated = counts.join(F.broadcast(known), "lang").withColumn("rate", F.col("n") / F.col("total"))
    most = rated.groupBy("gram").agg(F.max("rate").alias("most"))
    own = rated.join(most, "gram").where((F.col("rate") >= least_share * F.col("most")) & (F.col("n") >= least_count))
    masks = own.groupBy("gram", "word").agg(F.bit_or("bit").alias("mask")).toArrow()
    return LanguageFilters.build([lang for lang, _ in totals], *(masks[c].to_numpy() for c in ("gram", "word", "mask")))


def identify_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_columns: bool = False,
) -> DataFrame:
    """Language of every whole text: the id column, ``lang_pred`` and ``score``.

    With ``keep_columns`` all columns of ``docs`` come before these two; any
    that bear their names are replaced.

    ``score`` (0 to 1) is the share of the text's n-grams that the language
    contains. Null texts and texts without a letter give ``und`` and 0, as do
    filters that learned no language. Ties go to the language that sorts first.
    Every input row gives one row; without ``keep_columns`` only the id and the
    text are read.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(filters)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")] if keep_columns else [id_col]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).alias("text_read"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = [shipped.value.predict(t) for t in text_bytes(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                names=[*kept, "lang_pred", "score"],
            )

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return map_arrow(rows, run, ", ".join([*kinds, "lang_pred string", "score double"]))


def fold(id_col: str, folds: int) -> Column:
    """Stable fold of a row, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))
