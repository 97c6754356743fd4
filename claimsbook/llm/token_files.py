"""Token-id files: Parquet list columns in ascending document order.

Ids are stored as one list per document with dictionary or delta encoding.
Row groups are kept small and carry page indexes, so a reader can take the
counts alone, or the ids of a few documents, without reading the rest.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsbook.llm.workers import map_arrow, text_bytes, worker_cache

# Words a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 900_000
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10


class WordIds(dict):
    """Ids of a text's space-separated pieces, as int32 bytes.

    The vocabulary drops white space and never joins across it, so each piece
    can be encoded on its own and is encoded once. Pieces of plain letters go
    straight to the merge model; any other piece takes the whole tokenizer.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        # Latin letters up to U+017F: their lower case does not depend on
        # context, and they are in composed form already.
        self.simple = re.compile("[A-Za-zÀ-ÖØ-öø-įĲ-ňŊ-ž]+")
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        spare = iter(range(256, 512))
        self.symbols = {b: chr(b) if b in plain else chr(next(spare)) for b in range(256)}

    def letters(self, word: str) -> bytes:
        symbols = word.lower().encode().decode("latin-1").translate(self.symbols)
        return np.array([t.id for t in self.model.tokenize(symbols)], np.int32).tobytes()

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = piece.decode("utf-8", "replace")
        found = self.simple.match(text)
        end = found.end() if found else 0
        if end == len(text):
            ids = self.letters(text)
        elif end and text[end:] in (".", ",", "!!", "!", "?", ";", ":"):
            ids = self[text[:end].encode()] + self[text[end:].encode()]
        else:
            ids = self.encode(text)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()


def drops_white_space(vocabulary: str) -> bool:
    """Whether a tokenizer removes white space before merging, as lower-casing word vocabularies do."""
    spec = json.loads(vocabulary)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return any(s.get("behavior") == "Removed" and s.get("invert") for s in steps) and bool(
        spec["model"].get("end_of_word_suffix")
    )


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Ids of every whole text plus ``end_id``, keeping row order: id column, ``n_tokens``, ``ids``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())
    by_word = drops_white_space(shipped.value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        cache = worker_cache(f"ids:{hash(shipped.value)}")
        if "words" not in cache:
            cache["words"] = WordIds(Tokenizer.from_str(shipped.value))
        words = cache["words"]
        specials = [t.content.encode() for t in words.tokenizer.get_added_tokens_decoder().values()]
        end = np.array([end_id], np.int32).tobytes()
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column(1)):
                if by_word and not any(s in text for s in specials):
                    rows.append(b"".join(map(words.__getitem__, text.split())) + end)
                else:
                    rows.append(words.encode(text.decode("utf-8", "replace")) + end)
            sizes = np.fromiter((len(r) // 4 for r in rows), np.int32, len(rows))
            values = pa.Array.from_buffers(pa.int32(), int(sizes.sum()), [None, pa.py_buffer(b"".join(rows))])
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(offsets, values)],
                names=[id_col, "n_tokens", "ids"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(docs.select(id_col, text_col), run, f"`{id_col}` {kind}, n_tokens int, ids array<int>")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    order: Column | str | None = None,
    encoding: str = "dictionary",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write the ids in ascending ``order`` (the id column unless given).

    ``path`` gets Parquet files whose names sort in that order: the id column,
    ``part`` (the file's number), ``place`` (the row's number in it),
    ``n_tokens`` and ``ids``. ``encoding`` is ``dictionary`` or ``delta``. Null
    and empty texts hold ``end_id`` alone; null ids come first; rows with equal
    ids are all kept, next to each other. An empty table gives empty files.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding: {encoding}")
    # Texts are ordered before they are encoded: sampling the ranges then reads
    # no ids, and the encoded rows are written as they come.
    key = F.col(id_col) if order is None else F.col(order) if isinstance(order, str) else order
    ordered = docs.select(F.col(id_col), F.col(text_col), key.alias("order_key")).repartitionByRange("order_key")
    ordered = ordered.sortWithinPartitions("order_key", id_col)
    encoded = encode_documents(ordered, tokenizer_file, end_id, id_col, text_col)
    numbered = encoded.select(
        id_col,
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"),
        "n_tokens",
        "ids",
    )
    (
        numbered.write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.writer.version", "v2" if encoding == "delta" else "v1")
        .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .parquet(path)
    )


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all rows before each, from ``part``, ``place`` and ``n_tokens``.

    A total per file is summed over the files in order, then counts are summed
    within each file, so no task sees the counts of more than one file.
    """
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_start"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("place")) - F.col("n_tokens")
    placed = rows.withColumn("within", within).join(before, "part")
    return placed.withColumn("start", F.col("part_start") + F.col("within")).drop("part_start", "within")


def digest_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per written row, from the files alone: id column, ``start``, ``n_tokens`` and ``ids_crc32``.

    The digest is the unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers.
    """
    rows = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            lists = batch.column(3)
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            at = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            sizes = pa.array(np.diff(at).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), sizes, pa.array(sums, pa.int64())],
                names=[id_col, "part", "place", "n_tokens", "ids_crc32"],
            )

    kind = rows.schema[id_col].dataType.simpleString()
    digests = map_arrow(
        rows.select(id_col, "part", "place", "ids"),
        run,
        f"`{id_col}` {kind}, part int, place long, n_tokens long, ids_crc32 long",
    )
    # The offsets need the counts alone, so they are worked out apart from the ids.
    starts = with_starts(rows.select("part", "place", "n_tokens")).select("part", "place", "start")
    return digests.join(starts, ["part", "place"]).select(id_col, "start", "n_tokens", "ids_crc32")
