"""Token counts of a byte-level BPE vocabulary, without producing token ids.

A word starts as one symbol per byte. A heap holds the ranks of its adjacent
pairs and a linked list its symbols; the lowest-ranked pair is popped and
merged until none is left, and the count is the initial symbols minus the
merges. Words repeat, so each Python worker remembers the counts it has made.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from claimsbook.llm.workers import map_arrow, text_bytes, worker_cache

# How the vocabulary's pre-tokenizer splits text into words (its fixed pattern).
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 1_500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def merge_table(vocabulary: str) -> tuple[dict[tuple[int, int], tuple[int, int]], list[int], list[str]]:
    """Merges as (left, right) -> (rank, merged), the symbol of each byte, and the special strings."""
    spec = json.loads(vocabulary)
    ids = spec["model"]["vocab"]
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        a, b = pair.split(" ") if isinstance(pair, str) else pair
        merges[ids[a], ids[b]] = (rank, ids[a + b])
    return merges, [ids[c] for c in byte_symbols()], [t["content"] for t in spec["added_tokens"]]


def count_word(word: bytes, merges: dict, symbols: list[int]) -> int:
    """Tokens of one word: its bytes minus the merges that apply to it."""
    n = len(word)
    if n < 2:
        return n
    ids = [symbols[b] for b in word]
    heap = []
    for i in range(n - 1):
        found = merges.get((ids[i], ids[i + 1]))
        if found:
            heap.append((found[0], i, found[1], i + 1))
    heapify(heap)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    # A popped pair is stale once one of its symbols has changed: its ids then
    # no longer stand side by side with that rank.
    count = n
    while heap:
        rank, i, merged, j = heappop(heap)
        if ids[i] < 0 or after[i] != j or merges.get((ids[i], ids[j]), (-1,))[0] != rank:
            continue
        ids[i], ids[j] = merged, -1
        count -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            found = merges.get((merged, ids[k]))
            if found:
                heappush(heap, (found[0], i, found[1], k))
        h = before[i]
        if h >= 0:
            found = merges.get((ids[h], merged))
            if found:
                heappush(heap, (found[0], h, found[1], i))
    return count


class Counter:
    """Counts the tokens of whole texts; pieces between single spaces are counted once and remembered."""

    def __init__(self, vocabulary: str, cache: dict):
        import re

        import regex

        self.merges, self.symbols, specials = merge_table(vocabulary)
        self.words = regex.compile(WORDS)
        self.special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        # A space next to other white space, or at either end, belongs to a
        # longer run that has to be split in its context.
        self.runs = re.compile(r"\s |^ | \s| $")
        self.pieces = cache.setdefault("pieces", {})
        self.parts = cache.setdefault("parts", {})

    def split_count(self, text: str) -> int:
        """Tokens of any text, word by word."""
        total, parts = 0, self.parts
        for word in self.words.findall(text):
            n = parts.get(word)
            if n is None:
                if len(parts) >= REMEMBERED:
                    parts.clear()
                n = parts[word] = count_word(word.encode(), self.merges, self.symbols)
            total += n
        return total

    def plain_count(self, text: str) -> int:
        """Tokens of a text without special strings."""
        if not text:
            return 0
        if self.runs.search(text):
            return self.split_count(text)
        # Every space here stands between two other characters, so it starts a
        # word and each piece can be counted on its own.
        first, *rest = text.split(" ")
        total, pieces = self.split_count(first), self.pieces
        for piece in rest:
            n = pieces.get(piece)
            if n is None:
                if len(pieces) >= REMEMBERED:
                    pieces.clear()
                n = pieces[piece] = self.split_count(" " + piece)
            total += n
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; each special string counts as the one token it is."""
        if self.special is None or not self.special.search(text):
            return self.plain_count(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain_count, parts))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token count of every text under a byte-level BPE ``tokenizer_file`` (JSON).

    Returns the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row. Null counts as empty:
    0 bytes, 0 tokens. Ids pass through as they are, null or repeated; other
    columns are not read. Texts are counted whole, whatever their length.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or Counter(vocabulary.value, worker_cache(f"counts:{hash(vocabulary.value)}"))
            texts = text_bytes(batch.column(1))
            sizes = [len(t) for t in texts]
            counts = [counter.count(t.decode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > limit for n in counts], pa.bool_()),
                ],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(docs.select(id_col, text_col), run, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
