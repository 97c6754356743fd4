"""Token counts and token files: against the tokenizer library."""

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from claimsbook.llm.queries import document_token_counts, document_token_files, tokenizer
from claimsbook.llm.token_counts import count_tokens
from claimsbook.llm.token_files import digest_token_files, write_token_files

ODD = [
    None,
    "",
    " ",
    "  two  spaces \n\n and lines\t",
    "I'll don't WE'RE <|endoftext|> x<|endoftext|><|startoftext|>",
    "é é ÀÉÎ Σίσυφος ΣΑΣ İstanbul ǅ ß",
    "日本語 テスト 123 4567,89 _a_  x y\u0085z",
    "word,word. (x)!? it's 'tis a.b.c 3rd",
    "a" * 5000,
    "x y " * 3000,
    "emoji 👩‍👩‍👧 ok\r\n",
    "trailing ",
    " leading",
    "tab\there \n next",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, 7, "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, ids string")


def test_counts_of_odd_texts(odd_docs):
    t = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(odd_docs, tokenizer("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(ODD):
        text = text or ""
        assert got[i] == (len(text.encode()), len(t.encode(text, add_special_tokens=False).ids)), text[:40]


def test_counts_of_whole_table(spark, sf001):
    t = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = dict(zip(docs, (len(e.ids) for e in t.encode_batch(list(docs.values()), add_special_tokens=False))))
    got = document_token_counts(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def expected(texts):
    t = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    start, out = 0, {}
    for i, text in texts:
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        out[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    return out


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_files_of_odd_texts(spark, odd_docs, scratch, encoding):
    path = f"{scratch}/tokens"
    write_token_files(odd_docs, path, tokenizer("word_bpe_49k.json"), 1, encoding=encoding)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in digest_token_files(spark, path).collect()}
    assert got == expected(enumerate(ODD))
    column = pq.ParquetFile(sorted(glob.glob(f"{path}/*.parquet"))[-1]).metadata.row_group(0)
    ids = next(column.column(i) for i in range(column.num_columns) if column.column(i).path_in_schema.startswith("ids"))
    assert ids.has_offset_index
    assert ("DELTA_BINARY_PACKED" if encoding == "delta" else "PLAIN_DICTIONARY") in ids.encodings


def test_files_of_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_token_files(spark, sf001).collect()}
    assert got == expected(sorted(map(tuple, rows)))


def test_empty_table(spark, odd_docs, scratch):
    empty = odd_docs.limit(0)
    assert count_tokens(empty, tokenizer("byte_bpe_50k.json")).count() == 0
    write_token_files(empty, f"{scratch}/none", tokenizer("word_bpe_49k.json"), 1)
    assert digest_token_files(spark, f"{scratch}/none").count() == 0


def test_unknown_encoding(odd_docs, scratch):
    with pytest.raises(ValueError):
        write_token_files(odd_docs, f"{scratch}/x", tokenizer("word_bpe_49k.json"), 1, encoding="zigzag")


def test_selective_read(spark, sf001, scratch):
    """Counts are read without touching the ids."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    write_token_files(docs, f"{scratch}/t", tokenizer("word_bpe_49k.json"), 1)
    counts = spark.read.parquet(f"{scratch}/t").select("doc_id", "n_tokens")
    assert "ids" not in counts._jdf.queryExecution().executedPlan().toString()
