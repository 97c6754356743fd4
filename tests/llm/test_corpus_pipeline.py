"""The corpus pipeline: every stage keeps what it should, and the files hold the rest."""

import corpus_pipeline
from claimsbook.llm.decontamination import normalised
from claimsbook.llm.near_dedup import group_near_copies


def test_stages_on_whole_table(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    sizes = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        sizes.append(docs.count())
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert sizes[0] >= 0.97 * before
    assert group_near_copies(spark.read.parquet(f"{scratch}/1"), 80).where("NOT kept").count() == 0
    items = [normalised(r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    texts = [normalised(r.text) for r in spark.read.parquet(f"{scratch}/2").collect()]
    assert not any(i in t for t in texts for i in items)
    assert sizes[4] == sizes[3]
    # Token files follow the order in which the mix was stored.
    mixed = [r.doc_id for r in spark.read.parquet(f"{scratch}/3").select("doc_id", corpus_pipeline.stored_order()).orderBy("stored_order").collect()]
    assert [r.doc_id for r in docs.orderBy("start").collect()] == mixed


def test_near_copies_at_four_fifths_go(spark, sf001):
    words = [f"w{k}" for k in range(200)]
    # Each changed word changes five shingles: 4 leave 176 of 216 in common, and 6 leave 166 of 226.
    texts = [" ".join(f"{prefix}{w}" if k % 30 == 9 and k < 30 * n else w for k, w in enumerate(words)) for n, prefix in ((0, ""), (4, "x"), (6, "y"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_near_copies(spark, docs, sf001).collect()) == [0, 2]


def test_odd_rows_through_all_stages(spark, sf001):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "the one and only text here " * 9, "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).where("doc_id = 3").count() >= 1
        stage(spark, docs.limit(0), sf001).collect()


def test_repeated_rows_count_once(spark, sf001):
    texts = {i: " ".join(f"word{i}x{k}" for k in range(40)) for i in range(12)}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    odd = spark.createDataFrame([rows[4], rows[4], (5, "zz " * 9, None, "s2", 1), (None, *rows[6][1:])], docs.schema)
    single = corpus_pipeline.one_of_near_copies(spark, docs.union(odd), sf001)
    assert sorted(map(tuple, single.collect())) == rows

    def mixed(frame):
        return sorted(r.doc_id for r in corpus_pipeline.mixed_sources(spark, frame, sf001).collect())

    assert mixed(single) == mixed(docs)
