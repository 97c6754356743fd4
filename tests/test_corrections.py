"""Long chains, wide and tabbed headers, surplus decimals, file names, tables stored as folders, and replayed batches."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from claimsbook.functions.numbers import parse_money, parse_whole
from claimsbook.operators import requests
from claimsbook.operators.identity import identity_components
from claimsbook.plans import archives, streams
from claimsbook.plans import jobs as stage_jobs
from claimsbook.streaming import jobs


def test_long_identity_chain(spark):
    """Registration k is filed with tax ids k and k + 1: one cluster of 1,001 nodes."""
    rows = [(f"r{k:04}", f"{k + d:014}") for k in range(500) for d in (0, 1)]
    got = identity_components(spark.createDataFrame(rows, "registro_ans string, cnpj string"))
    assert [tuple(r) for r in got.groupBy("component", "size").count().collect()] == [(f"{0:014}", 1001, 1001)]


def test_surplus_decimals_are_cut(spark):
    frame = spark.createDataFrame([("0.99999999999",), ("0,00499999999999",), ("-1.99999999999999",)], "t string")
    got = frame.select(parse_whole(F.col("t")), parse_money(F.col("t"))).collect()
    assert [(w, str(m)) for w, m in got] == [(0, "1.00"), (0, "0.00"), (-1, "-2.00")]


def landed(spark, scratch, members):
    """One archive with made-up members, and a registry with one operator."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    blob = [("in/2024/1T2024.zip", buffer.getvalue())]
    blobs = spark.createDataFrame(blob, "path string, content binary")
    blobs = blobs.withColumn("modified_at", F.current_timestamp()).withColumn("length", F.lit(1).cast("long"))
    blobs.write.parquet(f"{scratch}/archive_blobs.parquet")
    registry = [(1, "123456", "11222333000181", "Saude SA", None, None, "SP", None, None)]
    columns = "src_line long, registro_ans string, cnpj string, razao_social string, nome_fantasia string, modalidade string, uf string, cidade string, data_registro_ans string"
    spark.createDataFrame(registry, columns).write.parquet(f"{scratch}/registry_rows.parquet")


def test_wide_and_tabbed_ledger_header(spark, scratch):
    filler = ";".join(f"COLUMN_{k}" for k in range(80))
    line = ";".join(["x"] * 80)
    landed(spark, scratch, {"a.csv": f"{filler};REG_ANS\t;CD_CONTA_CONTABIL;\tVL_SALDO_FINAL\n{line};123456;41;10,50\n"})
    rows, errors = archives.consolidate_archives_with_errors(spark, scratch)
    assert [(r.tax_id, str(r.amount)) for r in rows.collect()] == [("11222333000181", "10.50")]
    assert errors.count() == 0


def test_expense_files_by_name_without_folders(spark, scratch):
    landed(spark, scratch, {"Despesas/notes.csv": "a;b\n1;2", "x/Evento.XLSX": "", "y/b.txt": "cnpj;valor\n", "z/c.csv": "a;b\ndespesa"})
    assert [r.member for r in archives.classify_files(spark, scratch).collect()] == ["x/Evento.XLSX"]


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The tables that streams read, each stored as a folder of several files."""
    target = str(tmp_path_factory.mktemp("folders"))
    for name in ("ledger_rows", "registry_rows", "registry_updates", "archive_blobs", "api_requests"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize(
    "job",
    ["ledger_stream_ingest", "archive_stream_ingest", "request_stream_counts", "expenses_stream_upsert", "registry_stream_upsert"],
)
def test_streams_read_folders_and_files_alike(spark, data_root, folder_tables, job):
    run = getattr(streams, job)
    want = sorted(map(str, run(spark, os.path.join(data_root, "sf0.001")).collect()))
    assert want and sorted(map(str, run(spark, folder_tables).collect())) == want


def test_replayed_ledger_batch_completes_the_other_output(spark, data_root, scratch):
    batch = spark.read.parquet(f"{data_root}/sf0.001/ledger_rows.parquet")
    whole = jobs.ledger_merge(spark, f"{scratch}/a", f"{scratch}/a_bad")
    whole(batch, 0)
    rows, bad = spark.read.parquet(f"{scratch}/a").count(), spark.read.parquet(f"{scratch}/a_bad").count()
    assert rows and bad
    whole(batch, 0)
    # Stopped after one of the two writes: the other starts from nothing.
    jobs.ledger_merge(spark, f"{scratch}/a", f"{scratch}/new_bad")(batch, 0)
    jobs.ledger_merge(spark, f"{scratch}/new", f"{scratch}/a_bad")(batch, 0)
    for path, n in (("a", rows), ("new", rows), ("a_bad", bad), ("new_bad", bad)):
        assert spark.read.parquet(f"{scratch}/{path}").count() == n


def test_requests_for_one_operator_meet_in_several_tasks(spark):
    """Half of a made-up log asks for one operator; its rows are joined in more than one task."""
    asked = [(k, "detail", "1" if k % 2 else str(k)) for k in range(2000)]
    log = spark.createDataFrame(asked, "request_id long, endpoint string, cnpj string")
    operators = spark.createDataFrame(
        [(f"{k:014}", str(k), f"operator {k}", "c", "SP") for k in range(2000)],
        "tax_id string, reg_id string, legal_name string, category string, state string",
    )
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        got = requests.operator_detail(log, operators, operators.select("tax_id", "legal_name"))
        rows = got.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r["request_id"], r["tax_id"]) for r in rows) == [(k, f"{int(t):014}") for k, _, t in asked]
    hot = [r["task"] for r in rows if r["tax_id"] == f"{1:014}"]
    assert len(hot) == 1000 and max(map(hot.count, set(hot))) < 600


def test_failed_consolidation_keeps_the_stored_table(spark, scratch):
    rows = spark.createDataFrame(
        [("1", "a", 1, 2025, 1.0)], "tax_id string, legal_name string, quarter smallint, year smallint, amount double"
    )
    path = stage_jobs._write_expenses(rows, scratch)
    with pytest.raises(ValueError, match="no usable claims record"):
        stage_jobs._write_expenses(rows.where("false"), scratch)
    assert spark.read.parquet(path).count() == 1
