"""ZIP archives built here: mixed encodings, layouts, quoting and a corrupt archive.

All names, ids and amounts are made up for the test; the truncated archive
is corrupted on purpose.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest

from claimsbook.plans import archives
from claimsbook.sources.archives import archive_records, expense_records, split_records

LEDGER_1 = (
    "﻿reg_ans;DATA;VL_SALDO_FINAL;cd_conta_contabil;DESCRICAO;VL_SALDO_INICIAL\r\n"
    '100001;2025-01-01;100,00;41;"DESPESAS; ""EVENTOS""\r\nCONHECIDOS";0\r\n'
    "100001;2025-01-01;999,00;41;X;0\r\n"
    "100002;2025-01-01;400,00;411;X;0\r\n"
    "100002;2025-01-01;300,00;41;SAÚDE;0\r\n"
)
GENERIC = "CNPJ,Razão Social,Valor Despesa\n11.444.777/0001-61,BETA VIDA,\"1.5\"\n00000001000136,GAMA ÓDONTO,\"12,25\"\n"
HEADER_ONLY = "CNPJ;Valor\n"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archives"))
    good = _zip({
        "dados/1T2025.csv": LEDGER_1.encode("utf-8"),
        "extra/despesas.TXT": GENERIC.encode("latin-1"),
        "vazio.csv": HEADER_ONLY.encode("utf-8"),
        "planilha.xlsx": b"\x00\x01binary",
    })
    other = _zip({"2T2025.csv": "REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL\n100001;41;50,5\n".encode("utf-8")})
    corrupt = good[: len(good) // 2]
    t = dt.datetime(2025, 5, 1)
    blobs = [
        ("/land/a/2025/1t2025.ZIP", t, len(good), good),
        ("/land/a/2025/2T2025.zip", t, len(other), other),
        ("/land/a/2024/3T2024.zip", t, len(corrupt), corrupt),
        ("/land/a/2024/2024_2T.zip", t, len(other), other),
    ]
    spark.createDataFrame(blobs, "path string, modified_at timestamp, length bigint, content binary").write.parquet(
        os.path.join(root, "archive_blobs.parquet")
    )
    reg = [(2, "100001", "11.222.333/0001-81", "ALFA SAÚDE", "", "Medicina de Grupo", "SP", "C", "2001-01-01"),
           (3, "100002", "11444777000161", "BETA VIDA", "", "Cooperativa", "SP", "C", "2001-01-01")]
    spark.createDataFrame(
        reg, "src_line bigint, registro_ans string, cnpj string, razao_social string, nome_fantasia string, "
        "modalidade string, uf string, cidade string, data_registro_ans string",
    ).write.parquet(os.path.join(root, "registry_rows.parquet"))
    return root


def test_split_records():
    assert split_records('a;b\r\n"x\ny";2\n\nlast\n') == ["a;b", '"x\ny";2', "", "last"]
    assert split_records("") == []


def test_manifest_lists_names_only(spark, landed):
    got = sorted((r["path"], r["year"], r["quarter"]) for r in archives.landed_manifest(spark, landed).collect())
    assert got == [("/land/a/2024/3T2024.zip", 2024, 3), ("/land/a/2025/1t2025.ZIP", 2025, 1),
                   ("/land/a/2025/2T2025.zip", 2025, 2)]


def test_archive_scan(spark, landed):
    rows = archives.archive_scan(spark, landed).collect()
    errors = [r for r in rows if r["error"] is not None]
    assert [(r["path"], r["member"], r["record_no"], r["line"]) for r in errors] == [
        ("/land/a/2024/3T2024.zip", None, None, None)
    ]
    ledger = sorted((r["record_no"], r["line"]) for r in rows if r["member"] == "dados/1T2025.csv")
    assert ledger[0] == (0, "reg_ans;DATA;VL_SALDO_FINAL;cd_conta_contabil;DESCRICAO;VL_SALDO_INICIAL")
    assert ledger[1][1] == '100001;2025-01-01;100,00;41;"DESPESAS; ""EVENTOS""\r\nCONHECIDOS";0'
    assert len(ledger) == 5
    assert [r["line"] for r in rows if r["member"] == "vazio.csv"] == ["CNPJ;Valor"]
    assert not [r for r in rows if r["member"] == "planilha.xlsx"]
    latin = [r["line"] for r in rows if r["member"] == "extra/despesas.TXT"]
    assert "Razão Social" in latin[0]


def test_decoding_and_layout(spark, landed):
    enc = {(r["member"]): (r["encoding"], r["bom"]) for r in archives.decode_fallback(spark, landed).collect()
           if r["path"].endswith("1t2025.ZIP")}
    assert enc == {"dados/1T2025.csv": ("UTF-8", True), "extra/despesas.TXT": ("ISO-8859-1", False),
                   "vazio.csv": ("UTF-8", False)}
    lay = {r["member"]: (r["layout"], r["delimiter"]) for r in archives.detect_layout(spark, landed).collect()
           if r["path"].endswith("1t2025.ZIP")}
    assert lay == {"dados/1T2025.csv": ("ledger", ";"), "extra/despesas.TXT": ("generic", ","),
                   "vazio.csv": ("generic", ";")}
    cols = {(r["member"], r["canonical"]): (r["header"], r["position"]) for r in archives.resolve_columns(spark, landed).collect()
            if r["path"].endswith("1t2025.ZIP")}
    assert cols[("extra/despesas.TXT", "tax_id")] == ("CNPJ", 1)
    assert cols[("extra/despesas.TXT", "amount")] == ("Valor Despesa", 3)
    # 'Razão' holds an accent and 'razao' does not match it, but 'social' does.
    assert cols[("extra/despesas.TXT", "legal_name")] == ("Razão Social", 2)
    assert cols[("vazio.csv", "amount")] == ("Valor", 2)


def test_generic_and_consolidation(spark, landed):
    gen = sorted((r["tax_id"], r["legal_name"], r["amount"]) for r in archives.generic_scan(spark, landed).collect())
    assert gen == [("00000001000136", "GAMA ÓDONTO", Decimal("12.25")), ("11444777000161", "BETA VIDA", Decimal("1.50"))]
    got = sorted((r["tax_id"], r["year"], r["quarter"], r["amount"]) for r in archives.consolidate_archives(spark, landed).collect())
    assert got == [
        ("00000001000136", 2025, 1, Decimal("12.25")),
        ("11222333000181", 2025, 1, Decimal("100.00")),
        ("11222333000181", 2025, 2, Decimal("50.50")),
        ("11444777000161", 2025, 1, Decimal("300.00")),
    ]


def test_ledger_text_is_not_kept(spark, landed):
    blobs = spark.read.parquet(os.path.join(landed, "archive_blobs.parquet"))
    whole = archive_records(blobs).filter("line IS NOT NULL").collect()
    is_ledger = {(r.path, r.member) for r in whole if r.record_no == 0 and "CD_CONTA_CONTABIL" in r.line.upper()}
    none = {(r.path, r.member, r.record_no) for r in expense_records(blobs, None, 500).filter("line IS NOT NULL").collect()}
    assert none == {(r.path, r.member, r.record_no) for r in whole if r.record_no == 0 or (r.path, r.member) not in is_ledger}
    claims = {(r.path, r.member, r.record_no) for r in expense_records(blobs, "41", 500).filter("line IS NOT NULL").collect()}
    lines = {(r.path, r.member, r.record_no) for r in whole if (r.path, r.member) in is_ledger and ";41" in r.line and ";411" not in r.line}
    assert claims == none | lines and lines
