"""Matching by legal name, against comparing every pair."""

from claimsbook.operators import names
from claimsbook.plans import summary


def test_name_key():
    assert names.name_key(" Saúde  & Vida S.A. ") == names.name_key("SAUDE E VIDA SA".replace(" E ", " ")) == "saudevidasa"
    assert names.name_key(" -.- ") is None and names.name_key("№ ½") is None
    # A letter and an accent of its own equal the accented letter.
    assert names.name_key("Sa\u00fade 10") == names.name_key("Sau\u0301de 10") == "saude10"


def test_equals_all_pairs(spark, sf001):
    validated = summary.validated(spark, sf001)
    filings = [r for r in validated.collect() if r.valid_amount and r.valid_name and not r.valid_tax_id]
    registry = spark.read.parquet(f"{sf001}/registry_rows.parquet")
    valid = {}
    for r in registry.selectExpr("razao_social", "lpad(regexp_replace(cnpj, '[^0-9]', ''), 14, '0') AS id").collect():
        weights = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
        n = [int(c) for c in r.id or ""]
        if len(n) == 14 and n[12] == sum(map(int.__mul__, n, weights[1:])) * 10 % 11 % 10 and n[13] == sum(map(int.__mul__, n, weights)) * 10 % 11 % 10:
            valid.setdefault(names.name_key(r.razao_social or ""), set()).add(r.id)
    valid.pop(None, None)
    want = {}
    for f in filings:
        found = valid.get(names.name_key(f.razao_social), set())
        want[f.src_line] = (len(found), min(found) if len(found) == 1 else None)
    got = {r.src_line: (r.candidates, r.tax_id) for r in summary.recover_rejected_filings(spark, sf001).collect()}
    assert got == want and any(n == 1 for n, _ in want.values())
