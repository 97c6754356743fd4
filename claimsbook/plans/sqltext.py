"""Shared fragments of the reference SQL kept beside each query.

The reference SQL states a query's result in plain SQL over the raw tables
(registered as views under their own names), for an independent engine to
check the Spark jobs against. These helpers spell the cleaning rules once.
"""

from __future__ import annotations

from claimsbook.functions.text import WHITESPACE

# The same whitespace set the Spark jobs trim, as SQL character codes.
WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def blank_null(x: str) -> str:
    return f"NULLIF({x}, '')"


def clean(x: str, width: int | None = None) -> str:
    s = strip(x)
    if width:
        s = f"substr({s}, 1, {width})"
    return blank_null(s)


def digits(x: str) -> str:
    return f"NULLIF(regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g'), '')"


def strict_id(x: str) -> str:
    return f"CASE WHEN length({digits(x)}) >= 14 THEN substr({digits(x)}, 1, 14) END"


def truncate_id(x: str) -> str:
    return f"lpad(substr({digits(x)}, 1, 14), 14, '0')"


def pad_id(x: str) -> str:
    return f"CASE WHEN length({digits(x)}) >= 14 THEN {digits(x)} ELSE lpad({digits(x)}, 14, '0') END"


def number(x: str) -> str:
    s = f"replace({strip(x)}, ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({s} AS DECIMAL(38,10)) END"
    )


def money(x: str) -> str:
    return f"TRY_CAST(round({number(x)}, 2) AS DECIMAL(18,2))"


def whole(x: str) -> str:
    return f"TRY_CAST(trunc({number(x)}) AS BIGINT)"


def valid_id(x: str) -> str:
    """Check-digit rule on an id expression ``x``."""
    w1 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
    w2 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
    s1 = " + ".join(f"CAST(substr({x}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(w1))
    s2 = " + ".join(f"CAST(substr({x}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(w2))
    return (
        f"coalesce(CASE WHEN regexp_full_match({x}, '[0-9]{{14}}') THEN "
        f"(({s1}) * 10 % 11 % 10 = CAST(substr({x}, 13, 1) AS INTEGER)) AND "
        f"(({s2}) * 10 % 11 % 10 = CAST(substr({x}, 14, 1) AS INTEGER)) END, false)"
    )


def archive_year(x: str) -> str:
    name = f"regexp_extract({x}, '[^/]*$')"
    y = f"TRY_CAST(substr({name}, 3, 4) AS SMALLINT)"
    return f"CASE WHEN regexp_full_match({name}, '(?i)[1-4]T[0-9]{{4}}\\.zip') AND {y} BETWEEN 2000 AND 2100 THEN {y} END"


def archive_quarter(x: str) -> str:
    name = f"regexp_extract({x}, '[^/]*$')"
    return f"CASE WHEN {archive_year(x)} IS NOT NULL THEN TRY_CAST(substr({name}, 1, 1) AS SMALLINT) END"


CLEAN_EXPENSES_SQL = f"""
SELECT src_line, tax_id, legal_name, CAST(quarter AS SMALLINT) AS quarter, CAST(year AS SMALLINT) AS year, amount
FROM (
  SELECT src_line,
         {strict_id('cnpj')} AS tax_id,
         {clean('razao_social', 500)} AS legal_name,
         coalesce({whole('trimestre')}, 0) AS quarter,
         coalesce({whole('ano')}, 0) AS year,
         {money('valor_despesas')} AS amount
  FROM expense_filings
) c
WHERE tax_id IS NOT NULL AND quarter BETWEEN 1 AND 4 AND year BETWEEN 2000 AND 2100 AND amount >= 0
"""

LOADED_EXPENSES_SQL = f"""
SELECT tax_id, legal_name, quarter, year, amount
FROM (
  SELECT *, row_number() OVER (PARTITION BY tax_id, year, quarter ORDER BY src_line) AS rn
  FROM ({CLEAN_EXPENSES_SQL}) k
) r
WHERE rn = 1
"""

VALIDATED_SQL = f"""
SELECT src_line, tax_id, razao_social, valor_despesas, valid_tax_id, valid_amount, valid_name,
       valid_tax_id AND valid_amount AND valid_name AS kept
FROM (
  SELECT src_line, {pad_id('cnpj')} AS tax_id, razao_social, valor_despesas,
         {valid_id(pad_id('cnpj'))} AS valid_tax_id,
         coalesce({number('valor_despesas')} > 0, false) AS valid_amount,
         coalesce(length({strip('razao_social')}) > 0, false) AS valid_name
  FROM expense_filings
) v
"""

ENRICHMENT_SQL = f"""
SELECT tax_id, reg_id, category, state FROM (
  SELECT {pad_id('cnpj')} AS tax_id, {clean('registro_ans')} AS reg_id, {clean('modalidade')} AS category,
         {clean('uf')} AS state,
         row_number() OVER (PARTITION BY {pad_id('cnpj')} ORDER BY src_line) AS rn
  FROM registry_rows WHERE {pad_id('cnpj')} IS NOT NULL
) r WHERE rn = 1
"""

ENRICHED_SQL = f"""
SELECT v.*, l.reg_id, l.category, l.state
FROM ({VALIDATED_SQL}) v LEFT JOIN ({ENRICHMENT_SQL}) l ON v.tax_id = l.tax_id
WHERE v.kept
"""

SUMMARY_SQL = f"""
SELECT legal_name, state,
       CAST(round(sum(a), 2) AS DECIMAL(18,2)) AS total,
       CAST(round(sum(a) / count(*), 2) AS DECIMAL(18,2)) AS mean,
       CAST(round(coalesce(stddev_samp(CAST(a AS DOUBLE)), 0), 2) AS DECIMAL(18,2)) AS stddev
FROM (SELECT {strip('razao_social')} AS legal_name, state, {number('valor_despesas')} AS a FROM ({ENRICHED_SQL}) e) s
GROUP BY legal_name, state
"""

LOADED_SUMMARY_SQL = f"""
SELECT * FROM (
  SELECT {clean('legal_name', 500)} AS legal_name, {clean('state', 2)} AS state, total, mean, stddev
  FROM ({SUMMARY_SQL}) s
) c WHERE legal_name IS NOT NULL AND total >= 0
"""

IDENTITY_SQL = f"""
SELECT reg_id, tax_id, legal_name FROM (
  SELECT {clean('registro_ans')} AS reg_id, {truncate_id('cnpj')} AS tax_id, {clean('razao_social')} AS legal_name,
         row_number() OVER (PARTITION BY {clean('registro_ans')} ORDER BY src_line) AS rn
  FROM registry_rows WHERE {clean('registro_ans')} IS NOT NULL
) r WHERE rn = 1 AND tax_id IS NOT NULL
"""

CLAIMS_LINES_SQL = f"""
SELECT archive, member, line_no, landed_at,
       NULLIF(regexp_replace(coalesce(reg_ans, ''), '[\\s"]', '', 'g'), '') AS reg_id,
       {archive_year('archive')} AS year, {archive_quarter('archive')} AS quarter,
       coalesce({money('vl_saldo_final')}, CAST(0 AS DECIMAL(18,2))) AS amount
FROM ledger_rows
WHERE {strip('cd_conta_contabil')} = '41'
"""
