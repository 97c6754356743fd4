"""Queries over the operator registry and its later snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsbook.functions.tax_id import is_valid_tax_id, pad_tax_id
from claimsbook.operators import identity, registry
from claimsbook.plans.sqltext import clean, pad_id, strict_id, strip, valid_id
from claimsbook.sources.tables import read_table


def registry_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry in canonical, trimmed columns, every line kept."""
    return registry.registry_scan(read_table(spark, tables_dir, "registry_rows"))


def registry_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first registry line per registration."""
    return registry.registry_first(registry_scan(spark, tables_dir))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry text cleaned for storage."""
    return registry.registry_text(read_table(spark, tables_dir, "registry_rows"))


def clean_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operator table: one cleaned row per strict tax id."""
    return registry.clean_registry(read_table(spark, tables_dir, "registry_rows"))


def validate_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry tax id checked against its two check digits."""
    rows = read_table(spark, tables_dir, "registry_rows")
    t = pad_tax_id(F.col("cnpj"))
    return rows.select("src_line", t.alias("tax_id")).withColumn("valid", is_valid_tax_id(F.col("tax_id")))


def registry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations with several tax ids and tax ids with several registrations."""
    return registry.registry_conflicts(read_table(spark, tables_dir, "registry_rows"))


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations and tax ids linked through any registry line, as clusters."""
    return identity.identity_components(
        read_table(spark, tables_dir, "registry_rows"), read_table(spark, tables_dir, "registry_updates")
    )


def registry_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations added, removed and changed between consecutive registry snapshots."""
    return registry.registry_churn(read_table(spark, tables_dir, "registry_snapshots"))


# Reference SQL over the raw tables, stating what each query returns.

REGISTRY_CHURN_SQL = f"""WITH t AS (
  SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS before
  FROM (SELECT DISTINCT snapshot_at FROM registry_snapshots) d
), r AS (
  SELECT snapshot_at, src_line, {clean('registro_ans')} AS reg_id,
         concat_ws('|', coalesce({pad_id('cnpj')}, '-'), coalesce({clean('razao_social')}, chr(1)),
                   coalesce({clean('modalidade')}, chr(1)), coalesce({clean('uf')}, chr(1))) AS record
  FROM registry_snapshots
), f AS (
  SELECT snapshot_at, reg_id, arg_min(record, src_line) AS record FROM r WHERE reg_id IS NOT NULL GROUP BY ALL
), n AS (SELECT f.*, t.before FROM f JOIN t USING (snapshot_at) WHERE t.before IS NOT NULL),
o AS (SELECT t.snapshot_at, f.reg_id, f.record FROM f JOIN t ON f.snapshot_at = t.before)
SELECT snapshot_at, reg_id,
       CASE WHEN o.record IS NULL THEN 'added' WHEN n.record IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM n FULL JOIN o USING (snapshot_at, reg_id) WHERE n.record IS DISTINCT FROM o.record"""

REGISTRY_SCAN_SQL = f"""SELECT src_line, {clean('registro_ans')} AS reg_id, {clean('cnpj')} AS tax_id,
       {clean('razao_social')} AS legal_name, {clean('modalidade')} AS category, {clean('uf')} AS state,
       {clean('data_registro_ans')} AS registered_on
FROM registry_rows"""

REGISTRY_FIRST_SQL = f"""SELECT src_line, reg_id, tax_id, legal_name, category, state, registered_on FROM (
  SELECT *, row_number() OVER (PARTITION BY reg_id ORDER BY src_line) AS rn FROM ({REGISTRY_SCAN_SQL}) s
  WHERE reg_id IS NOT NULL
) r WHERE rn = 1"""

CLEAN_TEXT_SQL = f"""SELECT src_line, {clean("replace(" + strip('registro_ans') + ", '\"', '')", 20)} AS reg_id,
       {clean('razao_social', 500)} AS legal_name, {clean('modalidade', 200)} AS category, {clean('uf', 2)} AS state
FROM registry_rows"""

CLEAN_REGISTRY_SQL = f"""SELECT reg_id, tax_id, legal_name, category, state FROM (
  SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY src_line DESC) AS rn FROM (
    SELECT src_line, {clean('registro_ans')} AS reg_id, {strict_id('cnpj')} AS tax_id,
           {clean('razao_social', 500)} AS legal_name, {clean('modalidade', 200)} AS category,
           {clean('uf', 2)} AS state
    FROM registry_rows
  ) c WHERE tax_id IS NOT NULL AND reg_id IS NOT NULL
) r WHERE rn = 1"""

VALIDATE_TAX_IDS_SQL = f"""SELECT src_line, {pad_id('cnpj')} AS tax_id, {valid_id(pad_id('cnpj'))} AS valid FROM registry_rows"""

REGISTRY_CONFLICTS_SQL = f"""WITH s AS (
  SELECT reg_id, {strict_id('tax_id')} AS tax_id FROM ({REGISTRY_SCAN_SQL}) x
), k AS (SELECT * FROM s WHERE reg_id IS NOT NULL AND tax_id IS NOT NULL)
SELECT 'reg_id' AS kind, reg_id AS value, CAST(count(DISTINCT tax_id) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS lines FROM k GROUP BY reg_id HAVING count(DISTINCT tax_id) > 1
UNION ALL
SELECT 'tax_id', tax_id, CAST(count(DISTINCT reg_id) AS BIGINT), CAST(count(*) AS BIGINT)
FROM k GROUP BY tax_id HAVING count(DISTINCT reg_id) > 1"""

_SNAPSHOT_CANDIDATES_SQL = f"""SELECT snapshot_at, src_line, {clean('registro_ans')} AS reg_id, {strict_id('cnpj')} AS tax_id,
       {clean('razao_social', 500)} AS legal_name, {clean('modalidade', 200)} AS category, {clean('uf', 2)} AS state
FROM registry_updates"""

UPSERT_REGISTRY_SNAPSHOTS_SQL = f"""WITH stored AS ({CLEAN_REGISTRY_SQL}),
u AS (SELECT * FROM ({_SNAPSHOT_CANDIDATES_SQL}) c WHERE tax_id IS NOT NULL AND reg_id IS NOT NULL),
latest AS (
  SELECT reg_id, tax_id, legal_name, category, state FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY snapshot_at DESC, src_line DESC) AS rn FROM u
  ) x WHERE rn = 1
)
SELECT * FROM stored WHERE tax_id NOT IN (SELECT tax_id FROM latest)
UNION ALL SELECT * FROM latest"""

OPERATOR_VERSIONS_SQL = f"""WITH stored AS ({CLEAN_REGISTRY_SQL}),
u AS (SELECT * FROM ({_SNAPSHOT_CANDIDATES_SQL}) c WHERE tax_id IS NOT NULL AND reg_id IS NOT NULL),
snap AS (
  SELECT tax_id, snapshot_at AS valid_from, reg_id, legal_name, category, state FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_id, snapshot_at ORDER BY src_line DESC) AS rn FROM u
  ) x WHERE rn = 1
),
allrows AS (
  SELECT tax_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, reg_id, legal_name, category, state FROM stored
  UNION ALL SELECT * FROM snap
),
marked AS (
  SELECT *, row_number() OVER w = 1
              OR reg_id IS DISTINCT FROM lag(reg_id) OVER w OR legal_name IS DISTINCT FROM lag(legal_name) OVER w
              OR category IS DISTINCT FROM lag(category) OVER w OR state IS DISTINCT FROM lag(state) OVER w AS opens
  FROM allrows WINDOW w AS (PARTITION BY tax_id ORDER BY valid_from ASC NULLS FIRST)
)
SELECT tax_id, valid_from,
       lead(valid_from) OVER (PARTITION BY tax_id ORDER BY valid_from ASC NULLS FIRST) AS valid_to,
       reg_id, legal_name, category, state
FROM marked WHERE opens"""
