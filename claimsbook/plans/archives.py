"""Queries over landed ZIP archives and the directory pages that list them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsbook.functions.numbers import parse_money
from claimsbook.functions.periods import archive_quarter, archive_year
from claimsbook.functions.tax_id import truncate_tax_id
from claimsbook.functions.text import clean_reg_id, clean_text, strip_ws
from claimsbook.operators import ledger, registry
from claimsbook.operators.firstrow import first_per_key
from claimsbook.plans.sqltext import archive_quarter as sql_quarter
from claimsbook.plans.sqltext import archive_year as sql_year
from claimsbook.plans.sqltext import strip
from claimsbook.session import checkpoint_dir
from claimsbook.sources import archives, index_pages
from claimsbook.sources.tables import read_table

NEWEST_PERIODS = 3


def _blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_blobs")


def landed_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed archives by the period their names stand for, without opening them."""
    return archives.landed_manifest(_blobs(spark, tables_dir))


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All archives expanded into text records, with error rows for corrupt archives."""
    return archives.archive_records(_blobs(spark, tables_dir))


def decode_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoding chosen for each landed text member."""
    return archives.archive_members(_blobs(spark, tables_dir)).select("path", "member", "encoding", "bom")


def classify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members that look like expense files."""
    return archives.classify_files(archives.archive_members(_blobs(spark, tables_dir), spreadsheets=True))


def _layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.detect_layout(archives.archive_members(_blobs(spark, tables_dir)))


def detect_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader and delimiter of each landed text member."""
    return _layouts(spark, tables_dir).select("path", "member", "layout", "delimiter")


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical columns of generic expense members.

    The layouts feed both the header width and the resolution, so they are
    materialised once in the shared checkpoint folder.
    """
    checkpoint_dir(spark)
    lay = _layouts(spark, tables_dir).checkpoint(eager=True)
    return archives.resolve_columns(lay, archives.header_width(lay))


def _generic_rows(records: DataFrame, lay: DataFrame, width: int) -> DataFrame:
    pos = archives.generic_positions(lay, width).filter((F.col("p_tax") > 0) & (F.col("p_amount") > 0))
    rows = records.filter(F.col("record_no") >= 1).join(pos, ["path", "member"], "inner")
    f = archives.split_fields(F.col("line"), F.col("delimiter"), width)
    rows = rows.withColumn("_f", f)
    name = F.when(F.col("p_name") > 0, F.element_at(F.col("_f"), F.col("p_name")))
    return rows.select(
        "path",
        "member",
        "record_no",
        truncate_tax_id(F.element_at(F.col("_f"), F.col("p_tax"))).alias("tax_id"),
        clean_text(name).alias("legal_name"),
        parse_money(F.element_at(F.col("_f"), F.col("p_amount")), 0).alias("amount"),
        archive_year(F.col("path")).alias("year"),
        archive_quarter(F.col("path")).alias("quarter"),
    )


def _expanded(
    blobs: DataFrame, account: str | None = None, head_chars: int | None = archives.LAYOUT_HEAD
) -> tuple[DataFrame, DataFrame, int, DataFrame]:
    """Expense records of the archives, expanded once and kept in the shared checkpoint folder.

    Returns the records of readable archives, each member's layout from its
    header record, the widest header, and one error row per corrupt archive.
    Of ledgers only the lines of ``account`` are kept, if any.
    """
    checkpoint_dir(blobs.sparkSession)
    expanded = archives.expense_records(blobs, account, head_chars).checkpoint(eager=True)
    records = expanded.filter(F.col("error").isNull())
    errors = expanded.filter(F.col("error").isNotNull()).select("path", "error")
    headers = records.filter(F.col("record_no") == 0).select("path", "member", F.col("line").alias("header"))
    lay = archives.detect_layout(headers, head_chars).checkpoint(eager=True)
    return records, lay, archives.header_width(lay), errors


def generic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic expense members read into tax id, name, amount and period rows."""
    records, lay, width, _ = _expanded(_blobs(spark, tables_dir))
    return _generic_rows(records, lay, width)


def _ledger_rows(records: DataFrame, lay: DataFrame, width: int) -> DataFrame:
    pos = archives.ledger_positions(lay, width)
    rows = records.filter(F.col("record_no") >= 1).join(pos, ["path", "member"], "inner")
    rows = rows.withColumn("_f", archives.split_fields(F.col("line"), F.lit(";"), width))
    account = strip_ws(F.element_at(F.col("_f"), F.col("pos_cd_conta_contabil")))
    return rows.filter(account == ledger.CLAIMS_ACCOUNT).select(
        "path",
        "member",
        "record_no",
        clean_reg_id(F.element_at(F.col("_f"), F.col("pos_reg_ans"))).alias("reg_id"),
        parse_money(F.element_at(F.col("_f"), F.col("pos_vl_saldo_final")), 0).alias("amount"),
        archive_year(F.col("path")).alias("year"),
        archive_quarter(F.col("path")).alias("quarter"),
    )


def newest_archive_paths(blobs: DataFrame, n: int = NEWEST_PERIODS) -> list[str]:
    """Paths of the archives bearing the ``n`` newest quarterly names (a small, bounded list)."""
    chosen = ledger.newest_archives(blobs.select(F.col("path").alias("archive")).distinct(), n)
    return [r["archive"] for r in chosen.collect()]


def consolidate_archives_with_errors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Claims-expense rows per operator and quarter straight from the landed archives.

    Ledger members join the registry by registration; generic members carry
    their own tax id. The first row per (tax_id, year, quarter) wins: ledger
    rows before generic rows, then path, member order and record number.
    """
    blobs = _blobs(spark, tables_dir)
    paths = newest_archive_paths(blobs, NEWEST_PERIODS)
    if not paths:
        raise ValueError("no quarterly archive found among the landed archives")
    records, lay, width, errors = _expanded(blobs.filter(F.col("path").isin(paths)), ledger.CLAIMS_ACCOUNT, None)

    def order(kind: int):
        return F.struct(
            F.lit(kind), F.col("path"), ledger.member_rank(F.col("member")), F.col("member"), F.col("record_no")
        )

    led = _ledger_rows(records, lay, width).filter(F.col("amount") > 0).withColumn("_order", order(0))
    ident = registry.identity_lookup(read_table(spark, tables_dir, "registry_rows"))
    per_reg = first_per_key(
        led.select("reg_id", "year", "quarter", "amount", "_order"), ["reg_id", "year", "quarter"], ["_order"]
    )
    led_rows = per_reg.join(ident, "reg_id", "inner").select("tax_id", "legal_name", "year", "quarter", "amount", "_order")
    gen = _generic_rows(records, lay, width).filter((F.col("amount") > 0) & F.col("tax_id").isNotNull())
    gen_rows = gen.withColumn("_order", order(1)).select("tax_id", "legal_name", "year", "quarter", "amount", "_order")
    first = first_per_key(led_rows.unionByName(gen_rows), ["tax_id", "year", "quarter"], ["_order"])
    out = first.select(
        "tax_id",
        "legal_name",
        F.col("quarter").cast("smallint").alias("quarter"),
        F.col("year").cast("smallint").alias("year"),
        "amount",
    )
    return out, errors


def consolidate_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims-expense rows per operator and quarter straight from the landed archives."""
    return consolidate_archives_with_errors(spark, tables_dir)[0]


def index_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved links of the stored directory pages."""
    return index_pages.index_links(read_table(spark, tables_dir, "index_pages"))


def period_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly archives listed in the directory pages with their period."""
    return index_pages.period_manifest(index_links(spark, tables_dir))


def latest_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three newest quarterly archives of the manifest."""
    return index_pages.latest_periods(period_manifest(spark, tables_dir), NEWEST_PERIODS)


# Reference SQL over the raw tables, stating what each query returns.

LANDED_MANIFEST_SQL = f"""SELECT path, {sql_year('path')} AS year, {sql_quarter('path')} AS quarter, modified_at, length
FROM archive_blobs WHERE {sql_year('path')} IS NOT NULL"""

INDEX_LINKS_SQL = f"""WITH raw AS (
  SELECT url, regexp_extract_all(html, '(?i)<a\\s+href\\s*=\\s*"([^"]*)"', 1) AS hrefs FROM index_pages
), kept AS (
  SELECT url, list_filter(list_transform(hrefs, lambda h: {strip('h')}),
                          lambda h: h NOT IN ('../', '..', '/') AND NOT starts_with(h, '?')) AS links
  FROM raw
), flat AS (
  SELECT url, unnest(links) AS href, unnest(generate_series(1, len(links))) AS position FROM kept
)
SELECT url, CAST(position AS INTEGER) AS position,
       CASE WHEN contains(href, '://') THEN href
            WHEN starts_with(href, '/') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)', 1) || href
            ELSE (CASE WHEN ends_with(url, '/') THEN url ELSE url || '/' END) || href END AS link
FROM flat"""

PERIOD_MANIFEST_SQL = f"""SELECT url, {sql_year('url')} AS year, {sql_quarter('url')} AS quarter
FROM (SELECT DISTINCT link AS url FROM ({INDEX_LINKS_SQL}) l) d
WHERE {sql_year('url')} IS NOT NULL"""

LATEST_PERIODS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY year DESC, quarter DESC, url) AS INTEGER) AS rank,
       url, year, quarter
FROM ({PERIOD_MANIFEST_SQL}) m ORDER BY year DESC, quarter DESC, url LIMIT 3"""
