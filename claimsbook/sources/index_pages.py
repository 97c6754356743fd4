"""Stored directory-listing pages: link extraction and the quarterly archive manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsbook.functions.periods import archive_quarter, archive_year
from claimsbook.functions.text import strip_ws

# A double-quoted href that is the first attribute of an anchor, any letter case.
ANCHOR_HREF = r'(?i)<a\s+href\s*=\s*"([^"]*)"'
SKIPPED_LINKS = ("../", "..", "/")


def index_links(pages: DataFrame) -> DataFrame:
    """One row per kept link of each page, resolved against the page url as a directory."""
    raw = F.regexp_extract_all(F.col("html"), F.lit(ANCHOR_HREF), 1)
    trimmed = F.transform(raw, lambda h: strip_ws(h))
    kept = F.filter(trimmed, lambda h: ~h.isin(*SKIPPED_LINKS) & ~h.startswith("?"))
    rows = pages.select("url", F.posexplode(kept).alias("_pos", "_href"))
    base = F.when(F.col("url").endswith("/"), F.col("url")).otherwise(F.concat(F.col("url"), F.lit("/")))
    origin = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)", 1)
    link = (
        F.when(F.col("_href").contains("://"), F.col("_href"))
        .when(F.col("_href").startswith("/"), F.concat(origin, F.col("_href")))
        .otherwise(F.concat(base, F.col("_href")))
    )
    return rows.select("url", (F.col("_pos") + 1).cast("int").alias("position"), link.alias("link"))


def period_manifest(links: DataFrame) -> DataFrame:
    """Distinct links naming a quarterly archive, with year and quarter."""
    d = links.select(F.col("link").alias("url")).distinct()
    return d.select(
        "url", archive_year(F.col("url")).alias("year"), archive_quarter(F.col("url")).alias("quarter")
    ).filter(F.col("year").isNotNull())


def latest_periods(manifest: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest archives by (year, quarter), ties by url; counts archives, not periods."""
    order = [F.desc("year"), F.desc("quarter"), F.asc("url")]
    top = manifest.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "url", "year", "quarter")


def fetch_backlog(manifest: DataFrame, landed: DataFrame, damaged: DataFrame) -> DataFrame:
    """Listed archives of whose quarter no readable copy has landed.

    ``copies`` counts the damaged ones that did. ``landed`` holds path, year and
    quarter of the landed archives, and ``damaged`` the paths that can't be read.
    """
    marked = landed.join(damaged.select("path", F.lit(1).alias("damaged")).distinct(), "path", "left")
    held = marked.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("copies"), F.count("damaged").alias("damaged"))
    copies = F.coalesce("copies", F.lit(0)).cast("bigint")
    return (
        manifest.join(held, ["year", "quarter"], "left")
        .filter(F.col("copies").isNull() | (F.col("copies") == F.col("damaged")))
        .select("url", "year", "quarter", F.when(copies > 0, "damaged").otherwise("missing").alias("status"), copies.alias("copies"))
    )
