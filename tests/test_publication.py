"""The archives still to be fetched, and the publication refreshed as a whole."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from claimsbook.plans import jobs
from claimsbook.sinks.warehouse import current_version
from claimsbook.sources.tables import read_table


def _archive(text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("ledger.csv", text)
    return out.getvalue()


def test_backlog_of_listed_archives(spark, scratch):
    # Made-up listing page and archives, one of them cut short on purpose.
    names = ["1T2024.zip", "2T2024.zip", "3t2024.ZIP", "4T2024.zip", "old/3T2024.zip", "2024_1T.zip"]
    html = "".join(f'<a href="{n}">{n}</a>' for n in names)
    spark.createDataFrame([("https://files.invalid/", html)], "url string, html string").write.parquet(f"{scratch}/index_pages.parquet")
    whole, cut = _archive("a;b\n1;2\n"), _archive("a;b\n1;2\n")[:40]
    landed = [
        ("/in/a/1t2024.zip", whole),
        ("/in/a/2T2024.zip", cut),
        ("/in/b/2T2024.zip", whole),
        ("/in/a/3T2024.zip", cut),
        ("/in/b/3T2024.zip", cut),
        ("/in/a/2024_4T.zip", whole),
        ("/in/a/1T2025.zip", cut),
    ]
    blobs = spark.createDataFrame([(path, len(c), bytearray(c)) for path, c in landed], "path string, length long, content binary")
    blobs.selectExpr("path", "timestamp '2025-01-01' AS modified_at", "length", "content").write.parquet(f"{scratch}/archive_blobs.parquet")
    got = jobs.fetch_backlog(spark, scratch)
    assert sorted(map(tuple, got.collect())) == [
        ("https://files.invalid/3t2024.ZIP", 2024, 3, "damaged", 2),
        ("https://files.invalid/4T2024.zip", 2024, 4, "missing", 0),
        ("https://files.invalid/old/3T2024.zip", 2024, 3, "damaged", 2),
    ]


def test_refresh_replaces_all_tables_or_none(spark, sf001, scratch):
    root = os.path.join(scratch, "publication")
    first = sorted(map(tuple, jobs.run_refresh(spark, sf001, root).collect()))
    version = current_version(spark, root)
    assert sorted(map(tuple, jobs.run_refresh(spark, sf001, root).collect())) == first
    assert current_version(spark, root) != version
    version = current_version(spark, root)
    assert {"consolidado_despesas.csv", "consolidado_despesas.csv.gz", "despesas_agregadas.csv"} <= set(os.listdir(version))

    # Without a usable amount, or without a quarterly archive, the tables stay as they are.
    read_table(spark, sf001, "registry_rows").write.parquet(f"{scratch}/registry_rows.parquet")
    rows = read_table(spark, sf001, "ledger_rows").where("archive LIKE '2025/%'")
    for broken, message in [("vl_saldo_final", "no usable claims"), ("archive", "no quarterly archive")]:
        rows.withColumn(broken, rows[broken].substr(1, 0)).write.mode("overwrite").parquet(f"{scratch}/ledger_rows.parquet")
        with pytest.raises(ValueError, match=message):
            jobs.run_refresh(spark, scratch, root)
        assert current_version(spark, root) == version
