"""Structured Streaming jobs: incremental ingestion and merges that survive restarts.

Each job reads a landed table as a file stream and merges every micro-batch
into a Parquet table with ``foreachBatch``. Progress is tracked in a
checkpoint location, and every merge is idempotent (keyed anti-joins or
order-based replacement), so a batch replayed after a failure neither
loses nor repeats rows. The merged result never depends on how rows were
split into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsbook.functions.periods import archive_quarter, archive_year, quarter_end
from claimsbook.operators import filings, ledger, registry, requests
from claimsbook.operators.firstrow import first_per_key
from claimsbook.sinks.warehouse import Versions, current_version, publish_version, read_current
from claimsbook.sources import archives, index_pages
from claimsbook.sources.tables import stored_table, table_path

LEDGER_KEY = ["archive", "member", "line_no"]
PERIOD = ["year", "quarter"]
EXPENSES_SCHEMA = "tax_id string, legal_name string, quarter smallint, year smallint, amount decimal(18,2)"


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The landed table ``name`` as a file stream (new files become new micro-batches)."""
    path = table_path(tables_dir, name)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream reads folders: the table's own, or the one that holds its single file.
    if all(f.endswith(f"/{name}.parquet") for f in table.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``merge``, then stop."""
    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# -- ledger records -----------------------------------------------------------------

def ledger_merge(spark: SparkSession, table: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """Append typed, new ledger records; quarantine unreadable balances and blank registrations."""

    def without_stored(rows: DataFrame, path: str, periods: DataFrame | None = None) -> DataFrame:
        stored = stored_table(spark, path)
        if stored is None:
            return rows
        if periods is not None:
            among = F.lit(False)
            for y, q in periods.collect():
                among |= F.col("year").eqNullSafe(F.lit(y)) & F.col("quarter").eqNullSafe(F.lit(q))
            stored = stored.filter(among)
        return rows.join(stored.select(*LEDGER_KEY), LEDGER_KEY, "left_anti")

    def merge(batch: DataFrame, batch_id: int) -> None:
        typed = ledger.ledger_scan(batch)
        # Both outputs come from the batch and leave out what they hold already,
        # so a batch replayed after either write completes the other.
        reason = F.when(F.col("closing").isNull(), "unreadable closing balance").when(F.col("reg_id").isNull(), "blank registration")
        bad = ledger.typed_records(batch).select(*LEDGER_KEY, reason.alias("reason")).filter(F.col("reason").isNotNull()).distinct()
        without_stored(bad, quarantine).write.mode("append").parquet(quarantine)
        archive = F.col("archive")
        periods = batch.select("archive").distinct().select(archive_year(archive), archive_quarter(archive)).distinct()
        new = without_stored(typed, table, periods)
        new.repartition(*PERIOD, F.pmod(F.xxhash64("line_no"), F.lit(8))).write.mode("append").partitionBy(*PERIOD).parquet(table)

    return merge


def ingest_ledger(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Continuously turn landed ledger records into the typed ledger table; returns it."""
    run_until_caught_up(stream, ledger_merge(spark, table, table.rstrip("/") + "_quarantine"), checkpoint)
    return spark.read.parquet(table).select(
        *LEDGER_KEY,
        "landed_at",
        F.col("year").cast("smallint").alias("year"),
        F.col("quarter").cast("smallint").alias("quarter"),
        "reg_id",
        "account",
        "opening",
        "closing",
    )


# -- archives -----------------------------------------------------------------------


def archive_merge(spark: SparkSession, table: str) -> Callable[[DataFrame, int], None]:
    """Expand the archives of a batch not yet expanded and append their records."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("path", "content")
        done = stored_table(spark, table)
        if done is not None:
            new = new.join(done.select("path").distinct(), "path", "left_anti")
        recs = archives.archive_records(new.dropDuplicates(["path"]))
        recs.withColumn("archive", F.col("path")).write.mode("append").partitionBy("archive").parquet(table)

    return merge


def ingest_archives(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Expand each newly landed archive exactly once; returns the records table."""
    run_until_caught_up(stream, archive_merge(spark, table), checkpoint)
    return spark.read.parquet(table).select("path", "member", "record_no", "line", "error")


# -- request counts -----------------------------------------------------------------

LATE_TOLERANCE = "4 days"


def request_count_merge(spark: SparkSession, table: str) -> Callable[[DataFrame, int], None]:
    """Replace the counts of the (hour, endpoint) groups updated by the batch."""
    versions = Versions(spark, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upd = batch.select(F.col("window.start").alias("hour"), "endpoint", F.col("count").alias("requests"))
        stored = read_current(spark, table)
        if stored is not None:
            upd = stored.join(upd.select("hour", "endpoint"), ["hour", "endpoint"], "left_anti").unionByName(upd)
        versions.publish(upd.write.parquet)

    return merge


def count_requests(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Hourly request counts per endpoint, late rows within four days included; returns the table."""
    counts = (
        stream.withWatermark("requested_at", LATE_TOLERANCE)
        .groupBy(F.window("requested_at", "1 hour"), "endpoint")
        .count()
    )
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(request_count_merge(spark, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_current(spark, table)


# -- expenses upsert ----------------------------------------------------------------


def expense_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Where each period's rows are stored now: folders by ``<year>-<quarter>``."""
    listed = read_current(spark, table)
    return {} if listed is None else {r["period"]: r["path"] for r in listed.collect()}


def expenses_merge(spark: SparkSession, table: str, identity: DataFrame) -> Callable[[DataFrame, int], None]:
    """Merge a batch's claims lines into the expenses table by the first-row rule.

    Only the batch's periods are read back and written again, into new folders.
    A short list of all periods' folders then takes effect in one step, so a
    merge that stops halfway leaves the table as it was.
    """
    versions = Versions(spark, table)
    key = ["tax_id", "year", "quarter"]
    period = F.concat_ws("-", "year", "quarter")

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = ledger.claims_lines(batch).filter((F.col("amount") > 0) & F.col("year").isNotNull())
        lines = lines.withColumn("_order", ledger.record_order())
        per_reg = first_per_key(
            lines.select("reg_id", "year", "quarter", "amount", "_order"), ["reg_id", "year", "quarter"], ["_order"]
        )
        rows = per_reg.join(identity, "reg_id", "inner").select(*key, "legal_name", "amount", "_order")
        parts = expense_parts(spark, table)
        touched = [r[0] for r in lines.select(period).distinct().collect()]
        stored = [parts[p] for p in touched if p in parts]
        if stored:
            rows = spark.read.parquet(*stored).select(*rows.columns).unionByName(rows)
        merged = first_per_key(rows, key, ["_order"]).withColumn("period", period)
        path = f"{table.rstrip('/')}/periods-{uuid.uuid4().hex}"
        merged.repartition("period").write.partitionBy("period").parquet(path)
        written = stored_table(spark, path)
        if written is not None:
            parts |= {r["period"]: f"{path}/period={r['period']}" for r in written.select("period").distinct().collect()}
            versions.publish(spark.createDataFrame(list(parts.items()), "period string, path string").coalesce(1).write.parquet)

    return merge


def upsert_expenses(spark: SparkSession, stream: DataFrame, identity: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep the expenses table current as ledger members land; returns it."""
    run_until_caught_up(stream, expenses_merge(spark, table, identity), checkpoint)
    parts = expense_parts(spark, table)
    stored = spark.read.parquet(*parts.values()) if parts else spark.createDataFrame([], EXPENSES_SCHEMA)
    return stored.select(
        "tax_id",
        "legal_name",
        F.col("quarter").cast("smallint").alias("quarter"),
        F.col("year").cast("smallint").alias("year"),
        "amount",
    )


# -- registry upsert ----------------------------------------------------------------


def registry_merge(spark: SparkSession, table: str) -> Callable[[DataFrame, int], None]:
    """Merge a batch of snapshot rows: per tax id the greatest (snapshot_at, src_line) wins."""
    versions = Versions(spark, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cand = registry.snapshot_candidates(batch)
        latest = registry.last_per_key(cand, ["tax_id"], ["snapshot_at", "src_line"])
        stored = read_current(spark, table)
        merged = registry.last_per_key(
            stored.unionByName(latest.select(*stored.columns)), ["tax_id"], ["snapshot_at", "src_line"]
        )
        versions.publish(merged.write.parquet)

    return merge


def upsert_registry(spark: SparkSession, stream: DataFrame, operators: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Apply snapshot rows to the operator table as they arrive; returns the table."""
    if read_current(spark, table) is None:
        initial = operators.select(
            F.lit(None).cast("timestamp").alias("snapshot_at"), F.lit(None).cast("bigint").alias("src_line"),
            *registry.OPERATOR_COLUMNS,
        )
        publish_version(initial, table)
    run_until_caught_up(stream, registry_merge(spark, table), checkpoint)
    return read_current(spark, table).select(*registry.OPERATOR_COLUMNS)


# -- lookup bursts ------------------------------------------------------------------


def burst_merge(spark: SparkSession, table: str) -> Callable[[DataFrame, int], None]:
    """Join the bursts of a batch to those stored; a batch merged before is left out.

    A version names the last batch it holds, and becomes current with it in one step.
    """
    versions = Versions(spark, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = current_version(spark, table)
        if current is not None and int(current.rsplit("batch", 1)[1].split("-")[0]) >= batch_id:
            return
        bursts = requests.lookup_bursts(batch)
        if current is not None:
            bursts = spark.read.parquet(current).unionByName(bursts)
        versions.publish(requests.join_bursts(bursts).write.parquet, f"batch{batch_id}-")

    return merge


def watch_bursts(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep the bursts of lookups current as requests arrive, however late; returns them."""
    run_until_caught_up(stream, burst_merge(spark, table), checkpoint)
    return read_current(spark, table).select("tax_id", "started_at", "last_at", "requests")


# -- restated summary ---------------------------------------------------------------


def restated_merge(spark: SparkSession, table: str, registry_rows: DataFrame) -> Callable[[DataFrame, int], None]:
    """Let the lines of a batch replace earlier ones, and total the names again whose lines changed.

    The lines in force and the summary are one version, so they always belong
    together, and a batch merged twice changes nothing.
    """
    versions = Versions(spark, table)
    identity, lookup = registry.identity_lookup(registry_rows), registry.enrichment_lookup(registry_rows)
    key = ["tax_id", "year", "quarter"]

    def total(lines: DataFrame) -> DataFrame:
        filed = lines.select(
            F.lit(None).cast("long").alias("src_line"),
            F.col("tax_id").alias("cnpj"),
            F.col("legal_name").alias("razao_social"),
            F.col("amount").cast("string").alias("valor_despesas"),
        )
        return filings.summarize(filings.enrich(filings.validate_rows(filed), lookup))

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = ledger.claims_lines(batch).filter(F.col("year").isNotNull())
        latest = F.struct(
            -F.unix_micros("landed_at"), ledger.member_rank(F.col("member")), "member", "archive", "line_no"
        ).alias("_order")
        new = ledger.attach_identity(lines, identity).select(*key, "legal_name", "amount", latest)
        new = first_per_key(new, key, ["_order"])
        current = current_version(spark, table)
        stored = None if current is None else spark.read.parquet(f"{current}/lines")

        def write(path: str) -> None:
            if stored is None:
                new.write.parquet(f"{path}/lines")
                total(spark.read.parquet(f"{path}/lines")).write.parquet(f"{path}/summary")
                return
            first_per_key(stored.unionByName(new), key, ["_order"]).write.parquet(f"{path}/lines")
            merged = spark.read.parquet(f"{path}/lines")
            # Names on both sides of a replacement; a line without a name is in no total.
            replaced = merged.join(stored.select(*key, "_order"), [*key, "_order"], "left_anti").select(*key, "legal_name")
            before = stored.join(replaced.select(*key), key, "left_semi")
            names = replaced.select("legal_name").union(before.select("legal_name")).distinct()
            kept = spark.read.parquet(f"{current}/summary").join(names, "legal_name", "left_anti")
            kept.unionByName(total(merged.join(names, "legal_name", "left_semi"))).write.parquet(f"{path}/summary")

        versions.publish(write)

    return merge


def keep_summary(spark: SparkSession, stream: DataFrame, registry_rows: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep the summary per operator name and state current as ledgers land and are restated; returns it."""
    run_until_caught_up(stream, restated_merge(spark, table, registry_rows), checkpoint)
    return spark.read.parquet(f"{current_version(spark, table)}/summary").select(*filings.SUMMARY_COLUMNS)


# -- overdue archives ---------------------------------------------------------------

DUE_DAYS = 90
LATEST_LANDING = "7 days"


def watch_due_archives(spark: SparkSession, pages: DataFrame, blobs: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Listed quarterly archives of which no copy landed within ``DUE_DAYS`` of the quarter's end; returns them.

    Listing pages and landed archives are two streams. A listed archive waits
    for a landing of its quarter and is reported once both streams have passed
    its due time, landings up to ``LATEST_LANDING`` out of order included; only
    what is not yet due stays in the state. Each archive is written once, also
    after a restart.
    """
    link = F.col("link")
    listed = (
        index_pages.index_links(pages)
        .select(link.alias("url"), archive_year(link).alias("year"), archive_quarter(link).alias("quarter"))
        .filter(F.col("year").isNotNull())
        .withColumn("ended_at", quarter_end(F.col("year"), F.col("quarter")))
        .withWatermark("ended_at", "0 seconds")
    )
    path = F.col("path")
    landed = (
        blobs.select(archive_year(path).alias("landed_year"), archive_quarter(path).alias("landed_quarter"), "modified_at")
        .filter(F.col("landed_year").isNotNull())
        .withWatermark("modified_at", LATEST_LANDING)
    )
    in_time = F.expr(f"modified_at >= ended_at AND modified_at <= ended_at + INTERVAL {DUE_DAYS} DAYS")
    same = (F.col("year") == F.col("landed_year")) & (F.col("quarter") == F.col("landed_quarter"))
    overdue = listed.join(landed, same & in_time, "left_outer").filter(F.col("modified_at").isNull())
    q = (
        overdue.select("url", "year", "quarter", "ended_at")
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    found = spark.read.schema("url string, year smallint, quarter smallint, ended_at timestamp").parquet(table)
    return found.distinct().select("url", "year", "quarter", F.timestamp_add("DAY", F.lit(DUE_DAYS), "ended_at").alias("due_at"))
