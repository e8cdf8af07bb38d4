"""Incremental jobs over landed tables read as file streams.

Every job is a Structured Streaming query with a checkpoint and a
``foreachBatch`` sink that writes each micro-batch's output under
``batch_id=<id>`` with an overwrite. A batch replayed after a failure
rewrites the same folder, so restarts neither lose nor repeat input; the
stream's checkpoint records which files were consumed, so a run with
nothing new adds nothing. Results are read back from the written folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.currency import calendar_months, filter_valid_quotes, monthly_average
from ledgerflow.operators.ledger import filter_entity, latest_snapshot, row_digest
from ledgerflow.plans.ingest import load_by_name, not_fetched_ok
from ledgerflow.plans.manifest import build_manifest
from ledgerflow.plans.rates import latest_quote_pages, offered_days, quote_page_cells
from ledgerflow.functions.text import parse_locale_number
from ledgerflow.schemas import RATE_YEARS, STAGING_COLUMNS, STAGING_SCHEMA
from ledgerflow.session import run_folder
from ledgerflow.sources.tables import load_table, stream_table


def run_to_end(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a batch-partitioned folder; ``batch_id`` comes back as a column."""
    full = T.StructType(list(schema) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).option("basePath", folder).parquet(folder)


def _init(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Create empty state on the first start; a restart finds and keeps what is there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)


# ---------------------------------------------------------------- archives


def ingest_stream(spark: SparkSession, responses: DataFrame, out: str) -> None:
    """Ingest landed responses as they arrive: staging rows and rejects per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = load_by_name(batch)
        _write_batch(load.rows, f"{out}/staging", batch_id)
        rejects = not_fetched_ok(batch).select(
            "response_id", F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"), F.lit("none"))).alias("reason")
        ).unionByName(load.expansion.unreadable.select("response_id", F.col("error").alias("reason")))
        _write_batch(rejects, f"{out}/rejects", batch_id)

    run_to_end(responses, handle, f"{out}/_checkpoint")


def incremental_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed downloads into staging, each response exactly once; rejects recorded."""
    out = run_folder(spark, "incremental_ingest")
    ingest_stream(spark, stream_table(spark, data_dir, "download_responses"), out)
    cols = [*STAGING_COLUMNS, "response_id", "member", "line_no"]
    return spark.read.option("basePath", f"{out}/staging").parquet(f"{out}/staging").select(*cols)


# ---------------------------------------------------------------- staging


# Rows that one task of the duplicate audit compares: some 100 MB in memory.
AUDIT_ROWS_PER_TASK = 200_000

_DISTINCT_SCHEMA = T.StructType([T.StructField("anio", T.IntegerType()), T.StructField("row_digest", T.BinaryType())])


def duplicate_audit_stream(spark: SparkSession, rows: DataFrame, out: str) -> None:
    """Keep per-year row counts and the digest of every distinct row seen so far.

    Rows are compared by :func:`row_digest`, so that a task holds 32 bytes a
    row instead of its 52 columns, and the number of tasks follows the number
    of rows, so that larger batches need no more memory. The digests are stored as
    ``distinct/anio=<Y>/batch_id=<N>``, so a batch compares its rows only
    with those of the years it holds (directory pruning), and a replayed
    batch replaces exactly its own partitions (dynamic partition overwrite).
    """
    spark.createDataFrame([], T.StructType([*_DISTINCT_SCHEMA, T.StructField("batch_id", T.LongType())])).write.mode(
        "ignore"
    ).partitionBy("anio", "batch_id").parquet(f"{out}/distinct")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("anio").agg(F.count(F.lit(1)).alias("n_rows"))
        _write_batch(counts, f"{out}/counts", batch_id)
        # The years of one batch and their row counts: a short list of integers.
        n_rows = dict(spark.read.parquet(f"{out}/counts/batch_id={batch_id}").select("anio", "n_rows").collect())
        seen = _read(spark, f"{out}/distinct", _DISTINCT_SCHEMA).where(
            F.col("anio").isin(list(n_rows)) & (F.col("batch_id") < batch_id)
        )
        tasks = (sum(n_rows.values()) + seen.count()) // AUDIT_ROWS_PER_TASK + 1
        rows_now = batch.select(
            "anio", row_digest(batch, STAGING_COLUMNS).alias("row_digest"), F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        first_seen = (
            rows_now.unionByName(seen)
            .repartition(tasks, "anio", "row_digest")
            .groupBy("anio", "row_digest")
            .agg(F.min("batch_id").alias("batch_id"))
        )
        (
            first_seen.where(F.col("batch_id") == batch_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("anio", "batch_id")
            .parquet(f"{out}/distinct")
        )

    run_to_end(rows, handle, f"{out}/_checkpoint")


def streaming_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: rows, distinct rows and surplus copies, counted as rows stream in."""
    out = run_folder(spark, "stream_duplicate_audit")
    duplicate_audit_stream(spark, stream_table(spark, data_dir, "budget_lines").select(*STAGING_COLUMNS), out)
    counts = spark.read.parquet(f"{out}/counts").groupBy("anio").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    distinct = _read(spark, f"{out}/distinct", _DISTINCT_SCHEMA).groupBy("anio").agg(
        F.count(F.lit(1)).alias("n_distinct")
    )
    return counts.join(distinct, "anio", "left").select(
        "anio",
        "n_rows",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        (F.col("n_rows") - F.coalesce("n_distinct", F.lit(0))).cast("bigint").alias("redundant"),
    )


def current_periods(state: DataFrame) -> DataFrame:
    """The current rows of a period-versioned state: for each period, the rows
    of the newest batch that rewrote it."""
    newest = state.groupBy("anio", "mes").agg(F.max("batch_id").alias("batch_id"))
    return state.join(newest, ["anio", "mes", "batch_id"], "left_semi")


def latest_snapshot_stream(spark: SparkSession, rows: DataFrame, out: str) -> None:
    """Maintain the ministry's latest-report rows as staging rows arrive.

    Batch ``v`` rewrites only the periods it touches: their new rows are
    ``latest_snapshot(current rows of those periods ∪ batch rows)``, written
    under ``anio=<Y>/mes=<M>/batch_id=v``, so a batch reads the folders of its
    own periods only. A newer cut-off replaces its period's rows, an older
    one changes nothing, ties add rows; other periods are left as they are.
    A replayed batch reads only versions older than itself, so it rewrites
    the same rows.
    """
    keys = ("anio", "mes", "batch_id")
    spark.createDataFrame([], T.StructType([*STAGING_SCHEMA, T.StructField("batch_id", T.LongType())])).write.mode(
        "ignore"
    ).partitionBy(*keys).parquet(f"{out}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        entity = filter_entity(batch.select(*STAGING_COLUMNS)).where(
            F.col("anio").isNotNull() & F.col("mes").isNotNull() & F.col("fechaCorte").isNotNull()
        )
        # The periods of one batch: a short list of months.
        period = F.col("anio") * 100 + F.col("mes")
        touched = [r[0] for r in entity.select(period).distinct().collect()]
        earlier = _read(spark, f"{out}/state", STAGING_SCHEMA).where(period.isin(touched) & (F.col("batch_id") < batch_id))
        previous = current_periods(earlier).select(*STAGING_COLUMNS)
        (
            latest_snapshot(previous.unionByName(entity))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .hint("rebalance", "anio", "mes")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(f"{out}/state")
        )

    run_to_end(rows, handle, f"{out}/_checkpoint")


def streaming_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ministry's latest-report rows, maintained as staging rows stream in."""
    out = run_folder(spark, "stream_latest_snapshot")
    latest_snapshot_stream(spark, stream_table(spark, data_dir, "budget_lines"), out)
    return current_periods(_read(spark, f"{out}/state", STAGING_SCHEMA)).select(*STAGING_COLUMNS)


# ---------------------------------------------------------------- rates

_CELL_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("anio", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("dia", T.IntegerType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("raw", T.StringType()),
    ]
)


def monthly_rates_stream(spark: SparkSession, quote_pages: DataFrame, calendar_pages: DataFrame, out: str, years=RATE_YEARS) -> None:
    """Re-emit the rate of every month a batch of quote pages touches.

    Extracted cells accumulate under ``cells``; for the touched months the
    rate is recomputed from all cells seen so far (latest save per offered
    day), so a page saved months late updates its month.
    """
    _init(spark, f"{out}/cells", _CELL_SCHEMA)
    offered = offered_days(calendar_pages).checkpoint(eager=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = quote_page_cells(batch)
        _write_batch(cells, f"{out}/cells", batch_id)
        all_cells = _read(spark, f"{out}/cells", _CELL_SCHEMA).where(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = spark.read.parquet(f"{out}/cells/batch_id={batch_id}").select("anio", "mes").distinct()
        latest = latest_quote_pages(all_cells.join(touched, ["anio", "mes"], "left_semi"))
        quotes = offered.join(latest, ["anio", "mes", "dia"]).select(
            "anio", "mes", parse_locale_number("raw").alias("quote")
        )
        rates = touched.join(monthly_average(filter_valid_quotes(quotes, years)), ["anio", "mes"], "left")
        _write_batch(rates.select("anio", "mes", "compra"), f"{out}/rates", batch_id)

    run_to_end(quote_pages, handle, f"{out}/_checkpoint")


def streaming_monthly_rates(spark: SparkSession, data_dir: str, years=RATE_YEARS) -> DataFrame:
    """Monthly dollar rates kept current while saved quote pages stream in."""
    out = run_folder(spark, "stream_monthly_rates")
    monthly_rates_stream(
        spark,
        stream_table(spark, data_dir, "quote_pages"),
        load_table(spark, data_dir, "calendar_pages"),
        out,
        years,
    )
    emitted = spark.read.parquet(f"{out}/rates")
    current = emitted.groupBy("anio", "mes").agg(F.max_by("compra", "batch_id").alias("compra"))
    return (
        calendar_months(spark, years)
        .join(current, ["anio", "mes"], "left")
        .select("anio", "mes", "compra")
    )


# ---------------------------------------------------------------- listing pages


def new_links_stream(spark: SparkSession, pages: DataFrame, out: str) -> None:
    """Per batch: each manifest URL's earliest sighting in the batch, and the
    URLs announced for the first time."""
    seen_schema = T.StructType([T.StructField("url", T.StringType())])
    _init(spark, f"{out}/announced", seen_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        manifest = build_manifest(batch).join(batch.select("page_id", "fetched_at"), "page_id")
        first = manifest.groupBy("url").agg(
            F.min_by(F.struct("page_id", "fetched_at", "file_name"), F.struct("fetched_at", "page_id")).alias("_f")
        ).select("url", "_f.file_name", F.col("_f.page_id").alias("first_page_id"), F.col("_f.fetched_at").alias("first_seen"))
        _write_batch(first, f"{out}/sightings", batch_id)
        announced = _read(spark, f"{out}/announced", seen_schema).where(F.col("batch_id") < batch_id)
        _write_batch(first.select("url").join(announced, "url", "left_anti"), f"{out}/announced", batch_id)

    run_to_end(pages, handle, f"{out}/_checkpoint")


def streaming_new_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive URL with the page and time it was first seen, as listing pages stream in."""
    out = run_folder(spark, "stream_new_links")
    new_links_stream(spark, stream_table(spark, data_dir, "listing_pages"), out)
    sightings = spark.read.parquet(f"{out}/sightings")
    return sightings.groupBy("url").agg(
        F.min_by(F.struct("file_name", "first_page_id", "first_seen"), F.struct("first_seen", "first_page_id")).alias("_f")
    ).select("url", "_f.file_name", "_f.first_page_id", "_f.first_seen")
