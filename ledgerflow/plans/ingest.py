"""Landed downloads to the typed staging ledger, with quarantine and audit.

The expansion of archives runs once and is checkpointed to the shared
checkpoint folder; every derived table (records, members, archive status,
header layouts) reads that materialized result, so the Python work is never
repeated and a lost executor does not force re-reading the archives.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_checked
from ledgerflow.plans.manifest import manifest_of
from ledgerflow.schemas import STAGING_COLUMNS
from ledgerflow.session import checkpoint_root, run_folder
from ledgerflow.sources.archives import (
    bind_by_name,
    bind_by_position,
    cast_staging,
    expand_archives,
    header_positions,
)
from ledgerflow.sources.tables import append_table, create_table, load_table

SOURCE_COLUMNS = ("response_id", "member", "line_no")


def fetched_ok(responses: DataFrame) -> DataFrame:
    """Responses with status 200; failed requests (NULL status) and other codes drop out."""
    return responses.where(F.col("status") == 200)


def not_fetched_ok(responses: DataFrame) -> DataFrame:
    """Responses that did not return status 200, failed requests included."""
    return responses.where(~F.col("status").eqNullSafe(200))


@dataclass
class Expansion:
    """The materialized expansion of status-200 responses."""

    responses: DataFrame  # status-200 responses without content
    rows: DataFrame  # expand_archives output, checkpointed

    @property
    def archives(self) -> DataFrame:
        return self.rows.where(F.col("kind") == "archive").select(
            "response_id", "archive_bytes", "n_members", "error"
        )

    @property
    def unreadable(self) -> DataFrame:
        return self.archives.where(F.col("error").isNotNull()).select("response_id", "error")

    @property
    def members(self) -> DataFrame:
        return self.rows.where(F.col("kind") == "member").select(
            "response_id",
            "member",
            "size",
            "archive_bytes",
            F.col("member").endswith(".csv").alias("is_csv"),
        )

    @property
    def csv_lines(self) -> DataFrame:
        """Records of CSV members of readable archives (header rows included)."""
        lines = self.rows.where(F.col("kind") == "line")
        return join_checked(lines, self.unreadable.select("response_id"), ["response_id"], "left_anti")


def expand(responses: DataFrame, read: str = "lines") -> Expansion:
    """Expand the status-200 responses once and checkpoint the result; ``read``
    is how far archives are read (see :func:`expand_archives`)."""
    ok = fetched_ok(responses)
    spark = responses.sparkSession
    checkpoint_root(spark)
    slots = spark.sparkContext.defaultParallelism
    if ok.rdd.getNumPartitions() < slots:
        # A small landing table arrives as one split; spread its archives so
        # every slot expands some. Large tables already have enough splits and
        # are not shuffled.
        ok = ok.repartition(slots, "response_id")
    # One archive per Parquet and Arrow batch, so a batch never holds many large
    # bodies; the settings only need to hold while the expansion runs.
    keys = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    previous = {key: spark.conf.get(key) for key in keys}
    try:
        for key in keys:
            spark.conf.set(key, "1")
        rows = expand_archives(ok, read).checkpoint(eager=True)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    return Expansion(ok.drop("content"), rows)


@dataclass
class StagingLoad:
    rows: DataFrame  # typed staging rows + response_id, member, line_no
    rejected_members: DataFrame  # response_id, member, reason
    expansion: Expansion


def _load(expansion: Expansion, by: str) -> StagingLoad:
    """Bind and cast every line once; what follows reads the typed lines back,
    and only the columns it needs."""
    spark = expansion.rows.sparkSession
    lines = expansion.csv_lines
    data = lines.where(F.col("line_no") >= 1).select("response_id", "member", "line_no", "fields")
    if by == "name":
        headers = lines.where(F.col("line_no") == 0).select(
            "response_id", "member", F.col("fields").alias("header")
        )
        raw = bind_by_name(data, header_positions(headers))
    else:
        raw = bind_by_position(data)
    path = run_folder(spark, "typed_lines")
    cast_staging(raw).write.parquet(path)
    typed = spark.read.parquet(path)
    rejected = (
        typed.groupBy("response_id", "member")
        .agg(F.count_if("_bad").alias("_n_bad"), F.min(F.when(F.col("_bad"), F.col("line_no"))).alias("_first"))
        .where(F.col("_n_bad") > 0)
        .select(
            "response_id",
            "member",
            F.format_string("%d line(s) with values that do not parse, first at line %d", "_n_bad", "_first").alias("reason"),
        )
    )
    rows = join_checked(typed, rejected.select("response_id", "member"), ["response_id", "member"], "left_anti")
    rows = rows.select(*STAGING_COLUMNS, *SOURCE_COLUMNS)
    return StagingLoad(rows, rejected, expansion)


def load_by_name(responses: DataFrame) -> StagingLoad:
    """Typed staging rows, each member bound by its own header names."""
    return _load(expand(responses), "name")


def load_by_position(responses: DataFrame) -> StagingLoad:
    """Typed staging rows, fields bound by position as a bulk SQL loader does."""
    return _load(expand(responses), "position")


def load_audit(load: StagingLoad) -> DataFrame:
    """Per status-200 response: bytes, members, CSV members, rows loaded and
    whether it loaded completely."""
    exp = load.expansion
    arch = exp.archives
    readable = F.col("error").isNull()
    n_csv = exp.members.groupBy("response_id").agg(F.count_if("is_csv").cast("bigint").alias("_n_csv"))
    n_rows = load.rows.groupBy("response_id").agg(F.count(F.lit(1)).alias("_n_rows"))
    n_rejected = load.rejected_members.groupBy("response_id").agg(F.count(F.lit(1)).alias("_n_rej"))
    joined = (
        exp.responses.select("response_id", "url")
        .join(arch, "response_id", "left")
        .join(n_csv, "response_id", "left")
        .join(n_rows, "response_id", "left")
        .join(n_rejected, "response_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "response_id",
        "url",
        "archive_bytes",
        F.when(readable, F.col("n_members").cast("bigint")).otherwise(zero).alias("n_members"),
        F.when(readable, F.coalesce("_n_csv", zero)).otherwise(zero).alias("n_csv"),
        F.when(readable, F.coalesce("_n_rows", zero)).otherwise(zero).alias("n_rows"),
        (readable & F.col("_n_rej").isNull()).alias("loaded"),
    )


def load_totals(load: StagingLoad) -> DataFrame:
    """Load totals as (metric, value) rows: CSV members found, CSV members
    loaded and rows loaded."""
    exp = load.expansion
    csv_found = exp.members.where("is_csv").join(exp.unreadable, "response_id", "left_anti")
    marked = csv_found.join(
        load.rejected_members.select("response_id", "member", F.lit(True).alias("_rejected")),
        ["response_id", "member"],
        "left",
    )
    found = marked.agg(F.count(F.lit(1)).alias("value")).select(F.lit("csv_members_found").alias("metric"), "value")
    loaded = marked.agg(F.count_if(F.col("_rejected").isNull()).cast("bigint").alias("value")).select(
        F.lit("csv_members_loaded").alias("metric"), "value"
    )
    rows = load.rows.agg(F.count(F.lit(1)).alias("value")).select(F.lit("rows_loaded").alias("metric"), "value")
    return found.unionByName(loaded).unionByName(rows)


def write_audit(load: StagingLoad, target: str) -> DataFrame:
    """Write ``target/audit`` and ``target/audit_totals``; return the audit as written."""
    load_audit(load).write.parquet(f"{target}/audit")
    load_totals(load).write.parquet(f"{target}/audit_totals")
    return load.rows.sparkSession.read.parquet(f"{target}/audit")


def header_layouts(expansion: Expansion) -> DataFrame:
    """CSV members grouped by their exact header line, with how they differ
    from the staging column order."""
    lines = expansion.csv_lines
    headers = lines.where(F.col("line_no") == 0).select("response_id", "member", "header_text", "fields")
    counts = lines.where(F.col("line_no") >= 1).groupBy("response_id", "member").agg(F.count(F.lit(1)).alias("_n"))
    per_member = headers.join(counts, ["response_id", "member"], "left")
    staging = F.array(*[F.lit(c) for c in STAGING_COLUMNS])
    grouped = per_member.groupBy(F.col("header_text").alias("header")).agg(
        F.count(F.lit(1)).alias("n_members"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.first("fields").alias("_fields"),
    )
    return grouped.select(
        "header",
        "n_members",
        "n_rows",
        (F.col("_fields") == staging).alias("in_table_order"),
        F.filter(staging, lambda c: ~F.array_contains(F.col("_fields"), c)).alias("missing_columns"),
    )


def failed_requests(responses: DataFrame) -> DataFrame:
    """Requests without a usable answer, and whether a later request for the
    same URL returned status 200."""
    last_ok = fetched_ok(responses).groupBy("url").agg(F.max("fetched_at").alias("_last_ok"))
    failed = not_fetched_ok(responses).select("response_id", "url", "status", "fetched_at")
    return failed.join(last_ok, "url", "left").select(
        "response_id",
        "url",
        "status",
        "fetched_at",
        F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("retried_ok"),
    )


def archive_states(manifest: DataFrame, requests: DataFrame, responses: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per archive URL of the manifest with what became of it.

    ``requests`` names the manifest URL behind each response. An archive is
    ``loaded`` when a response loaded completely with at least one row, else
    ``incomplete`` when one had status 200, else ``failed`` when there was any
    response, else ``missing``.
    """
    complete = audit.select("response_id", (F.col("loaded") & (F.col("n_rows") > 0)).alias("complete"))
    answers = (
        responses.select("response_id", "status", "fetched_at")
        .join(requests.where(F.col("manifest_url").isNotNull()), "response_id")
        .join(complete, "response_id", "left")
        .groupBy(F.col("manifest_url").alias("url"))
        .agg(
            F.count(F.lit(1)).alias("n_responses"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.bool_or("complete").alias("complete"),
            F.bool_or(F.col("status") == 200).alias("answered"),
        )
    )
    state = (
        F.when(F.col("complete"), "loaded")
        .when(F.col("answered"), "incomplete")
        .when(F.col("n_responses").isNotNull(), "failed")
        .otherwise("missing")
    )
    return manifest.select("url", "file_name").distinct().join(answers, "url", "left").select(
        "url", "file_name", F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"), "last_fetched_at", state.alias("state")
    )


# ---------------------------------------------------------------- jobs


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "download_responses")


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every landed ZIP with its size and whether it loads as CSV."""
    return expand(_responses(spark, data_dir), read="directory").members


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-200 responses whose archive cannot be read, with the reason."""
    exp = expand(_responses(spark, data_dir), read="bytes")
    return exp.unreadable.join(exp.responses.select("response_id", "url", "fetched_at"), "response_id").select(
        "response_id", "url", "fetched_at", F.col("error").alias("reason")
    )


def archive_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed response: bytes, members, CSV members, rows loaded, loaded flag.

    Writes the audit and, beside it, the totals: CSV members found and loaded,
    and rows loaded. Returns the audit as written.
    """
    return write_audit(load_by_name(_responses(spark, data_dir)), run_folder(spark, "load_audit"))


def failed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that failed, and whether a later one for the same URL succeeded."""
    return failed_requests(_responses(spark, data_dir))


def download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the download manifest against what landed.

    Writes the state of each archive and, beside it, the totals: archives in
    the manifest and archives loaded. Returns the states as written.
    """
    target = run_folder(spark, "download_completeness")
    audit = write_audit(load_by_name(_responses(spark, data_dir)), target)
    requests = load_table(spark, data_dir, "download_requests")
    archive_states(manifest_of(spark, data_dir), requests, _responses(spark, data_dir), audit).write.parquet(f"{target}/archives")
    states = spark.read.parquet(f"{target}/archives")
    states.agg(
        F.count(F.lit(1)).alias("archives_in_manifest"), F.count_if(F.col("state") == "loaded").alias("archives_loaded")
    ).write.parquet(f"{target}/totals")
    return states


def csv_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV members grouped by header layout."""
    return header_layouts(expand(_responses(spark, data_dir)))


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows loaded from the landed downloads (not written)."""
    return load_by_name(_responses(spark, data_dir)).rows


def ingest_archives_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every CSV member of the landed downloads into typed staging rows.

    Writes, below a fresh run folder: the staging rows, the quarantine of
    unreadable archives and rejected members (with reasons), the load audit
    per archive with totals, and the list of non-200 responses. Returns the
    staging rows as written.
    """
    responses = _responses(spark, data_dir)
    load = load_by_name(responses)
    target = run_folder(spark, "ingest_archives")
    load.rows.write.mode("overwrite").parquet(f"{target}/staging")
    quarantine = load.expansion.unreadable.select(
        "response_id", F.lit(None).cast("string").alias("member"), F.col("error").alias("reason")
    ).unionByName(load.rejected_members)
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    write_audit(load, target)
    failed_requests(responses).write.mode("overwrite").parquet(f"{target}/not_fetched")
    return spark.read.parquet(f"{target}/staging")


def staging_load_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV members by column position; members with unparsable values are
    rejected whole and listed with the reason beside the appended rows."""
    load = load_by_position(_responses(spark, data_dir))
    target = run_folder(spark, "staging_by_position")
    load.rows.write.mode("overwrite").parquet(f"{target}/staging")
    load.rejected_members.write.mode("overwrite").parquet(f"{target}/rejected_members")
    return spark.read.parquet(f"{target}/staging")


def append_to_staging(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the rows loaded from landed downloads to the staging table ``table``.

    Without a name, a new table that starts as ``budget_lines`` is made first.
    Every run appends the same rows once more. Returns the table after the append.
    """
    if table is None:
        table = f"ledgerflow_staging_{uuid.uuid4().hex[:12]}"
        start = load_table(spark, data_dir, "budget_lines").select(*STAGING_COLUMNS)
        create_table(spark, table, start.schema, location=run_folder(spark, "staging_append"))
        append_table(start, table)
    loaded = load_by_name(_responses(spark, data_dir)).rows
    append_table(loaded.select(*spark.table(table).columns), table)
    return spark.table(table)


# DuckDB statement over the landed tables stating what failed_downloads returns.
FAILED_DOWNLOADS_SQL = """
SELECT r.response_id, r.url, r.status, r.fetched_at,
       EXISTS (SELECT 1 FROM download_responses o
               WHERE o.url = r.url AND o.status = 200 AND o.fetched_at > r.fetched_at) AS retried_ok
FROM download_responses r
WHERE r.status IS DISTINCT FROM 200
"""
