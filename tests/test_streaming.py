"""Incremental jobs end in the same state as their batch counterparts."""

from ledgerflow.plans import jobs
from ledgerflow.streaming import jobs as stream_jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streaming_latest_snapshot_equals_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert _rows(stream_jobs.streaming_latest_snapshot(spark, folder)) == _rows(jobs.latest_snapshot_rows(spark, folder))


def test_streaming_rates_equal_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert _rows(stream_jobs.streaming_monthly_rates(spark, folder)) == _rows(jobs.monthly_rates(spark, folder))


def test_streaming_duplicate_audit(spark, data_root):
    folder = f"{data_root}/sf0.001"
    staging = jobs.staging_rows(spark, folder)
    want = {r.anio: (r.n, r.d) for r in staging.groupBy("anio").agg({"*": "count"}).withColumnRenamed("count(1)", "n")
            .join(staging.distinct().groupBy("anio").count().withColumnRenamed("count", "d"), "anio").collect()}
    got = {r.anio: (r.n_rows, r.n_distinct) for r in stream_jobs.streaming_duplicate_audit(spark, folder).collect()}
    assert got == want


def test_ingest_restart_adds_nothing(spark, data_root, tmp_path):
    from ledgerflow.plans.ingest import load_by_name
    from ledgerflow.sources.tables import load_table, stream_table

    folder = f"{data_root}/sf0.01"
    out = str(tmp_path / "ingest")
    stream_jobs.ingest_stream(spark, stream_table(spark, folder, "download_responses", 1), out)
    first = _rows(spark.read.parquet(f"{out}/staging").drop("batch_id"))
    stream_jobs.ingest_stream(spark, stream_table(spark, folder, "download_responses", 1), out)
    second = _rows(spark.read.parquet(f"{out}/staging").drop("batch_id"))
    assert first == second
    batch = load_by_name(load_table(spark, folder, "download_responses")).rows
    assert first == _rows(batch.select(*spark.read.parquet(f"{out}/staging").drop("batch_id").columns))
    rejects = spark.read.parquet(f"{out}/rejects").select("response_id").collect()
    assert len(rejects) == len({r.response_id for r in rejects})


def test_latest_snapshot_stream_in_several_batches(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from ledgerflow.operators.ledger import filter_entity, latest_snapshot
    from ledgerflow.schemas import STAGING_COLUMNS

    staging = jobs.staging_rows(spark, f"{data_root}/sf0.01")
    landing = tmp_path / "landing"
    # Three arrivals split by cut-off year, so later batches bring both newer and older reports.
    ordered = staging.withColumn("_part", F.when(F.col("fechaCorte").isNull(), 2).otherwise(F.year("fechaCorte") % 3))
    for part in range(3):
        arrival = ordered.where(F.col("_part") == part).drop("_part").coalesce(1)
        arrival.write.mode("append").parquet(str(landing / "budget_lines.parquet"))
    stream = spark.readStream.schema(staging.schema).option("maxFilesPerTrigger", 1).parquet(str(landing / "budget_lines.parquet"))
    out = str(tmp_path / "out")
    stream_jobs.latest_snapshot_stream(spark, stream, out)
    assert spark.read.parquet(f"{out}/state").select("batch_id").distinct().count() == 3
    got = stream_jobs.current_periods(stream_jobs._read(spark, f"{out}/state", staging.schema)).select(*STAGING_COLUMNS)
    assert _rows(got) == _rows(latest_snapshot(filter_entity(staging)))


def _land_in_three(spark, df, order_col, landing):
    """Write ``df`` as three appended arrivals, latest values of ``order_col`` first."""
    from pyspark.sql import functions as F

    ranked = df.withColumn("_part", F.abs(F.hash(F.col(order_col).cast("string"))) % 3)
    for part in (2, 1, 0):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)


def test_rates_stream_out_of_order(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    pages = spark.read.parquet(f"{folder}/quote_pages.parquet")
    stream = _land_in_three(spark, pages, "saved_at", str(tmp_path / "quote_pages.parquet"))
    out = str(tmp_path / "out")
    stream_jobs.monthly_rates_stream(spark, stream, spark.read.parquet(f"{folder}/calendar_pages.parquet"), out)
    from pyspark.sql import functions as F

    emitted = spark.read.parquet(f"{out}/rates")
    assert emitted.select("batch_id").distinct().count() == 3
    current = {
        (r.anio, r.mes): r.compra
        for r in emitted.groupBy("anio", "mes").agg(F.max_by("compra", "batch_id").alias("compra")).collect()
    }
    batch = {(r.anio, r.mes): r.compra for r in jobs.monthly_rates(spark, folder).collect()}
    for key, value in batch.items():
        if key in current:
            assert current[key] == value or abs(current[key] - value) < 1e-9
        else:
            assert value is None


def test_new_links_stream_out_of_order(spark, data_root, tmp_path):
    from ledgerflow.plans.manifest import manifest_of

    folder = f"{data_root}/sf0.01"
    pages = spark.read.parquet(f"{folder}/listing_pages.parquet")
    stream = _land_in_three(spark, pages, "fetched_at", str(tmp_path / "listing_pages.parquet"))
    out = str(tmp_path / "out")
    stream_jobs.new_links_stream(spark, stream, out)
    announced = [r.url for r in spark.read.parquet(f"{out}/announced").collect()]
    assert len(announced) == len(set(announced))
    fetched = {r.page_id: r.fetched_at for r in pages.select("page_id", "fetched_at").collect()}
    first = {}
    for r in manifest_of(spark, folder).collect():
        candidate = (fetched[r.page_id], r.page_id)
        if r.url not in first or candidate < first[r.url]:
            first[r.url] = candidate
    assert set(announced) == set(first)


def test_duplicate_audit_stream_across_batches(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    folder = f"{data_root}/sf0.01"
    staging = jobs.staging_rows(spark, folder)
    # Every row lands twice, in different arrivals, so copies meet only across batches.
    doubled = staging.unionByName(staging)
    landing = str(tmp_path / "budget_lines.parquet")
    stream = _land_in_three(spark, doubled.withColumn("_r", F.rand(7)), "_r", landing)
    out = str(tmp_path / "out")
    stream_jobs.duplicate_audit_stream(spark, stream.drop("_r"), out)
    counts = {r.anio: r.n for r in spark.read.parquet(f"{out}/counts").groupBy("anio").agg(F.sum("n_rows").alias("n")).collect()}
    distinct = {
        r.anio: r.n
        for r in stream_jobs._read(spark, f"{out}/distinct", staging.schema).groupBy("anio").agg(F.count("*").alias("n")).collect()
    }
    want_rows = {r.anio: r.n for r in doubled.groupBy("anio").agg(F.count("*").alias("n")).collect()}
    want_distinct = {r.anio: r.n for r in staging.distinct().groupBy("anio").agg(F.count("*").alias("n")).collect()}
    assert counts == want_rows
    assert distinct == want_distinct


def test_duplicate_audit_bounds_the_rows_of_a_task(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from ledgerflow.schemas import STAGING_SCHEMA

    monkeypatch.setattr(stream_jobs, "AUDIT_ROWS_PER_TASK", 500)
    values = {"anio": F.lit(2024), "montoPagado": F.col("id") % 3000}
    lines = spark.range(4000).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA])
    lines.write.parquet(str(tmp_path / "budget_lines.parquet"))
    stream = spark.readStream.schema(STAGING_SCHEMA).parquet(str(tmp_path / "budget_lines.parquet"))
    out = str(tmp_path / "out")
    stream_jobs.duplicate_audit_stream(spark, stream, out)
    # Every task writes one file for the year, so a file's rows are those that one task held.
    distinct = spark.read.parquet(f"{out}/distinct")
    held = [r["count"] for r in distinct.groupBy(F.input_file_name()).count().collect()]
    assert sum(held) == 3000
    assert max(held) <= 500
    assert set(distinct.columns) == {"anio", "row_digest", "batch_id"}
