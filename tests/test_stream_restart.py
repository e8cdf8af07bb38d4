"""Streams that stop and start again on the same folder end like one batch over everything."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import jobs
from ledgerflow.schemas import STAGING_COLUMNS
from ledgerflow.sources.tables import load_table, stream_table
from ledgerflow.streaming import jobs as streams


@pytest.fixture
def landing(spark, data_root, tmp_path):
    """Copies a table in two parts: the second lands when the returned function is called."""

    def land(name, key):
        table = load_table(spark, f"{data_root}/sf0.001", name)
        late = F.pmod(F.xxhash64(key), F.lit(3)) == 0
        path = str(tmp_path / f"{name}.parquet")
        table.where(~late | late.isNull()).repartition(3).write.parquet(path)
        return table, lambda: table.where(late).repartition(2).write.mode("append").parquet(path)

    return land


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def run_twice(start, finish):
    start()
    finish()
    start()


def test_folder_tables_are_read_in_full(spark, landing, tmp_path):
    table, finish = landing("budget_lines", "montoPagado")
    finish()
    seen = []
    streams.run_to_end(stream_table(spark, str(tmp_path), "budget_lines", 2), lambda batch, _: seen.append(batch.count()), str(tmp_path / "c"))
    assert sum(seen) == table.count() and len(seen) > 1


def test_latest_snapshot(spark, landing, data_root, tmp_path):
    _, finish = landing("budget_lines", "montoPagado")
    out = str(tmp_path / "out")
    run_twice(lambda: streams.latest_snapshot_stream(spark, stream_table(spark, str(tmp_path), "budget_lines"), out), finish)
    state = streams.current_periods(spark.read.option("basePath", f"{out}/state").parquet(f"{out}/state"))
    assert rows(state.select(*STAGING_COLUMNS)) == rows(jobs.latest_snapshot_rows(spark, f"{data_root}/sf0.001").select(*STAGING_COLUMNS))


def test_duplicate_audit(spark, landing, tmp_path):
    table, finish = landing("budget_lines", "anio")
    out = str(tmp_path / "out")

    def start():
        lines = stream_table(spark, str(tmp_path), "budget_lines").select(*STAGING_COLUMNS)
        streams.duplicate_audit_stream(spark, lines, out)

    run_twice(start, finish)
    assert spark.read.parquet(f"{out}/distinct").count() == table.select(*STAGING_COLUMNS).distinct().count()


def test_new_links(spark, landing, tmp_path):
    table, finish = landing("listing_pages", "page_id")
    out = str(tmp_path / "out")
    run_twice(lambda: streams.new_links_stream(spark, stream_table(spark, str(tmp_path), "listing_pages"), out), finish)
    announced = [r.url for r in spark.read.parquet(f"{out}/announced").collect()]
    assert len(announced) == len(set(announced)) and set(announced) == {r.url for r in spark.read.parquet(f"{out}/sightings").collect()}


def test_quote_cells(spark, landing, data_root, tmp_path):
    table, finish = landing("quote_pages", "page_id")
    out = str(tmp_path / "out")
    calendar = load_table(spark, f"{data_root}/sf0.001", "calendar_pages")
    run_twice(lambda: streams.monthly_rates_stream(spark, stream_table(spark, str(tmp_path), "quote_pages"), calendar, out), finish)
    emitted = spark.read.parquet(f"{out}/rates").groupBy("anio", "mes").agg(F.max_by("compra", "batch_id").alias("compra"))
    expected = jobs.monthly_rates(spark, f"{data_root}/sf0.001").where("compra is not null")
    assert rows(emitted.where("compra is not null").select("anio", "mes", F.round("compra", 6))) == rows(
        expected.select("anio", "mes", F.round("compra", 6))
    )
