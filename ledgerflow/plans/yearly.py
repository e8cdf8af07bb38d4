"""The yearly load: one staging table, filled and emptied year by year, and one ledger table per year."""

from __future__ import annotations

import uuid
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_checked
from ledgerflow.operators.ledger import drop_code_columns, filter_entity, latest_snapshot, union_years
from ledgerflow.plans.curation import counted_rows
from ledgerflow.plans.ingest import load_by_name
from ledgerflow.schemas import CURATED_YEARS, STAGING_COLUMNS, STAGING_SCHEMA
from ledgerflow.session import run_folder
from ledgerflow.sources.tables import append_table, create_table, load_table, materialize, truncate_table


def rows_by_year(responses: DataFrame, years: Iterable[int], path: str) -> DataFrame:
    """Load the archives whose URL names one of ``years`` and write their rows to ``path``, a folder per year.

    Every archive is read once. The rows of one whose URL names two years go to
    both. Returns the staging columns and ``year_table``.
    """
    named = F.filter(F.array(*[F.lit(int(y)) for y in years]), lambda year: F.col("url").contains(year.cast("string")))
    wanted = responses.where(F.size(named) > 0)
    table_years = wanted.select("response_id", F.explode(named).alias("year_table"))
    rows = join_checked(load_by_name(wanted).rows, table_years, "response_id", "inner")
    rows.select(*STAGING_COLUMNS, "year_table").write.partitionBy("year_table").parquet(path)
    return responses.sparkSession.read.schema(f"{_ddl()}, year_table int").parquet(path)


def _ddl() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STAGING_SCHEMA)


def load_year(staging: str, rows: DataFrame, database: str, year: int) -> str:
    """Fill the empty table ``staging`` with ``rows``, keep the ministry's in the year's table, and empty it again.

    The year's table has the latest report of each period in the curated
    columns, whole-row duplicates removed. How many copies each row had is
    written first, to ``copies_<year>``. Both replace those of an earlier run.
    """
    spark = rows.sparkSession
    truncate_table(spark, staging)
    append_table(rows.select(*STAGING_COLUMNS), staging)
    ledger = drop_code_columns(latest_snapshot(filter_entity(spark.table(staging))))
    materialize(counted_rows(ledger), f"{database}.copies_{year}", "overwrite")
    materialize(spark.table(f"{database}.copies_{year}").drop("copies"), f"{database}.ledger_{year}", "overwrite")
    truncate_table(spark, staging)
    return f"{database}.ledger_{year}"


def load_years(responses: DataFrame, database: str, work: str, years: Iterable[int] = CURATED_YEARS) -> DataFrame:
    """Load landed archives into one ledger table per year of ``database``; ``work`` is a new folder for the rows between.

    Also writes ``surplus_copies``, a row per year with the copies that were
    removed. Returns all year tables stacked, ``year_table`` naming each.
    """
    spark = responses.sparkSession
    years = [int(y) for y in years]
    staging = f"{database}.staging"
    create_table(spark, staging, STAGING_SCHEMA)
    rows = rows_by_year(responses, years, work)
    tables = {year: load_year(staging, rows.where(F.col("year_table") == year), database, year) for year in years}
    surplus = union_years(
        *[
            spark.table(f"{database}.copies_{year}").agg(
                F.lit(year).alias("year_table"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("surplus_copies")
            )
            for year in years
        ]
    )
    materialize(surplus, f"{database}.surplus_copies", "overwrite")
    return union_years(*[spark.table(table).select(F.lit(year).alias("year_table"), "*") for year, table in tables.items()])


def load_year_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Run the yearly load from ``download_responses`` into ``database``.

    Without a name, a new database below the checkpoint folder takes the tables.
    """
    work = run_folder(spark, "year_tables")
    if database is None:
        database = f"ledgerflow_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{work}/tables'")
    return load_years(load_table(spark, data_dir, "download_responses"), database, f"{work}/rows")
