"""Saved listing pages to a download manifest of ledger archives."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.urls import resolve_url, url_basename, url_origin
from ledgerflow.session import run_folder
from ledgerflow.sources.pages import LISTING_CONTAINER, extract_links
from ledgerflow.sources.tables import load_table

MANIFEST_YEARS = tuple(str(y) for y in range(2019, 2026))
EXPECTED_ARCHIVES = 12


def filter_archive_links(links: DataFrame, years: Sequence[str] = MANIFEST_YEARS) -> DataFrame:
    """Links whose href contains a year anywhere and ends in lower-case ``.zip``.

    One row per (link, year) it names, so a path naming two years appears
    under both. The years are a short literal list expanded per row, not a
    join.
    """
    year_list = F.array(*[F.lit(str(y)) for y in years])
    matching = F.filter(year_list, lambda y: F.col("href").contains(y))
    return links.where(F.col("href").endswith(".zip")).withColumn("year", F.explode(matching))


def build_manifest(
    pages: DataFrame,
    years: Sequence[str] = MANIFEST_YEARS,
    container_id: str = LISTING_CONTAINER,
) -> DataFrame:
    """Each page's archive links per year, with absolute URL and file name.

    The URL keeps an href starting with ``http``; otherwise it is the page
    URL's scheme and host, a ``/`` unless the href starts with one, then the
    href.
    """
    links = extract_links(pages, container_id, keep=("url",)).withColumnRenamed("url", "_page_url")
    archives = filter_archive_links(links, years)
    url = resolve_url(F.col("href"), url_origin(F.col("_page_url")))
    return archives.select(
        "page_id",
        "year",
        "pos",
        "href",
        url.alias("url"),
    ).withColumn("file_name", url_basename("url"))


def archive_completeness(
    pages: DataFrame,
    manifest: DataFrame,
    years: Iterable[str] = MANIFEST_YEARS,
    expected: int = EXPECTED_ARCHIVES,
) -> DataFrame:
    """Archive links per page and year, zero counts included; ``complete`` flags
    years with exactly ``expected`` archives. Never fails on a shortfall."""
    year_list = F.array(*[F.lit(str(y)) for y in years])
    grid = pages.select("page_id", F.explode(year_list).alias("year"))
    counts = manifest.groupBy("page_id", "year").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return grid.join(counts, ["page_id", "year"], "left").select(
        "page_id", "year", n.alias("n_archives"), (n == expected).alias("complete")
    )


# ---------------------------------------------------------------- jobs


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of each saved listing page's download table, in document order."""
    return extract_links(load_table(spark, data_dir, "listing_pages"))


def manifest_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The download manifest of the saved listing pages (not written)."""
    return build_manifest(load_table(spark, data_dir, "listing_pages"))


def archive_count_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive links per saved listing page and year, flagging years without twelve."""
    pages = load_table(spark, data_dir, "listing_pages")
    return archive_completeness(pages.select("page_id"), build_manifest(pages))


def build_download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the download manifest and the per-year archive counts beside it;
    return the manifest as written."""
    pages = load_table(spark, data_dir, "listing_pages")
    target = run_folder(spark, "download_manifest")
    manifest = build_manifest(pages)
    manifest.write.mode("overwrite").parquet(f"{target}/manifest")
    written = spark.read.parquet(f"{target}/manifest")
    archive_completeness(pages.select("page_id"), written).write.mode("overwrite").parquet(
        f"{target}/archive_counts"
    )
    return written
