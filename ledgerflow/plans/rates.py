"""Saved quote and calendar pages to daily quotes and monthly dollar rates."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.periods import calendar_period
from ledgerflow.functions.text import parse_locale_number
from ledgerflow.operators.currency import (
    calendar_months,
    complete_months,
    filter_valid_quotes,
    monthly_average,
)
from ledgerflow.schemas import RATE_YEARS
from ledgerflow.sources.pages import extract_available_days, extract_table_cell


def _with_period(df: DataFrame) -> DataFrame:
    period = calendar_period(F.col("year"), F.col("month0"))
    return df.withColumns({"anio": period["anio"], "mes": period["mes"]})


def offered_days(calendar_pages: DataFrame) -> DataFrame:
    """Distinct (anio, mes, dia) that some saved calendar page offers."""
    days = extract_available_days(calendar_pages, keep=("year", "month0"))
    return _with_period(days).select("anio", "mes", "dia").distinct()


def quote_page_cells(quote_pages: DataFrame) -> DataFrame:
    """Every saved quote page with its period and the raw quote text."""
    pages = _with_period(quote_pages.select("page_id", "year", "month0", "dia", "saved_at", "html"))
    return extract_table_cell(pages).select("page_id", "anio", "mes", "dia", "saved_at", "raw")


def latest_quote_pages(cells: DataFrame) -> DataFrame:
    """The latest save of each day: greatest saved_at, then greatest page_id."""
    order = F.struct("saved_at", "page_id")
    return cells.groupBy("anio", "mes", "dia").agg(
        F.max_by(F.struct("page_id", "raw"), order).alias("_p")
    ).select("anio", "mes", "dia", F.col("_p.page_id").alias("page_id"), F.col("_p.raw").alias("raw"))


def daily_quotes(calendar_pages: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """The parsed buy quote of every offered day that has a saved page.

    Columns: anio, mes, dia, page_id (the page used), raw (untrimmed cell
    text) and quote (NULL when the text is not a number).
    """
    latest = latest_quote_pages(quote_page_cells(quote_pages))
    return (
        offered_days(calendar_pages)
        .join(latest, ["anio", "mes", "dia"], "inner")
        .select("anio", "mes", "dia", "page_id", "raw", parse_locale_number("raw").alias("quote"))
    )


def build_monthly_rates(
    calendar_pages: DataFrame,
    quote_pages: DataFrame,
    years: Iterable[int] = RATE_YEARS,
) -> DataFrame:
    """One buy rate per month of ``years``: the mean of the month's usable quotes.

    12 rows a year; ``compra`` is NULL for a month without usable quotes.
    """
    quotes = filter_valid_quotes(daily_quotes(calendar_pages, quote_pages), years)
    return complete_months(monthly_average(quotes), years)


def monthly_quote_stats(
    calendar_pages: DataFrame,
    quote_pages: DataFrame,
    years: Iterable[int] = RATE_YEARS,
) -> DataFrame:
    """Count, least, greatest, mean and sample standard deviation of each
    month's usable quotes; every month of ``years`` appears."""
    quotes = filter_valid_quotes(daily_quotes(calendar_pages, quote_pages), years)
    stats = quotes.groupBy("anio", "mes").agg(
        F.count("quote").alias("n_quotes"),
        F.min("quote").alias("min_quote"),
        F.max("quote").alias("max_quote"),
        F.avg("quote").alias("mean_quote"),
        F.stddev_samp("quote").alias("stddev_quote"),
    )
    return (
        calendar_months(calendar_pages.sparkSession, years)
        .join(stats, ["anio", "mes"], "left")
        .select(
            "anio",
            "mes",
            F.coalesce("n_quotes", F.lit(0)).cast("bigint").alias("n_quotes"),
            "min_quote",
            "max_quote",
            "mean_quote",
            "stddev_quote",
        )
    )


def unusable_quote_days(calendar_pages: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Offered days that add no quote to their month, with the reason:
    ``no_page`` (never saved) or ``unparsable`` (text is not a number)."""
    latest = latest_quote_pages(quote_page_cells(quote_pages))
    joined = offered_days(calendar_pages).join(latest, ["anio", "mes", "dia"], "left")
    reason = F.when(F.col("page_id").isNull(), F.lit("no_page")).when(
        parse_locale_number("raw").isNull(), F.lit("unparsable")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("anio", "mes", "dia", "reason", F.when(F.col("page_id").isNotNull(), F.col("raw")).alias("raw"))
    )


def unlisted_quote_pages(calendar_pages: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Saved quote pages for days no calendar page offers; the rate ignores them."""
    cells = quote_page_cells(quote_pages)
    return cells.join(offered_days(calendar_pages), ["anio", "mes", "dia"], "left_anti").select(
        "page_id", "anio", "mes", "dia", "raw"
    )
