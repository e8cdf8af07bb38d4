"""Monthly dollar rates and the conversion of guaraní amounts."""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import safe_divide
from ledgerflow.operators.joins import join_checked
from ledgerflow.schemas import PERIOD_KEYS, RATE_YEARS, USD_COLUMNS


def filter_valid_quotes(
    quotes: DataFrame, years: Iterable[int] = RATE_YEARS, value: str = "quote"
) -> DataFrame:
    """Quotes of the chosen years whose value parsed."""
    return quotes.where(F.col("anio").isin([int(y) for y in years]) & F.col(value).isNotNull())


def monthly_average(quotes: DataFrame, value: str = "quote") -> DataFrame:
    """Unweighted mean of each month's quotes as ``compra``; zero is a valid quote."""
    return quotes.groupBy("anio", "mes").agg(F.avg(value).alias("compra"))


def calendar_months(spark, years: Iterable[int] = RATE_YEARS) -> DataFrame:
    """One row per (anio, mes) of the given years: 12 rows a year."""
    ys = sorted({int(y) for y in years})
    return (
        spark.createDataFrame([(y,) for y in ys], "anio int")
        .select("anio", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mes"))
    )


def complete_months(monthly: DataFrame, years: Iterable[int] = RATE_YEARS) -> DataFrame:
    """12 rows a year; a month without a rate gets NULL ``compra``.

    The month grid has a fixed size (12 rows a year), so the monthly table is
    joined to it directly; both sides are tiny.
    """
    grid = calendar_months(monthly.sparkSession, years)
    return grid.join(monthly, ["anio", "mes"], "left").select("anio", "mes", "compra")


def add_usd_columns(
    df: DataFrame, mapping: Mapping[str, str] = USD_COLUMNS, dtype: str = "double"
) -> DataFrame:
    """Append the US dollar columns, all NULL."""
    return df.withColumns({usd: F.lit(None).cast(dtype) for usd in mapping.values()})


def collapse_rates(rates: DataFrame, keys: Sequence[str] = PERIOD_KEYS, rate: str = "compra") -> DataFrame:
    """One rate per period from a rate table that may hold repeated loads.

    Identical rows count once. Two different rates for one period stop the
    job with an error rather than letting the conversion pick one. A NULL
    rate next to a number is a conflict as well.
    """
    grouped = rates.groupBy(*keys).agg(
        F.count_distinct(F.col(rate)).alias("_n_values"),
        F.max(F.col(rate).isNull().cast("int")).alias("_has_null"),
        F.first(rate, ignorenulls=True).alias(rate),
    )
    n_kinds = F.col("_n_values") + F.col("_has_null")
    period = F.concat_ws("-", *[F.col(k).cast("string") for k in keys])
    checked = F.when(
        n_kinds > 1,
        F.raise_error(F.concat(F.lit("conflicting rates for period "), period)),
    ).otherwise(F.col(rate))
    return grouped.select(*keys, checked.cast("double").alias(rate))


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    keys: Sequence[str] = PERIOD_KEYS,
    mapping: Mapping[str, str] = USD_COLUMNS,
    dtype: str = "double",
    rate: str = "compra",
) -> DataFrame:
    """Divide the guaraní amounts by the period's rate into the US dollar columns.

    A left join: rows without a rate stay, with NULL dollars, and the row
    count never changes because the rates are first collapsed to one per
    period. The rate table is size-checked and broadcast, so the ledger is
    not shuffled.
    """
    base = add_usd_columns(df.drop(*mapping.values()), mapping, dtype)
    one_rate = collapse_rates(rates, keys, rate).withColumnRenamed(rate, "_rate")
    joined = join_checked(base, one_rate, list(keys), "left")
    converted = joined.withColumns(
        {usd: safe_divide(amount, "_rate", dtype) for amount, usd in mapping.items()}
    )
    return converted.select(*base.columns)
