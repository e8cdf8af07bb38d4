"""Ledger operators: entity selection, latest report per period, duplicate audit.

Every function maps DataFrames to DataFrames and never collects rows.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import LABEL_COLLATION, collated, label_equals
from ledgerflow.operators.joins import join_checked
from ledgerflow.schemas import (
    CURATED_COLUMNS,
    CUTOFF,
    DROPPED_COLUMNS,
    MINISTRY_LABEL,
    PERIOD_KEYS,
)


def filter_entity(
    df: DataFrame,
    label: str = MINISTRY_LABEL,
    column: str = "descripcionEntidad",
    collation: str | None = LABEL_COLLATION,
) -> DataFrame:
    """Rows whose institution label equals ``label``.

    By default case and accents are ignored (composed and decomposed accents
    alike) while spaces count; ``collation=None`` compares exact text. NULL
    labels never match.
    """
    return df.where(label_equals(column, label, collation))


def filter_years(df: DataFrame, years: Iterable[int], column: str = "anio") -> DataFrame:
    """Rows of the given years; pushed to the Parquet scan as an IN filter."""
    return df.where(F.col(column).isin([int(y) for y in years]))


def drop_code_columns(df: DataFrame, columns: Sequence[str] = DROPPED_COLUMNS) -> DataFrame:
    """Drop the code columns and the cut-off parts, keeping the labelled ledger."""
    return df.drop(*columns)


def latest_cutoffs(
    df: DataFrame, keys: Sequence[str] = PERIOD_KEYS, cutoff: str = CUTOFF
) -> DataFrame:
    """Greatest cut-off date per period (NULL keys form their own groups)."""
    return df.groupBy(*keys).agg(F.max(cutoff).alias(cutoff))


def _placeable(keys: Sequence[str], cutoff: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in (*keys, cutoff)])


def _maxima(df, keys, cutoff, cutoffs_from):
    source = df if cutoffs_from is None else cutoffs_from
    return latest_cutoffs(source.where(_placeable(keys, cutoff)), keys, cutoff)


def latest_snapshot(
    df: DataFrame,
    keys: Sequence[str] = PERIOD_KEYS,
    cutoff: str = CUTOFF,
    cutoffs_from: DataFrame | None = None,
) -> DataFrame:
    """Every row at its period's greatest cut-off date; ties and repeats stay.

    A row with a NULL key or cut-off never survives. The maxima are one row
    per period: they are computed with a partial (map-side) aggregation,
    size-checked and broadcast, so the ledger itself is never shuffled and a
    period holding most of the rows does not land in one task.

    ``cutoffs_from`` takes the maxima from another frame, and ``keys`` may
    be narrowed (for example to ``["mes"]``) to prune one year against
    another year's monthly maxima.
    """
    maxima = _maxima(df, keys, cutoff, cutoffs_from)
    return join_checked(df, maxima, [*keys, cutoff], "left_semi").select(*df.columns)


def stale_rows(
    df: DataFrame,
    keys: Sequence[str] = PERIOD_KEYS,
    cutoff: str = CUTOFF,
    cutoffs_from: DataFrame | None = None,
) -> DataFrame:
    """The exact complement of :func:`latest_snapshot`: superseded rows and
    rows with a NULL key or cut-off."""
    maxima = _maxima(df, keys, cutoff, cutoffs_from)
    # A left anti join on plain equality keeps rows whose keys are NULL,
    # which is what makes the two results partition the input.
    return join_checked(df, maxima, [*keys, cutoff], "left_anti").select(*df.columns)


def union_years(*dfs: DataFrame) -> DataFrame:
    """Stack yearly tables by column name, duplicates kept (UNION ALL)."""
    return reduce(DataFrame.unionByName, dfs)


def _key_columns(df: DataFrame, keys, collation):
    cols = list(keys) if keys else list(df.columns)
    if collation is None:
        return [F.col(c) for c in cols]
    types = dict(df.dtypes)
    return [collated(c, collation).alias(c) if types[c] == "string" else F.col(c) for c in cols]


def duplicate_groups(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Key values that occur more than once, with ``dup_count`` copies.

    ``keys`` defaults to every column; NULLs group together. Text compares
    exactly unless a ``collation`` is given.
    """
    return (
        df.groupBy(*_key_columns(df, keys, collation))
        .agg(F.count(F.lit(1)).alias("dup_count"))
        .where(F.col("dup_count") > 1)
    )


def redundant_duplicates(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    by: Sequence[str] = (),
    collation: str | None = None,
) -> DataFrame:
    """Surplus copies: the sum of ``dup_count - 1`` over :func:`duplicate_groups`.

    Without ``by`` the result is one row, NULL (not 0) when there are no
    duplicates. With ``by`` (columns that are part of the key) it is one row
    per ``by`` value that has duplicates.
    """
    groups = duplicate_groups(df, keys, collation)
    surplus = F.sum(F.col("dup_count") - 1).cast("bigint").alias("redundant_duplicates")
    if by:
        return groups.groupBy(*by).agg(surplus)
    return groups.agg(surplus)


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """SHA-256 of a row's values: equal exactly for equal rows, NULLs alike.

    ``columns`` (text, whole numbers and dates) defaults to every column. Text
    is preceded by its length in bytes and a NULL leaves its place empty, so
    no two different rows are written alike.
    """
    types = dict(df.dtypes)

    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        if types[name] == "string":
            value = F.concat(F.octet_length(name).cast("string"), F.lit(":"), value)
        return F.coalesce(value, F.lit(""))

    return F.unhex(F.sha2(F.concat_ws(",", *map(written, columns or df.columns)).cast("binary"), 256))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULLs compare equal, text exactly."""
    return df.distinct()


def curated_columns(df: DataFrame) -> DataFrame:
    """The 31 curated columns in table order."""
    return df.select(*CURATED_COLUMNS)
