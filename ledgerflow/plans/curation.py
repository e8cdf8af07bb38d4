"""Staging ledger to the curated US dollar ledger.

One lazy plan over all years: a pushed-down year and label filter, the
latest report per period (a broadcast semi join against per-period maxima),
the 31 curated columns, whole-row deduplication (a hash aggregate with
map-side combine) and the conversion (a broadcast left join to one rate per
period).
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.currency import convert_currency
from ledgerflow.operators.joins import join_checked
from ledgerflow.operators.ledger import (
    curated_columns,
    distinct_rows,
    filter_entity,
    filter_years,
    latest_snapshot,
    redundant_duplicates,
)
from ledgerflow.schemas import (
    CURATED_COLUMNS,
    CURATED_YEARS,
    CUTOFF,
    MINISTRY_LABEL,
    PERIOD_KEYS,
)


def entity_rows(staging: DataFrame, label: str = MINISTRY_LABEL, collation="UNICODE_CI_AI") -> DataFrame:
    """Staging rows of one institution, matched by label (case and accents ignored)."""
    return filter_entity(staging, label, collation=collation)


def latest_entity_rows(
    staging: DataFrame,
    label: str = MINISTRY_LABEL,
    years: Iterable[int] | None = CURATED_YEARS,
) -> DataFrame:
    """The institution's rows at each period's latest cut-off, all 52 columns."""
    rows = staging if years is None else filter_years(staging, years)
    return latest_snapshot(entity_rows(rows, label))


def consolidated_rows(
    staging: DataFrame,
    label: str = MINISTRY_LABEL,
    years: Iterable[int] = CURATED_YEARS,
) -> DataFrame:
    """Latest-report rows of the curated years in the 31 curated columns, repeats kept."""
    return curated_columns(latest_entity_rows(staging, label, years))


def curate_ledger(
    staging: DataFrame,
    rates: DataFrame,
    label: str = MINISTRY_LABEL,
    years: Iterable[int] = CURATED_YEARS,
    dedupe: bool = True,
    dtype: str = "double",
) -> DataFrame:
    """The curated US dollar ledger: 31 curated columns plus six dollar amounts.

    Steps: rows of ``years`` whose institution label matches ``label``; every
    row at its period's greatest cut-off date; code columns dropped; whole-row
    duplicates removed (``dedupe=False`` keeps them); amounts divided by the
    month's rate, NULL when the rate is missing, NULL or zero.
    """
    rows = consolidated_rows(staging, label, years)
    if dedupe:
        rows = distinct_rows(rows)
    return convert_currency(rows, rates, dtype=dtype)


def curate_all_entities(
    staging: DataFrame,
    rates: DataFrame,
    years: Iterable[int] = CURATED_YEARS,
    entity_key: str = "codigoEntidad",
) -> DataFrame:
    """The curated dollar ledger of every institution.

    The latest report is chosen per (institution code, anio, mes); a NULL code
    never survives. Labels stay as spelled.
    """
    rows = filter_years(staging, years).where(F.col(entity_key).isNotNull())
    latest = latest_snapshot(rows, keys=(entity_key, *PERIOD_KEYS))
    return convert_currency(distinct_rows(curated_columns(latest)), rates)


def curate_ledger_literal(
    staging: DataFrame,
    rates: DataFrame,
    label: str = MINISTRY_LABEL,
    years: Sequence[int] = CURATED_YEARS,
    maxima_year_for: dict[int, int] | None = None,
) -> DataFrame:
    """The literal consolidation: yearly tables pruned against monthly maxima.

    Each year is pruned against the monthly maxima (keyed on ``mes`` alone)
    of the year ``maxima_year_for`` names, by default 2023 for 2019 and the
    year itself otherwise; years are stacked with duplicates kept and then
    converted.
    """
    mapping = {2019: 2023} if maxima_year_for is None else maxima_year_for
    pairs = [(int(y), int(mapping.get(y, y))) for y in years]
    entity = entity_rows(filter_years(staging, sorted({y for p in pairs for y in p})), label)
    spark = staging.sparkSession
    # (year pruned, year whose maxima prune it): a fixed, tiny table.
    plan = spark.createDataFrame(pairs, "anio int, _ref int")
    placed = entity.where(F.col("mes").isNotNull() & F.col(CUTOFF).isNotNull())
    ref_maxima = placed.groupBy(F.col("anio").alias("_ref"), "mes").agg(F.max(CUTOFF).alias(CUTOFF))
    maxima = plan.join(ref_maxima, "_ref").select("anio", "mes", CUTOFF)
    years_rows = entity.where(F.col("anio").isin([y for y, _ in pairs]))
    kept = join_checked(years_rows, maxima, ["anio", "mes", CUTOFF], "left_semi").select(*years_rows.columns)
    return convert_currency(curated_columns(kept), rates)


def counted_rows(consolidated: DataFrame) -> DataFrame:
    """Each different row once, with the number of its ``copies``."""
    return consolidated.groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def surplus_copies_per_year(counted: DataFrame, years: Iterable[int] = CURATED_YEARS) -> DataFrame:
    """The result of :func:`redundant_duplicates_per_year` from :func:`counted_rows`."""
    surplus = (
        counted.where(F.col("copies") > 1)
        .groupBy("anio")
        .agg(F.sum(F.col("copies") - 1).cast("bigint").alias("redundant_duplicates"))
    )
    return _per_year(surplus, years)


def _per_year(counts: DataFrame, years: Iterable[int]) -> DataFrame:
    grid = counts.sparkSession.createDataFrame([(int(y),) for y in sorted(set(years))], "anio int")
    return grid.join(counts, "anio", "left").select("anio", "redundant_duplicates")


def redundant_duplicates_per_year(
    consolidated: DataFrame,
    years: Iterable[int] = CURATED_YEARS,
    keys: Sequence[str] = CURATED_COLUMNS,
) -> DataFrame:
    """Surplus copies per year (NULL for a year without duplicates), one row per year."""
    return _per_year(redundant_duplicates(consolidated, keys=keys, by=("anio",)), years)
