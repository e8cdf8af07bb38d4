"""The ledger as it was known on any date: lines with the dates between which they held."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_checked
from ledgerflow.schemas import AMOUNT_COLUMNS, CUTOFF, LINE_LABEL_COLUMNS, PERIOD_KEYS

LINE_COLUMNS = (*PERIOD_KEYS, *LINE_LABEL_COLUMNS, *AMOUNT_COLUMNS)


def line_history(rows: DataFrame) -> DataFrame:
    """One row per line and unbroken run of its period's successive reports that hold it.

    A period's reports are the different cut-off dates of its rows; each report
    replaces the one before, even a partial one. A line is its period, labels
    and amounts, compared exactly with NULLs equal; repeats within a report
    count once. ``known_from`` is the run's first report and ``known_until`` the
    next report, which lacks the line (NULL when there is none). Rows with a
    NULL period or cut-off date are left out.

    Lines meet in one group by all their columns, so a period that holds most
    rows is spread out, and a group holds no more than its period's dates.
    """
    placed = rows.where(F.col("anio").isNotNull() & F.col("mes").isNotNull() & F.col(CUTOFF).isNotNull())
    reports = placed.groupBy(*PERIOD_KEYS).agg(F.array_sort(F.collect_set(CUTOFF)).alias("reports"))
    held = placed.groupBy(*LINE_COLUMNS).agg(F.collect_set(CUTOFF).alias("held"))
    before = F.transform("reports", lambda _, i: F.when(i > 0, F.get("reports", i - 1)))
    steps = F.transform(
        F.arrays_zip(F.col("reports").alias("at"), before.alias("previous")),
        lambda step: F.struct(
            step["at"].alias("at"),
            F.array_contains("held", step["at"]).alias("now"),
            F.coalesce(F.array_contains("held", step["previous"]), F.lit(False)).alias("earlier"),
        ),
    )
    begins = F.transform(F.filter("steps", lambda s: s["now"] & ~s["earlier"]), lambda s: s["at"])
    ends = F.transform(F.filter("steps", lambda s: ~s["now"] & s["earlier"]), lambda s: s["at"])
    return (
        join_checked(held, reports, list(PERIOD_KEYS), "inner")
        .withColumn("steps", steps)
        .withColumn("run", F.explode(F.arrays_zip(begins.alias("known_from"), ends.alias("known_until"))))
        .select(*LINE_COLUMNS, "run.known_from", "run.known_until")
    )


def _known(date: Column) -> Column:
    return (F.col("known_from") <= date) & (F.col("known_until").isNull() | (F.col("known_until") > date))


def known_on(history: DataFrame, date: str) -> DataFrame:
    """The ledger as it was known on ``date``: the lines of each period's latest report up to then."""
    return history.where(_known(F.lit(date).cast("date"))).drop("known_from", "known_until")


def known_totals(history: DataFrame, dates: Iterable[str]) -> DataFrame:
    """Each period's lines and amounts as they were known on each of ``dates``, in one pass over the history."""
    asked = F.array(*[F.lit(date).cast("date") for date in dates])
    return (
        history.withColumn("known_on", F.explode(F.filter(asked, _known)))
        .groupBy("known_on", *PERIOD_KEYS)
        .agg(F.count(F.lit(1)).alias("n_lines"), *[F.sum(c).alias(c) for c in AMOUNT_COLUMNS])
    )
