"""How amounts move through the year: whether monthly figures include earlier months."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import AMOUNT_COLUMNS, CURATED_YEARS, LINE_LABEL_COLUMNS

PATTERN_COUNTS = ("n_lines", "n_never_fall", "n_rises", "n_equal", "n_falls", "n_turns", "n_turn_falls")


def amount_patterns(ledger: DataFrame, years: Iterable[int] = CURATED_YEARS) -> DataFrame:
    """Per amount and year, how often a line's amount rises, stays or falls from one known month to the next.

    A line is its labels without the institution's own, compared exactly with
    NULLs equal. Its value in a month is the sum over its rows there; a month
    with NULLs alone is unknown and skipped. Steps stay within a year. A turn
    leads from the last known month of a year to the first known month of the
    next. An amount that accumulates never falls within a year, only at turns.
    """
    months = ledger.groupBy(*LINE_LABEL_COLUMNS, "anio", "mes").agg(*[F.sum(c).alias(c) for c in AMOUNT_COLUMNS])
    # Latest month first, so that the rows before one are the later months.
    later = (
        Window.partitionBy(*LINE_LABEL_COLUMNS)
        .orderBy(F.desc("anio"), F.desc("mes"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known = {c: F.when(F.col(c).isNotNull(), F.struct("anio", F.col(c).alias("value"))) for c in AMOUNT_COLUMNS}
    moves = months.withColumns({f"next_{c}": F.last(known[c], ignorenulls=True).over(later) for c in AMOUNT_COLUMNS})

    def counted(c: str):
        following = F.col(f"next_{c}")
        step = F.col(c).isNotNull() & (following["anio"] == F.col("anio"))
        turn = F.col(c).isNotNull() & (following["anio"] == F.col("anio") + 1)
        return F.struct(
            F.count_if(step & (following["value"] > F.col(c))).alias("n_rises"),
            F.count_if(step & (following["value"] == F.col(c))).alias("n_equal"),
            F.count_if(step & (following["value"] < F.col(c))).alias("n_falls"),
            F.count_if(turn).alias("n_turns"),
            F.count_if(turn & (following["value"] < F.col(c))).alias("n_turn_falls"),
        ).alias(c)

    per_line = moves.groupBy(*LINE_LABEL_COLUMNS, "anio").agg(*[counted(c) for c in AMOUNT_COLUMNS])

    def summed(c: str):
        line = F.col(c)
        steps = line["n_rises"] + line["n_equal"] + line["n_falls"]
        return F.struct(
            F.lit(c).alias("amount"),
            F.count_if(steps > 0).alias("n_lines"),
            F.count_if((steps > 0) & (line["n_falls"] == 0)).alias("n_never_fall"),
            *[F.sum(line[name]).alias(name) for name in PATTERN_COUNTS[2:]],
        ).alias(c)

    per_year = per_line.groupBy("anio").agg(*[summed(c) for c in AMOUNT_COLUMNS])
    found = per_year.select("anio", F.inline(F.array(*AMOUNT_COLUMNS)))
    grid = ledger.sparkSession.createDataFrame([(c, int(y)) for c in AMOUNT_COLUMNS for y in years], "amount string, anio int")
    return grid.join(found, ["amount", "anio"], "left").select(
        "amount", "anio", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in PATTERN_COUNTS]
    )
