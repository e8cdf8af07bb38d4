"""Differences between two versions of a table: ledger lines and monthly rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import AMOUNT_COLUMNS, LINE_LABEL_COLUMNS, PERIOD_KEYS


def ledger_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that differ between two versions of the curated ledger.

    A line is its period and labels, compared exactly with NULLs equal; rows
    with equal line and guaraní amounts count once in a version, and rows that
    both versions hold are left out. A line with one old and one new row left
    is ``changed``; any other row is ``removed`` (old) or ``added`` (new).
    """
    line = F.struct(*PERIOD_KEYS, *LINE_LABEL_COLUMNS).alias("line")
    amounts = F.struct(*AMOUNT_COLUMNS).alias("amounts")
    sides = old.select(line, amounts, F.lit(True).alias("is_old")).unionByName(
        new.select(line, amounts, F.lit(False).alias("is_old"))
    )
    differing = (
        sides.groupBy("line", "amounts")
        .agg(F.bool_or("is_old").alias("is_old"), F.bool_and("is_old").alias("only_old"))
        .where(F.col("is_old") == F.col("only_old"))
    )
    old_amounts = F.when(F.col("is_old"), F.col("amounts"))
    new_amounts = F.when(~F.col("is_old"), F.col("amounts"))
    per_line = differing.groupBy("line").agg(
        F.count(old_amounts).alias("n_old"),
        F.count(new_amounts).alias("n_new"),
        F.max(old_amounts).alias("old"),
        F.max(new_amounts).alias("new"),
    )
    one_each = (F.col("n_old") == 1) & (F.col("n_new") == 1)
    changed = per_line.where(one_each).select(F.lit("changed").alias("change"), "line", "old", "new")
    # A struct equals another when their fields do, NULL fields included.
    others = differing.join(per_line.where(~one_each).select("line"), "line", "left_semi").select(
        F.when(F.col("is_old"), "removed").otherwise("added").alias("change"),
        "line",
        old_amounts.alias("old"),
        new_amounts.alias("new"),
    )
    return changed.unionByName(others).select(
        "change",
        "line.*",
        *[F.col(side)[c].alias(f"{side}_{c}") for side in ("old", "new") for c in AMOUNT_COLUMNS],
    )


def changed_rates(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Months whose rate differs between two rate tables of one row per month.

    A rate that appears or disappears is a change; two numbers differ when they
    are further apart than ``tolerance`` of the larger.
    """
    before, after = F.col("old_compra"), F.col("new_compra")
    apart = F.abs(before - after) > tolerance * F.greatest(F.abs(before), F.abs(after))
    return (
        old.select(*PERIOD_KEYS, F.col("compra").alias("old_compra"))
        .join(new.select(*PERIOD_KEYS, F.col("compra").alias("new_compra")), list(PERIOD_KEYS), "full")
        .where((before.isNull() != after.isNull()) | apart)
    )


def rate_conflicts(lines: DataFrame) -> DataFrame:
    """Months for which loaded rate lines state different rates.

    ``lines`` has line_id, file_name, loaded_at, anio, mes and compra. Lines
    without a period or a rate (NULL or NaN) are left out; zero is a rate.
    ``latest_compra`` comes from the latest load, ties to the greatest line_id.
    """
    stated = lines.where(
        F.col("anio").isNotNull() & F.col("mes").isNotNull() & F.col("compra").isNotNull() & ~F.isnan("compra")
    )
    return (
        stated.groupBy(*PERIOD_KEYS)
        .agg(
            F.count_distinct("compra").alias("n_rates"),
            F.min("compra").alias("least_compra"),
            F.max("compra").alias("greatest_compra"),
            F.max_by("compra", F.struct("loaded_at", "line_id")).alias("latest_compra"),
            F.array_sort(F.collect_set("file_name")).alias("file_names"),
        )
        .where(F.col("n_rates") > 1)
    )
