"""Helpers shared by the corpus operators: words, stored tables, running sums, worker state."""

from __future__ import annotations

import sys
import types

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import run_folder

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return; bytes.split() cuts UTF-8 text the same way.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    What follows starts from the files, so a lost executor never repeats the
    work before them, and row identifiers in ``df`` are fixed once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as the struct ``doc`` with a number ``row`` each, written once.

    Numbers made while reading depend on how the files are split, which can
    change between two reads when executors come or go; stored ones stay.
    """
    return stored(df.select(F.struct(*df.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")


def with_file_rows(table: DataFrame, name: str) -> DataFrame:
    """Add ``name``: a number for each row of a table read from Parquet files, by its place in them.

    The files don't change, so neither do the numbers, and nothing is written.
    Only for a table as read, at most filtered: rows that a join or an explode
    repeats would share a number.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at")]
    # One short row per file.
    files = sorted(row["_file"] for row in table.select(place[0]).distinct().collect())
    first = table.sparkSession.createDataFrame([(file, i << 40) for i, file in enumerate(files)], "_file string, _first long")
    return table.select("*", *place).join(F.broadcast(first), "_file").select(*table.columns, (F.col("_first") + F.col("_at")).alias(name))


def running_sum(df: DataFrame, group: str, order: str, step: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row in its group.

    ``step`` maps the order column to whole numbers that never fall as the
    order rises. Rows are summed inside each (group, step), and the few totals
    of the steps are summed on top, so a group that holds a third of all rows
    is spread over as many tasks as it has steps.
    """
    stepped = df.withColumn("_step", step)
    before = Window.partitionBy(group).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        stepped.groupBy(group, "_step")
        .agg(F.sum(value).alias("_total"))
        .select(
            F.col(group).alias("_group"),
            F.col("_step").alias("_base_step"),
            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"),
        )
    )
    inside = Window.partitionBy(group, "_step").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        stepped.join(bases, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_step") == F.col("_base_step")))
        .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_step", "_group", "_base_step", "_base")
    )


def worker_state() -> dict:
    """A dictionary that outlives a task: a reused Python worker finds it filled."""
    name = "ledgerflow_worker_state"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__
