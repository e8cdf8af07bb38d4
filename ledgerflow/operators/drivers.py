"""The units, programmes and object groups behind each month's change in executed spending."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_checked
from ledgerflow.schemas import PERIOD_KEYS

DRIVER_COLUMNS = ("descripcionUnidadResponsable", "descripcionPrograma", "grupoObjetoGasto")
MIN_SHARE = 0.1


def _all(conditions) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def change_drivers(
    ledger: DataFrame,
    columns: Sequence[str] = DRIVER_COLUMNS,
    amount: str = "montoEjecutado",
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """The most specific cells that make up a share of a month's change against the month before.

    A cell fixes one or more of ``columns`` (exact text, NULL a value of its
    own) and covers every row with those values. A month's movement is the sum
    of absolute changes over the cells that fix all columns. Cells with at
    least ``min_share`` of it are large; those whose values another large cell
    fixes as well, with more, are left out. The first month of a year and
    months without a month before are not compared.

    Amounts are summed per finest cell before anything else, so the cube is
    built from them and not from the rows. The changes of the cells at one
    level never add up to more than the movement, so a month has at most
    1 / ``min_share`` large cells at each level, however large the ledger.
    """
    finest = ledger.groupBy(*PERIOD_KEYS, *columns).agg(F.coalesce(F.sum(amount), F.lit(0)).alias("value"))
    months = finest.select(*PERIOD_KEYS).distinct()
    compared = months.join(months.select("anio", (F.col("mes") + 1).alias("mes")), list(PERIOD_KEYS))
    zero = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct("mes", F.col("value").alias("current"), zero.alias("previous")),
        F.struct((F.col("mes") + 1).alias("mes"), zero.alias("current"), F.col("value").alias("previous")),
    )
    both = finest.select("anio", *columns, F.inline(sides))
    changes = (
        join_checked(both, compared, list(PERIOD_KEYS), "left_semi")
        .groupBy(*PERIOD_KEYS, *columns)
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
    movement = changes.groupBy(*PERIOD_KEYS).agg(F.sum(F.abs(F.col("current") - F.col("previous"))).alias("movement"))
    fixed = [[*chosen] for n in range(1, len(columns) + 1) for chosen in combinations(columns, n)]
    cells = changes.groupingSets([[*PERIOD_KEYS, *chosen] for chosen in fixed], *PERIOD_KEYS, *columns).agg(
        F.sum("previous").alias("previous"),
        F.sum("current").alias("current"),
        *[(F.grouping(c) == 0).alias(f"fixes_{c}") for c in columns],
    )
    change = F.col("current") - F.col("previous")
    large = (
        join_checked(cells, movement, list(PERIOD_KEYS), "inner")
        .withColumn("change", change)
        .where((F.col("change") != 0) & (F.abs("change") / F.col("movement") >= min_share))
        .checkpoint()
    )
    mine, other = large.alias("mine"), large.alias("other")
    more = sum((F.col(f"other.fixes_{c}").cast("int") - F.col(f"mine.fixes_{c}").cast("int") for c in columns), F.lit(0)) > 0
    agrees = _all(
        ~F.col(f"mine.fixes_{c}") | (F.col(f"other.fixes_{c}") & F.col(f"other.{c}").eqNullSafe(F.col(f"mine.{c}"))) for c in columns
    )
    same_month = _all(F.col(f"other.{k}") == F.col(f"mine.{k}") for k in PERIOD_KEYS)
    return mine.join(other, same_month & agrees & more, "left_anti").select(
        *PERIOD_KEYS,
        F.concat_ws("+", *[F.when(F.col(f"fixes_{c}"), c) for c in columns]).alias("level"),
        *columns,
        F.col("previous").alias("previous_value"),
        F.col("current").alias("value"),
        "change",
        (F.col("change") / F.col("movement")).alias("share"),
    )
