"""Spending reports over the curated ledger.

All are grouped aggregations with map-side partial aggregation, so a month
or label that holds most of the rows is combined inside each task before
the shuffle. Labels group by exact text and a NULL label is its own group.
Amounts may be cumulative within a year, so nothing is summed across months.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH = ("anio", "mes")


def _both(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def _ratio(num, den):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def monthly_totals(curated: DataFrame) -> DataFrame:
    """Per month: line count, the six guaraní sums and executed dollars."""
    return curated.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("presupuestoInicialAprobado").alias("sum_presupuesto"),
        F.sum("montoVigente").alias("sum_vigente"),
        F.sum("montoPlanFinancieroVigente").alias("sum_plan"),
        F.sum("montoEjecutado").alias("sum_ejecutado"),
        F.sum("montoTransferido").alias("sum_transferido"),
        F.sum("montoPagado").alias("sum_pagado"),
        F.sum("montoEjecutado_usd").alias("sum_ejecutado_usd"),
    )


def execution_by(curated: DataFrame, label: str = "descripcionPrograma") -> DataFrame:
    """Per month and label: current budget, executed amount and their ratio."""
    sums = curated.groupBy(*MONTH, label).agg(
        F.sum("montoVigente").alias("sum_vigente"),
        F.sum("montoEjecutado").alias("sum_ejecutado"),
    )
    return sums.withColumn("execution_ratio", _ratio("sum_ejecutado", "sum_vigente"))


def usd_spend_by(curated: DataFrame, label: str) -> DataFrame:
    """Per month and label: lines, executed and paid dollars."""
    return curated.groupBy(*MONTH, label).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("montoEjecutado_usd").alias("executed_usd"),
        F.sum("montoPagado_usd").alias("paid_usd"),
    )


def top_by_executed_usd(curated: DataFrame, label: str = "descripcionPrograma", k: int = 5) -> DataFrame:
    """Per month, the ``k`` labels with the most executed dollars, ranked 1..k.

    Labels or sums that are NULL are left out; ties rank by label in code
    point order. The window runs over one row per label and month, after
    aggregation.
    """
    sums = (
        curated.where(F.col(label).isNotNull())
        .groupBy(*MONTH, label)
        .agg(F.sum("montoEjecutado_usd").alias("executed_usd"))
        .where(F.col("executed_usd").isNotNull())
    )
    w = Window.partitionBy(*MONTH).orderBy(F.col("executed_usd").desc(), F.col(label).asc())
    return (
        sums.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*MONTH, "rank", label, "executed_usd")
    )


def executed_share(curated: DataFrame, label: str) -> DataFrame:
    """Per month and label: executed amount and its share of the month's total."""
    sums = curated.groupBy(*MONTH, label).agg(F.sum("montoEjecutado").alias("sum_ejecutado"))
    month_total = F.sum("sum_ejecutado").over(Window.partitionBy(*MONTH))
    return sums.withColumn(
        "share", F.try_divide(F.col("sum_ejecutado").cast("double"), month_total.cast("double"))
    )


def pending_payments(curated: DataFrame, label: str = "descripcionUnidadResponsable") -> DataFrame:
    """Per month and label: executed minus paid over lines where both are known."""
    both = _both("montoEjecutado", "montoPagado")
    return curated.groupBy(*MONTH, label).agg(
        F.count_if(both).cast("bigint").alias("n_lines"),
        F.sum(F.when(both, F.col("montoEjecutado") - F.col("montoPagado"))).alias("pending"),
    )


def budget_modification(curated: DataFrame, label: str = "descripcionUnidadResponsable") -> DataFrame:
    """Per month and label: current minus initially approved budget where both are known."""
    both = _both("presupuestoInicialAprobado", "montoVigente")
    sums = curated.groupBy(*MONTH, label).agg(
        F.count_if(both).cast("bigint").alias("n_lines"),
        F.sum(F.when(both, F.col("presupuestoInicialAprobado"))).alias("sum_inicial"),
        F.sum(F.when(both, F.col("montoVigente"))).alias("sum_vigente"),
    )
    return sums.withColumn("modification", F.col("sum_vigente") - F.col("sum_inicial"))


def month_over_month(curated: DataFrame, label: str = "descripcionPrograma") -> DataFrame:
    """Executed amount per label and month, with the previous month's amount
    of the same label and year and the change."""
    sums = (
        curated.where(F.col("mes").between(1, 12))
        .groupBy(*MONTH, label)
        .agg(F.sum("montoEjecutado").alias("sum_ejecutado"))
    )
    prev = sums.select(
        F.col("anio").alias("_anio"),
        (F.col("mes") + 1).alias("_mes"),
        F.col(label).alias("_label"),
        F.col("sum_ejecutado").alias("prev_ejecutado"),
    )
    cond = (
        (sums["anio"] == prev["_anio"])
        & (sums["mes"] == prev["_mes"])
        & sums[label].eqNullSafe(prev["_label"])
    )
    return sums.join(prev, cond, "left").select(
        *MONTH,
        label,
        "sum_ejecutado",
        "prev_ejecutado",
        (F.col("sum_ejecutado") - F.col("prev_ejecutado")).alias("change"),
    )


def expense_tree_rollup(
    curated: DataFrame,
    levels: Sequence[str] = ("grupoObjetoGasto", "subgrupoObjetoGasto", "objetoGasto"),
    names: Sequence[str] = ("group", "subgroup", "object"),
) -> DataFrame:
    """Executed amounts per month at every level of a label tree, plus the month total.

    One grouping-sets aggregation; ``level`` names each row's level so a NULL
    label is told apart from a rolled-up one.
    """
    sets = [[*MONTH, *levels[: i + 1]] for i in range(len(levels))] + [list(MONTH)]
    gid = F.grouping_id()
    level = F.when(gid == 0, F.lit(names[-1]))
    for depth in range(len(levels) - 1, 0, -1):
        mask = (1 << (len(levels) - depth)) - 1
        level = level.when(gid == mask, F.lit(names[depth - 1]))
    level = level.otherwise(F.lit("total"))
    return curated.groupingSets(sets, *MONTH, *levels).agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("montoEjecutado").alias("sum_ejecutado"),
        F.sum("montoEjecutado_usd").alias("executed_usd"),
    ).select(*MONTH, "level", *levels, "n_lines", "sum_ejecutado", "executed_usd")


def executed_quantiles(
    curated: DataFrame,
    label: str = "grupoObjetoGasto",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median and 90th percentile of executed amounts per month and label.

    ``percentile_approx`` keeps a bounded sketch per group, so a group of any
    size is summarized without sorting it; the rank error is at most
    ``n / accuracy``.
    """
    return (
        curated.where(F.col("montoEjecutado").isNotNull())
        .groupBy(*MONTH, label)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("montoEjecutado", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            *MONTH,
            label,
            "n",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
        )
    )


def dashboard_measures(curated: DataFrame) -> DataFrame:
    """Monthly headline measures of the spending dashboards.

    Per month: lines, programmes and units reported; approved, current,
    executed and paid amounts in dollars; the execution rate (executed over
    current) and the payment rate (paid over executed), both in guaraníes so
    that months without a rate still have them.
    """
    sums = curated.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("descripcionPrograma").alias("n_programs"),
        F.count_distinct("descripcionUnidadResponsable").alias("n_units"),
        F.sum("presupuesto_usd").alias("approved_usd"),
        F.sum("montoVigente_usd").alias("current_usd"),
        F.sum("montoEjecutado_usd").alias("executed_usd"),
        F.sum("montoPagado_usd").alias("paid_usd"),
        F.sum("montoVigente").alias("_vigente"),
        F.sum("montoEjecutado").alias("_ejecutado"),
        F.sum("montoPagado").alias("_pagado"),
    )
    return sums.select(
        *MONTH,
        "n_lines",
        "n_programs",
        "n_units",
        "approved_usd",
        "current_usd",
        "executed_usd",
        "paid_usd",
        _ratio("_ejecutado", "_vigente").alias("execution_rate"),
        _ratio("_pagado", "_ejecutado").alias("payment_rate"),
    )
