"""Reports about the successive cut-off reports of each period.

They aggregate in two steps: first to one row per (period, cut-off date)
with a partial aggregation, then over that small table, so no period's rows
are ever gathered in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ledger import latest_snapshot
from ledgerflow.schemas import CUTOFF, LINE_CODE_COLUMNS

PERIOD = ("anio", "mes")


def period_snapshot_summary(staging: DataFrame) -> DataFrame:
    """Per period: rows, NULL-cut-off rows, distinct cut-offs, first and last
    cut-off and the rows at the last one."""
    per_cutoff = (
        staging.where(F.col("anio").isNotNull() & F.col("mes").isNotNull())
        .groupBy(*PERIOD, CUTOFF)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_cutoff.groupBy(*PERIOD).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(CUTOFF).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_cutoff_rows"),
        F.count(CUTOFF).cast("bigint").alias("n_cutoffs"),
        F.min(CUTOFF).alias("first_cutoff"),
        F.max(CUTOFF).alias("last_cutoff"),
        F.coalesce(F.max_by("_n", CUTOFF), F.lit(0)).cast("bigint").alias("rows_at_last"),
    )


def _ranked_cutoffs(rows: DataFrame, aggs) -> DataFrame:
    per_cutoff = rows.groupBy(*PERIOD, CUTOFF).agg(*aggs)
    w = Window.partitionBy(*PERIOD).orderBy(F.col(CUTOFF).desc())
    return per_cutoff.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)


def _last_two(ranked: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pivot the two latest cut-offs of each period into ``*_last`` / ``*_prev`` columns."""
    aggs = []
    for f in (CUTOFF, *fields):
        aggs.append(F.max(F.when(F.col("_rank") == 1, F.col(f))).alias(f"{f}_last"))
        aggs.append(F.max(F.when(F.col("_rank") == 2, F.col(f))).alias(f"{f}_prev"))
    return ranked.groupBy(*PERIOD).agg(*aggs)


def late_restatements(staging: DataFrame, max_lag_days: int = 180) -> DataFrame:
    """Periods whose latest report came more than ``max_lag_days`` after the
    period's last day, with the previous cut-off and the rows at each."""
    rows = staging.where(
        F.col("mes").between(1, 12) & F.col("anio").isNotNull() & F.col(CUTOFF).isNotNull()
    )
    two = _last_two(_ranked_cutoffs(rows, [F.count(F.lit(1)).alias("n")]), ["n"])
    period_end = F.last_day(F.make_date("anio", "mes", F.lit(1)))
    return (
        two.select(
            *PERIOD,
            F.col(f"{CUTOFF}_last").alias("last_cutoff"),
            F.col(f"{CUTOFF}_prev").alias("previous_cutoff"),
            F.datediff(F.col(f"{CUTOFF}_last"), period_end).cast("int").alias("lag_days"),
            F.col("n_last").cast("bigint").alias("rows_at_last"),
            F.coalesce(F.col("n_prev"), F.lit(0)).cast("bigint").alias("rows_at_previous"),
        )
        .where(F.col("lag_days") > max_lag_days)
    )


def revision_totals(entity_rows: DataFrame) -> DataFrame:
    """Executed and current sums at the last two cut-offs of each period and the
    change in executed amount between them."""
    rows = entity_rows.where(
        F.col("anio").isNotNull() & F.col("mes").isNotNull() & F.col(CUTOFF).isNotNull()
    )
    sums = [F.sum("montoEjecutado").alias("ej"), F.sum("montoVigente").alias("vi")]
    two = _last_two(_ranked_cutoffs(rows, sums), ["ej", "vi"])
    return two.select(
        *PERIOD,
        F.col(f"{CUTOFF}_last").alias("last_cutoff"),
        F.col(f"{CUTOFF}_prev").alias("prev_cutoff"),
        F.col("ej_last").alias("ejecutado_last"),
        F.col("ej_prev").alias("ejecutado_prev"),
        (F.col("ej_last") - F.col("ej_prev")).alias("ejecutado_change"),
        F.col("vi_last").alias("vigente_last"),
        F.col("vi_prev").alias("vigente_prev"),
    )


def entity_execution(staging: DataFrame, entity_key: str = "codigoEntidad") -> DataFrame:
    """Per month and institution code: rows, current and executed sums of the
    institution's latest report, and the execution ratio."""
    rows = staging.where(
        F.col(entity_key).isNotNull() & F.col("anio").isNotNull() & F.col("mes").isNotNull() & F.col(CUTOFF).isNotNull()
    )
    latest = latest_snapshot(rows, keys=(entity_key, *PERIOD))
    sums = latest.groupBy(*PERIOD, entity_key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("montoVigente").alias("sum_vigente"),
        F.sum("montoEjecutado").alias("sum_ejecutado"),
    )
    return sums.withColumn(
        "execution_ratio",
        F.try_divide(F.col("sum_ejecutado").cast("double"), F.col("sum_vigente").cast("double")),
    )


def line_revisions(
    staging: DataFrame,
    line_columns: Sequence[str] = LINE_CODE_COLUMNS,
    amounts: Sequence[str] = ("montoVigente", "montoEjecutado", "montoPagado"),
) -> DataFrame:
    """How each budget line's amounts change from one report of a period to the next.

    A line is identified by its codes within a period (NULL codes count as
    values). Per (period, line, cut-off): the line's rows and summed amounts,
    its report number within the period, the previous cut-off and the
    change of each amount since that report. Aggregation comes first, so the
    window only orders the few reports of one line.
    """
    keys = [*PERIOD, *line_columns]
    rows = staging.where(F.col("anio").isNotNull() & F.col("mes").isNotNull() & F.col(CUTOFF).isNotNull())
    per_report = rows.groupBy(*keys, CUTOFF).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(a).alias(a) for a in amounts]
    )
    w = Window.partitionBy(*keys).orderBy(CUTOFF)
    out = per_report.withColumns(
        {
            "report_no": F.row_number().over(w).cast("int"),
            "prev_cutoff": F.lag(CUTOFF).over(w),
            **{f"delta_{a}": F.col(a) - F.lag(a).over(w) for a in amounts},
        }
    )
    return out.select(*keys, CUTOFF, "report_no", "prev_cutoff", "n_rows", *amounts, *[f"delta_{a}" for a in amounts])
