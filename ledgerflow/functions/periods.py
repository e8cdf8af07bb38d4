"""Calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions._cols import as_col


def calendar_period(year, month0) -> Column:
    """``struct(anio, mes)`` from a year (number or text such as '2019' or '2019.0')
    and a 0-based month."""
    y = as_col(year).try_cast("double").cast("int")
    return F.struct(y.alias("anio"), (as_col(month0) + 1).cast("int").alias("mes"))
