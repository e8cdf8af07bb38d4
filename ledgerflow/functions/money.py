"""Currency arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions._cols import as_col


def safe_divide(amount, rate, dtype: str = "double") -> Column:
    """``amount / rate`` in double precision; NULL for a NULL operand or a zero rate.

    ``try_divide`` keeps a zero rate from raising under ANSI mode. The
    quotient is cast to ``dtype`` at the end (``"float"`` narrows to the
    4-byte width of a FLOAT column).
    """
    quotient = F.try_divide(as_col(amount).cast("double"), as_col(rate).cast("double"))
    return quotient if dtype == "double" else quotient.cast(dtype)
