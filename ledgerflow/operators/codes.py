"""The code book of the ledger: what each code was called, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_checked
from ledgerflow.schemas import STAGING_COLUMNS

# Each code column with the label column that follows it in the staging ledger.
CODE_LABELS = {
    code: label for code, label in zip(STAGING_COLUMNS, STAGING_COLUMNS[1:], strict=False) if code.startswith("codigo")
}


def code_book(rows: DataFrame) -> DataFrame:
    """One row per code column, code and label found together in ``rows``.

    ``rows`` needs valid months. Rows whose code or label is NULL are left out
    for that pair. ``current_label`` is the code's label with the latest month,
    ties going to the one with more rows and then to the least text;
    ``n_codes`` counts the codes of the column that ever carry the label. The
    pairs are counted before they are compared, so what is sorted is no larger
    than the book.
    """
    pairs = F.inline(
        F.array(
            *[
                F.struct(F.lit(code).alias("code_column"), F.col(code).cast("string").alias("code"), F.col(label).alias("label"))
                for code, label in CODE_LABELS.items()
            ]
        )
    )
    month = F.make_date("anio", "mes", F.lit(1))
    found = (
        rows.select(month.alias("month"), pairs)
        .where(F.col("code").isNotNull() & F.col("label").isNotNull())
        .groupBy("code_column", "code", "label")
        .agg(F.min("month").alias("first_period"), F.max("month").alias("last_period"), F.count(F.lit(1)).alias("n_rows"))
    )
    newest = Window.partitionBy("code_column", "code").orderBy(F.desc("last_period"), F.desc("n_rows"), "label")
    same_label = Window.partitionBy("code_column", "label")
    return found.select(
        "*", F.first("label").over(newest).alias("current_label"), F.count(F.lit(1)).over(same_label).alias("n_codes")
    )


def with_current_labels(rows: DataFrame, book: DataFrame, code: str) -> DataFrame:
    """``rows`` with the label beside ``code`` replaced by the code's current one, so that renamed ones add up.

    Codes that the book lacks keep their label. The labels of one code column
    are few; they are broadcast only if their size allows.
    """
    label = CODE_LABELS[code]
    current = book.where(F.col("code_column") == code).select(F.col("code").alias("_code"), "current_label").distinct()
    return join_checked(rows.withColumn("_code", F.col(code).cast("string")), current, "_code", "left").select(
        *[F.coalesce("current_label", label).alias(label) if c == label else F.col(c) for c in rows.columns]
    )
