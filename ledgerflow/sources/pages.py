"""Extraction from saved HTML pages, run as Arrow-batched Python tasks.

Spark's ``xpath`` functions need well-formed XML and fail on ordinary HTML,
so the parsing runs in ``mapInPandas`` / pandas UDFs. Pages are independent,
so the work is a narrow map over the page table's partitions; only the small
extracted columns travel on.
"""

from __future__ import annotations

from functools import partial
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.html import available_days, links_within, table_cell_text

from ledgerflow._shipping import ship_by_value

LISTING_CONTAINER = "tabla-diccionario"


def _field(df: DataFrame, name: str) -> T.StructField:
    return [f for f in df.schema if f.name == name][0]


def spread(pages: DataFrame) -> DataFrame:
    """Spread pages over all task slots before parsing.

    A page table is small on disk (one file, one split) but parsing costs a
    few milliseconds per page in Python. A table with fewer partitions than
    slots is dealt out again; a larger one is parsed where it is read.
    """
    slots = pages.sparkSession.sparkContext.defaultParallelism
    return pages if pages.rdd.getNumPartitions() >= slots else pages.repartition(slots)


def _links(batches: Iterator[pd.DataFrame], container_id, keep) -> Iterator[pd.DataFrame]:
    cols = ["page_id", *keep, "pos", "href"]
    for pdf in batches:
        out = {c: [] for c in cols}
        for row in pdf.itertuples(index=False):
            hrefs = links_within(row.html, container_id)
            for pos, href in enumerate(hrefs, 1):
                out["page_id"].append(row.page_id)
                for k in keep:
                    out[k].append(getattr(row, k))
                out["pos"].append(pos)
                out["href"].append(href)
        frame = pd.DataFrame(out, columns=cols)
        frame["pos"] = frame["pos"].astype("int32")
        yield frame


def extract_links(
    pages: DataFrame,
    container_id: str = LISTING_CONTAINER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every ``a[href]`` inside the element with ``container_id``, per page.

    Returns ``page_id``, the ``keep`` columns, ``pos`` (1-based position in
    document order) and ``href`` (entities decoded, untrimmed). Repeated
    hrefs stay; pages without that element give no rows.
    """
    keep = tuple(keep)
    schema = T.StructType(
        [_field(pages, "page_id")]
        + [_field(pages, k) for k in keep]
        + [T.StructField("pos", T.IntegerType()), T.StructField("href", T.StringType())]
    )
    return spread(pages.select("page_id", *keep, "html")).mapInPandas(
        partial(_links, container_id=container_id, keep=keep), schema
    )


def _days(batches: Iterator[pd.DataFrame], title, keep) -> Iterator[pd.DataFrame]:
    cols = [*keep, "dia"]
    for pdf in batches:
        out = {c: [] for c in cols}
        for row in pdf.itertuples(index=False):
            for day in available_days(row.html, title):
                for k in keep:
                    out[k].append(getattr(row, k))
                out["dia"].append(day)
        frame = pd.DataFrame(out, columns=cols)
        frame["dia"] = frame["dia"].astype("int32")
        yield frame


def extract_available_days(
    calendar_pages: DataFrame,
    keep: Sequence[str] = ("page_id", "year", "month0"),
    title: str = "Available",
) -> DataFrame:
    """One row per offered day shown by each calendar page (``keep`` columns + ``dia``)."""
    keep = tuple(keep)
    schema = T.StructType(
        [_field(calendar_pages, k) for k in keep] + [T.StructField("dia", T.IntegerType())]
    )
    return spread(calendar_pages.select(*keep, "html")).mapInPandas(
        partial(_days, title=title, keep=keep), schema
    )


@F.pandas_udf(T.StringType())
def quote_cell_text(html: pd.Series) -> pd.Series:
    """Untrimmed text of the buy-quote cell: row 59, cell 2 of the quote table
    under ``body/div[2]/div[3]/div``; NULL when the page has no such cell."""
    return html.map(table_cell_text)


def extract_table_cell(pages: DataFrame, column: str = "raw") -> DataFrame:
    """Add the quote cell's text of each page as ``column`` and drop the HTML."""
    return spread(pages).withColumn(column, quote_cell_text(F.col("html"))).drop("html")


ship_by_value(__name__)
