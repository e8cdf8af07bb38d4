"""Landed ZIP downloads to CSV records, and CSV records to typed staging rows.

Spark has no ZIP reader, so expansion runs in ``mapInPandas``: each task
opens the archives of its partition and streams every member through
``zipfile`` and ``csv`` (nothing is extracted to disk and no member is held
whole in memory). Records leave the Python worker as arrays of raw field
text in bounded batches; binding to columns and casting to the staging types
happen afterwards in the JVM.

A damaged member only shows up when its checksum is read at the end, so the
expansion emits one closing ``archive`` row per response telling whether it
was readable; callers drop the records of unreadable archives with an
anti join.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow._shipping import ship_by_value
from ledgerflow.operators.joins import join_checked
from ledgerflow.schemas import STAGING_COLUMNS, STAGING_TYPES

EXPANDED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("header_text", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("archive_bytes", T.LongType()),
        T.StructField("n_members", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)
_COLS = [f.name for f in EXPANDED_SCHEMA]
_BATCH_ROWS = 8192
_READ_CHUNK = 1 << 20


def is_csv_member(name: str) -> bool:
    """Members loaded as CSV: names ending in lower-case ``.csv``."""
    return name.endswith(".csv")


class _Rows:
    """Accumulates output rows and hands them out in bounded pandas batches."""

    def __init__(self):
        self.rows = []

    def add(self, **values):
        self.rows.append(tuple(values.get(c) for c in _COLS))

    def full(self) -> bool:
        return len(self.rows) >= _BATCH_ROWS

    def flush(self) -> pd.DataFrame:
        frame = pd.DataFrame.from_records(self.rows, columns=_COLS)
        for c in ("response_id", "size", "archive_bytes"):
            frame[c] = frame[c].astype("Int64")
        for c in ("line_no", "n_members"):
            frame[c] = frame[c].astype("Int32")
        self.rows = []
        return frame


def _read_csv_member(fh, rid, name, out: _Rows) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)  # the module's default of 131,072 characters would refuse longer fields
    text = io.TextIOWrapper(fh, encoding="latin-1", newline="")
    first = text.readline()
    header_text = first.rstrip("\r\n")
    header = next(csv.reader([header_text]), [])
    out.add(response_id=rid, kind="line", member=name, line_no=0, fields=header, header_text=header_text)
    line_no = 0
    for record in csv.reader(text):
        if not record:
            continue
        line_no += 1
        out.add(response_id=rid, kind="line", member=name, line_no=line_no, fields=record)
        if out.full():
            yield out.flush()


def _drain(fh) -> None:
    while fh.read(_READ_CHUNK):
        pass


def _expand(batches: Iterator[pd.DataFrame], read: str) -> Iterator[pd.DataFrame]:
    out = _Rows()
    for pdf in batches:
        for rid, content in zip(pdf["response_id"], pdf["content"]):
            rid = int(rid)
            size = None if content is None else len(content)
            if content is None:
                out.add(response_id=rid, kind="archive", archive_bytes=size, n_members=0, error="no content")
                continue
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                infos = archive.infolist()
            except Exception as exc:
                out.add(response_id=rid, kind="archive", archive_bytes=size, n_members=0, error=f"not a readable zip: {exc}")
                continue
            error = None
            for info in infos:
                out.add(response_id=rid, kind="member", member=info.filename, size=info.file_size, archive_bytes=size)
                if read == "directory":
                    continue
                try:
                    with archive.open(info) as fh:
                        if read == "lines" and is_csv_member(info.filename):
                            yield from _read_csv_member(fh, rid, info.filename, out)
                        else:
                            _drain(fh)
                except Exception as exc:
                    error = error or f"damaged member {info.filename}: {exc}"
                if out.full():
                    yield out.flush()
            out.add(response_id=rid, kind="archive", archive_bytes=size, n_members=len(infos), error=error)
            if out.full():
                yield out.flush()
    if out.rows:
        yield out.flush()


def expand_archives(responses: DataFrame, read: str = "lines") -> DataFrame:
    """Every member and every CSV record of the given responses' ZIP content.

    ``read`` says how far archives are read: ``lines`` parses CSV members,
    ``bytes`` only decompresses every member to find damaged ones, and
    ``directory`` lists the members without reading them.

    Rows by ``kind``:

    * ``archive``: one per response; ``error`` is NULL when the archive
      opened and every member that was read decompressed, else the reason.
    * ``member``: one per member of an archive that opened: name, stated
      uncompressed ``size``.
    * ``line``: one per CSV record of a ``.csv`` member; ``line_no`` 0 is
      the header (``header_text`` keeps the raw first line), data lines
      count from 1. ``fields`` holds the raw field text.

    Archives are independent, so the work is a narrow map. Run it with few
    responses per Arrow batch (``spark.sql.execution.arrow.maxRecordsPerBatch``)
    so large archives do not pile up in one batch.
    """
    return responses.select("response_id", "content").mapInPandas(
        lambda batches: _expand(batches, read), EXPANDED_SCHEMA
    )


def _typed(value: Column, kind: str) -> Column:
    if kind == "string":
        return value
    if kind == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    return value.try_cast(kind)


def header_positions(headers: DataFrame) -> DataFrame:
    """Per member, the 1-based position of each staging column in its header
    (0 when absent), computed once per member rather than once per line."""
    positions = F.array(*[F.array_position(F.col("header"), F.lit(c)).cast("int") for c in STAGING_COLUMNS])
    return headers.select("response_id", "member", positions.alias("positions"))


def bind_by_name(lines: DataFrame, positions: DataFrame) -> DataFrame:
    """Raw staging values by each member's own header names.

    ``lines`` holds (response_id, member, line_no, fields); ``positions``
    comes from :func:`header_positions`. A staging column absent from the
    header is NULL, and so is an empty field.
    """
    joined = join_checked(lines, positions, ["response_id", "member"], "inner")
    raw = {}
    for k, c in enumerate(STAGING_COLUMNS):
        value = F.get(F.col("fields"), F.col("positions")[k] - 1)
        raw[c] = F.when(value != "", value)
    return joined.select("response_id", "member", "line_no", *[raw[c].alias(c) for c in STAGING_COLUMNS])


def bind_by_position(lines: DataFrame, null_markers: Sequence[str] = ("", "\\N")) -> DataFrame:
    """Raw staging values by field position: field k to the k-th staging column.

    Missing trailing fields are NULL, extra fields are dropped, and the
    ``null_markers`` (empty and ``\\N``) are NULL.
    """
    raw = {}
    for k, c in enumerate(STAGING_COLUMNS):
        value = F.get(F.col("fields"), k)
        raw[c] = F.when(~value.isin(list(null_markers)), value)
    return lines.select("response_id", "member", "line_no", *[raw[c].alias(c) for c in STAGING_COLUMNS])


def cast_staging(raw: DataFrame) -> DataFrame:
    """Cast raw staging values to the staging types and flag unparsable rows.

    Adds ``_bad``: true when some non-NULL value does not parse to its type.
    Dates must be ``yyyy-MM-dd``. The casts and the check are two
    projections so each cast is evaluated once.
    """
    typed_cols = [c for c in STAGING_COLUMNS if STAGING_TYPES[c] != "string"]
    with_typed = raw.select(
        "*", *[_typed(F.col(c), STAGING_TYPES[c]).alias(f"_t_{c}") for c in typed_cols]
    )
    bad = F.lit(False)
    for c in typed_cols:
        bad = bad | (F.col(c).isNotNull() & F.col(f"_t_{c}").isNull())
    out = [F.col(f"_t_{c}").alias(c) if c in typed_cols else F.col(c) for c in STAGING_COLUMNS]
    return with_typed.select("response_id", "member", "line_no", *out, bad.alias("_bad"))


ship_by_value(__name__)
