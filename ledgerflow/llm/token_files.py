"""Token-ID files: Parquet tables whose rows hold the ids of one document as a list.

Files follow ascending document ids. Ids are dictionary encoded (a vocabulary
of 49,408 ids fits one dictionary page, so an id takes 16 bits before
compression), or delta encoded on request. Row groups are kept small enough to
skip by their statistics, and pages carry column and offset indexes, so a
reader can fetch the ids of a few documents, or only the counts, without
reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerflow.llm.tokens import broadcast_vocabulary, word_encoder

ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_ROWS = 1000
DOCUMENTS_PER_CALL = 512


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    delta: bool = False,
) -> None:
    """Encode every text of ``docs``, append ``end_id`` and write the ids to ``path``.

    ``vocabulary`` is the path of a vocabulary file. Rows are ordered by id,
    null ids first, then by text; repeated ids keep a row each. A null or
    empty text holds the end id alone. Other columns of ``docs`` are ignored.
    An empty table gives an empty file set that reads back.
    """
    shared = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        written = 0
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_PER_CALL):
                batch = whole.slice(at, DOCUMENTS_PER_CALL)
                encoded = encoder.encode(batch.column("text").to_pylist())
                counts = np.array([len(ids) // 4 + 1 for ids in encoded], np.int64)
                ids = np.frombuffer(b"".join(part for x in encoded for part in (x, end)), "<i4")
                bounds = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                        pa.array(counts),
                        batch.column("file_no"),
                        pa.array(bounds[:-1] + written),
                    ],
                    names=["doc_id", "ids", "n_tokens", "file_no", "start_in_file"],
                )
                written += int(bounds[-1])

    ordered = (
        docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
        .withColumn("spread", F.xxhash64("text"))
        .repartitionByRange("doc_id", "spread")
        .sortWithinPartitions("doc_id", "spread")
        .select("doc_id", "text", F.spark_partition_id().alias("file_no"))
    )
    schema = f"doc_id {docs.schema[id_column].dataType.simpleString()}, ids array<int>, n_tokens long, file_no int, start_in_file long"
    (
        ordered.mapInArrow(encode, schema)
        .write.option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.enable.dictionary", str(not delta).lower())
        .option("parquet.writer.version", "PARQUET_2_0" if delta else "PARQUET_1_0")
        .parquet(path)
    )


def with_starts(documents: DataFrame, files: DataFrame) -> DataFrame:
    """Turn ``start_in_file`` into ``start``: the ids of all documents before, by the counts in ``files``."""
    before = Window.orderBy("in_file").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        files.groupBy(F.col("file_no").alias("in_file"))
        .agg(F.sum("n_tokens").alias("total"))
        .select("in_file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    return (
        documents.join(totals, F.col("file_no") == F.col("in_file"))
        .withColumn("start", F.col("base") + F.col("start_in_file"))
        .drop("file_no", "in_file", "base", "start_in_file")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: doc_id, ids, n_tokens and ``start``, the ids of all documents before it.

    Columns that are not asked for are not read: counts and starts come
    without touching the ids.
    """
    rows = spark.read.parquet(path)
    return with_starts(rows, rows)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: doc_id, n_tokens, ids_crc32 and ``start``, as in :func:`read_token_files`.

    ``ids_crc32`` is the CRC-32 of a document's ids as little-endian unsigned
    32-bit integers. The ids go no further than the task that reads them.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, bounds = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield batch.drop_columns("ids").append_column("ids_crc32", pa.array(sums, pa.int64()))

    rows = spark.read.parquet(path)
    slim = rows.select("doc_id", "n_tokens", "file_no", "start_in_file", "ids")
    schema = StructType(slim.schema.fields[:-1]).add("ids_crc32", LongType())
    return with_starts(slim.mapInArrow(check, schema), rows)
