"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns what it keeps; ``run``
writes the result of each as Parquet and hands the reread table to the next.
All but the last return the columns of ``documents``. A column ``n_chars``
follows the text where a stage shortens it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import lines, mixing, packing, quality, simhash
from ledgerflow.llm.common import WORD_PATTERN, stored, with_file_rows
from ledgerflow.llm.queries import PACKING_END_ID, SEQUENCE_IDS, documents
from ledgerflow.llm.tokens import vocabulary_path

# The document at which a source reaches its target stays whole if it passes the target by at most this share.
NEAR_TARGET = 0.01


def with_text(columns: list[str], text: Column, n_chars_type) -> list[Column]:
    """The columns of the struct ``doc`` with another text, and ``n_chars`` counted again."""
    new = {"text": text, "n_chars": F.length(text).cast(n_chars_type or "int")}
    return [new.get(c, F.col("doc")[c]).alias(c) for c in columns]


def count_type(docs: DataFrame):
    return docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None


def by_row(docs: DataFrame) -> DataFrame:
    """The rows of a stage's stored input as the struct ``doc``, with a number ``row`` each."""
    return with_file_rows(docs, "file_row").select(F.struct(*docs.columns).alias("doc"), F.col("file_row").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves; null and empty texts go."""
    judged = docs.select(F.struct(*docs.columns).alias("doc"), quality.text_measures(F.col("text")).alias("measures"))
    return judged.filter(~quality.base_failed("measures") & quality.repetition_passes("measures")).select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document holds; documents left without a word go."""
    shorter = lines.remove_repeated_lines(with_file_rows(docs, "file_row"), row_column="file_row")
    left = shorter.filter((F.col("line_dedup.n_removed") == 0) | F.col("text").rlike(WORD_PATTERN))
    return left.select(F.struct(*docs.columns).alias("doc")).select(*with_text(docs.columns, F.col("doc.text"), count_type(docs)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = by_row(docs)
    keepers = simhash.near_duplicates(rows.select("row", "doc.doc_id", "doc.text"), row_column="row").filter("keeper").select("row")
    return rows.join(keepers, "row").select("doc.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its target words.

    A row per copy that the mix takes. The document at which a source reaches
    its target stays whole where the source stays near the target with it, and
    otherwise ends before the first word beyond the target.
    """
    rows = by_row(docs)
    sizes, blocks = mixing.mix_sources(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), row_column="row")
    copies = blocks.groupBy("row", "copy").agg(F.sum("n_words").alias("taken")).join(sizes.select("row", "size", "target"), "row")
    mixed = rows.join(copies, "row")
    whole = F.col("doc.text")
    space = r"[\x20\x09-\x0D]*"
    words = F.slice(F.regexp_extract_all(whole, F.lit(WORD_PATTERN + space), 0), 1, F.col("taken").cast("int"))
    start = F.concat(F.regexp_extract(whole, "^" + space, 0), F.array_join(words, ""))
    text = F.when(F.col("size") - F.col("taken") > NEAR_TARGET * F.col("target"), start).otherwise(whole)
    return mixed.select(*with_text(docs.columns, text, count_type(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of at most 4096 token ids; one row per piece with its ids and place."""
    return packing.pack(packing.cut_into_pieces(docs, vocabulary_path(), PACKING_END_ID, SEQUENCE_IDS), SEQUENCE_IDS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_by_weight),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
