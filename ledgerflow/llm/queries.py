"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import lines, mixing, neighbours, packing, quality, sharding, simhash, substrings, token_files, toxicity
from ledgerflow.llm.common import with_file_rows
from ledgerflow.llm.tokens import vocabulary_path
from ledgerflow.session import run_folder

SEQUENCE_IDS = 4096
PACKING_END_ID = 1
FILE_END_ID = 2
SHARDS = 16
TOXIC_SCORE = 0.7


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 token ids; one row per piece with its place and a checksum of its ids."""
    pieces = packing.cut_into_pieces(documents(spark, data_dir), vocabulary_path(), PACKING_END_ID, SEQUENCE_IDS)
    return packing.pack(pieces, SEQUENCE_IDS).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    failed = quality.base_failed("measures")
    return (
        documents(spark, data_dir)
        .select("doc_id", quality.text_measures(F.col("text")).alias("measures"))
        .select(
            "doc_id",
            *(f"measures.{name}" for name in quality.MEASURES[:5]),
            failed.alias("base_failed"),
            (~failed & quality.repetition_passes("measures")).alias("kept"),
            *(f"measures.{name}" for name in quality.MEASURES[5:]),
        )
    )


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents hold already, and a digest of what is left."""
    return substrings.remove_repeated_passages(with_file_rows(documents(spark, data_dir), "file_row"), row_column="file_row").select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def remove_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds."""
    return lines.remove_repeated_lines(with_file_rows(documents(spark, data_dir), "file_row"), row_column="file_row").select("doc_id", "text", "line_dedup.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights 1, 2, 3 takes."""
    rows, blocks = mixing.mix_sources(documents(spark, data_dir))
    taken = blocks.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shards and report on each as read back: its shard, slot, and shard if there were one more."""
    path = run_folder(spark, "shards")
    sharding.write_shards(sharding.assign_shards(documents(spark, data_dir), "doc_id", SHARDS), path)
    text = F.coalesce(F.col("text"), F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and report on each document as read back."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(documents(spark, data_dir), path, vocabulary_path(), FILE_END_ID)
    return token_files.read_checksums(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels; the other third is held out."""
    # Null ids are not held out.
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = documents(spark, data_dir)
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "toxicity.terms",
    )
