"""Approximate nearest neighbours by multi-index hashing.

A rotation learned on a bounded sample turns vectors into 64-bit codes whose
Hamming distance follows the Euclidean one. Codes are split into eight
substrings, each with an index of its own. Codes within a radius r of a query
agree with it to within r / 8 bits in one substring at least, so probing the
values that near in every index retrieves all of them; their vectors are then
ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored

BITS = 64
SUBSTRINGS = 8
# Vectors on which rotation and radius are fitted; every vector is indexed.
SAMPLE_VECTORS = 4096
# Share of true neighbours that the radius must hold within the sample. Neighbours
# in the whole table are nearer than those in a sample, so more of them are found.
SAMPLE_RECALL = 0.98
QUERIES_PER_PASS = 16_384


def binary_codes(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One 64-bit code per vector, as eight bytes."""
    return np.packbits((vectors - mean) @ rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean, rotation and search radius for a sample of vectors.

    The rotation turns the main axes of the sample so that its vectors lie as
    near as possible to the corners of a cube (iterative quantization).
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.svd(centred, full_matrices=False)[2][:BITS].T
    flat = np.zeros((len(sample), BITS))
    flat[:, : axes.shape[1]] = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(BITS, BITS)))[0]
    for _ in range(50):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    rotation = axes @ turn[: axes.shape[1]]
    codes = binary_codes(sample, mean, rotation)
    bits = []
    for i in range(0, len(sample), max(1, len(sample) // 256)):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        nearest = np.argsort(distance)[: min(neighbours, len(sample) - 1)]
        bits.append(np.bitwise_count(codes[nearest] ^ codes[i]).sum(axis=1))
    found = np.concatenate(bits)
    return mean, rotation, int(np.quantile(found, SAMPLE_RECALL, method="higher")) if len(found) else BITS


def substring_index(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each substring: rows ordered by its value, and where each value begins."""
    order = np.argsort(codes, axis=0, kind="stable").T.astype(np.int32)
    starts = np.stack([np.concatenate([[0], np.cumsum(np.bincount(column, minlength=256))]) for column in codes.T])
    return order, starts.astype(np.int32)


def probe(code: np.ndarray, codes: np.ndarray, order: np.ndarray, starts: np.ndarray, radius: int) -> np.ndarray:
    """Rows whose codes differ from ``code`` in at most ``radius`` bits, found through the substring indexes."""
    values = np.arange(256, dtype=np.uint8)
    near = values[np.bitwise_count(values) <= radius // SUBSTRINGS]
    met = np.zeros(len(codes), bool)
    for substring in range(SUBSTRINGS):
        probed = near ^ code[substring]
        for begin, end in zip(starts[substring][probed].tolist(), starts[substring][probed.astype(np.int64) + 1].tolist(), strict=True):
            met[order[substring, begin:end]] = True
    rows = np.flatnonzero(met)
    return rows[np.bitwise_count(codes[rows] ^ code).sum(axis=1) <= radius]


def vectors_of(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each row where the column ``is_query`` holds, its ``k`` nearest other rows.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller id. Fewer than ``k`` other rows are
    all returned. Vectors that are null, empty, all zero or hold null or
    non-finite components take no part. Rows that repeat an id are rows of their
    own, as candidates and as queries. All vectors must have one length.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).cast("long").alias("vec_id"),
        vector.cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    rows = stored(usable, "neighbours")
    sample = rows.orderBy(F.xxhash64("vec_id", "row")).limit(SAMPLE_VECTORS).select("vector").toArrow().column("vector").combine_chunks()
    result = "query_row long, query_id long, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    mean, rotation, radius = learn_codes(vectors_of(sample), k)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = vectors_of(batch.column("vector"))
                codes = binary_codes(block, mean, rotation)
                parts = [batch.column("row").to_numpy(), batch.column("vec_id").fill_null(2**63 - 1).to_numpy(), block, codes]
                packed = [pa.array([np.ascontiguousarray(part).tobytes()], pa.binary()) for part in (*parts, *substring_index(codes))]
                yield pa.RecordBatch.from_arrays(packed, names=["rows", "ids", "vectors", "codes", "ordered", "starts"])

    index = stored(
        rows.select("row", "vec_id", "vector").mapInArrow(
            build, "rows binary, ids binary, vectors binary, codes binary, ordered binary, starts binary"
        ),
        "neighbours",
    )
    queries = rows.filter("is_query")
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    found = None
    for number in range(passes):
        asked = queries.filter(F.pmod(F.xxhash64("row"), F.lit(passes)) == number).select("row", "vec_id", "vector").toArrow()
        if not asked.num_rows:
            continue
        shared = spark.sparkContext.broadcast(
            (asked.column("row").to_numpy(), asked.column("vec_id").to_pylist(), vectors_of(asked.column("vector").combine_chunks()))
        )

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_rows, query_ids, wanted = shared.value
            wanted_codes = binary_codes(wanted, mean, rotation)
            best = [(np.empty(0), np.empty(0, np.int64))] * len(wanted)
            for batch in batches:
                for packed in batch.to_pylist():
                    own = np.frombuffer(packed["rows"], np.int64)
                    ids = np.frombuffer(packed["ids"], np.int64)
                    block = np.frombuffer(packed["vectors"], np.float64).reshape(len(own), -1)
                    codes = np.frombuffer(packed["codes"], np.uint8).reshape(len(own), -1)
                    order = np.frombuffer(packed["ordered"], np.int32).reshape(SUBSTRINGS, -1)
                    starts = np.frombuffer(packed["starts"], np.int32).reshape(SUBSTRINGS, -1)
                    for i, query in enumerate(wanted):
                        near = probe(wanted_codes[i], codes, order, starts, radius)
                        near = near[own[near] != query_rows[i]]
                        if len(near) < k:  # too few codes that near: every row of the block is ranked
                            near = np.flatnonzero(own != query_rows[i])
                        scores = np.concatenate([best[i][0], np.sqrt(((block[near] - query) ** 2).sum(axis=1))])
                        names = np.concatenate([best[i][1], ids[near]])
                        first = np.lexsort((names, scores))[:k]
                        best[i] = scores[first], names[first]
            counts = [len(scores) for scores, _ in best]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(query_rows, counts)),
                    pa.array([query_ids[i] for i, n in enumerate(counts) for _ in range(n)], pa.int64()),
                    pa.array(np.concatenate([names for _, names in best])),
                    pa.array(np.concatenate([scores for scores, _ in best])),
                ],
                names=["query_row", "query_id", "vec_id", "score"],
            )

        part = index.mapInArrow(search, result)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    from pyspark.sql import Window

    order = Window.partitionBy("query_row").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.when(F.col("vec_id") != 2**63 - 1, F.col("vec_id")).alias("vec_id"), "score")
    )
