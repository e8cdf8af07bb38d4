import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.neighbours import binary_codes, learn_codes, nearest_neighbours, probe, substring_index


def test_probing_finds_every_code_within_the_radius():
    vectors = np.random.default_rng(1).normal(size=(2000, 24))
    mean, rotation, _ = learn_codes(vectors, 10)
    codes = binary_codes(vectors, mean, rotation)
    order, starts = substring_index(codes)
    for radius in (0, 7, 12, 25):
        expected = np.flatnonzero(np.bitwise_count(codes ^ codes[5]).sum(axis=1) <= radius)
        assert list(probe(codes[5], codes, order, starts, radius)) == list(expected)


def test_recall_against_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame.repartition(4), F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(rows.vec_id))
        assert np.allclose(rows.sort_values("rank").score, np.sort(distance[rows.vec_id]))
    assert hits >= 0.9 * 300


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0])]
    rows += [(6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (None, [5.0, 5.0])]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, score string")
    found = nearest_neighbours(frame, F.col("vec_id").isin(0, 3, 5)).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 2), (0, 2, 1), (0, 3, 2), (0, 4, None)]
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
