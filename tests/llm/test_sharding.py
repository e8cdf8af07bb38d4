import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.sharding import assign_shards, jump_shards, write_shards


def test_growing_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 50_000)
    before = np.zeros(len(keys), np.int64)
    for shards in range(2, 30):
        after = jump_shards(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all() and abs(moved.mean() - 1 / shards) < 0.01
        before = after


def test_known_values_of_the_published_algorithm():
    assert list(jump_shards(np.array([256]), 1024)) == [520]
    assert list(jump_shards(np.array([10863919174838991]), 11)) == [6]


def test_slots_are_gapless_and_equal_keys_stay_together(odd_docs, no_docs, tmp_path, spark):
    sharded = assign_shards(odd_docs, "doc_id", 3)
    rows = sharded.toPandas()
    assert list(rows.columns) == ["doc_id", "text", "lang", "source", "n_chars", "row", "size", "shard", "slot", "grown_shard"]
    assert all(sorted(group.slot) == list(range(len(group))) for _, group in rows.groupby("shard"))
    assert (rows.fillna({"doc_id": -1}).groupby("doc_id").shard.nunique() == 1).all()
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).filter(F.col("shard") == 0).count() == (rows["shard"] == 0).sum()
    assert assign_shards(no_docs, "doc_id", 3).count() == 0
