"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no ring
table, no state. Appending a shard moves only the share of rows that the new
shard needs, and moves them only into it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slots are numbered step by step: at least 2 ** 10 steps in a shard, and more for more rows, about so many in each.
LEAST_STEP_BITS, STEP_ROWS = 10, 1_000_000


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: follow its jumps until one passes the last shard."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump = np.floor((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        inside = jump < shards
        moving = moving[inside]
        shard[moving] = jump[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key column of any type; all null keys share one shard."""

    @F.arrow_udf("int")
    def jump(hashed: pa.Array) -> pa.Array:
        return pa.array(jump_shards(hashed.to_numpy(zero_copy_only=False), shards), pa.int32())

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (with one shard more).

    Columns of these names in the input are replaced. Rows with equal keys
    share a shard and get a slot each. ``rows`` may be empty.
    """
    own = [F.col(c) for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    bits = max(LEAST_STEP_BITS, (rows.count() // (shards * STEP_ROWS)).bit_length())
    placed = (
        rows.select(F.struct(*own).alias("item"))
        .select(
            "item",
            shard_of(F.col(f"item.{key}"), shards).alias("shard"),
            shard_of(F.col(f"item.{key}"), shards + 1).alias("grown_shard"),
            F.xxhash64("item").alias("spread"),
        )
        .withColumn("step", F.shiftright("spread", 64 - bits))
    )
    before = Window.partitionBy("shard").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    # A row per shard and step: shards * 2 ** bits at most, however many rows there are.
    bases = placed.groupBy("shard", "step").count().select("shard", "step", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard", "step").orderBy("spread")
    return (
        placed.repartitionByRange("shard", "step")
        .withColumn("slot", F.row_number().over(inside) - 1)
        .join(F.broadcast(bases), ["shard", "step"])
        .select("item.*", "shard", (F.col("base") + F.col("slot")).alias("slot"), "grown_shard")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of :func:`assign_shards` to one folder per shard.

    They already lie by shard and slot, so they are not shuffled again.
    """
    sharded.write.partitionBy("shard").parquet(path)
