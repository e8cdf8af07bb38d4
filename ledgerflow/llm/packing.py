"""Best-fit packing of token sequences with certified bin counts.

Pieces are dealt to groups of bounded size and packed best fit, longest
first. Lower bounds from dual feasible functions tell how few sequences a
group could possibly need. A group that reaches its bound is done; one with a
gap, be it a part of a sequence, hands its emptiest sequences over to an
exchange, where the pieces of many groups meet and are packed anew, unless that
takes more sequences. Exchanges go on until one group is left or none has a gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from ledgerflow.llm.common import stored
from ledgerflow.llm.tokens import broadcast_vocabulary, word_encoder

GROUP_PIECES = 8192
# A group hands over at most so many sequences, and at most a quarter of them, so that each exchange is smaller than the last.
EXCHANGED_SEQUENCES = 32
DOCUMENTS_PER_CALL = 512


def cut_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every document, append ``end_id`` and cut those above ``capacity`` ids.

    One row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length and ``ids``, its token ids as little-endian unsigned
    32-bit integers. A null or empty text is one piece holding the end id.
    """
    shared = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        size = 4 * capacity
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_PER_CALL):
                batch = whole.slice(at, DOCUMENTS_PER_CALL)
                encoded = [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
                rows = [(row, i, ids[i : i + size]) for row, ids in enumerate(encoded) for i in range(0, len(ids), size)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([row for row, _, _ in rows], pa.int64())),
                        pa.array([i // size for _, i, _ in rows], pa.int32()),
                        pa.array([i // 4 for _, i, _ in rows], pa.int64()),
                        pa.array([len(ids) // 4 for _, _, ids in rows], pa.int64()),
                        pa.array([ids for _, _, ids in rows], pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    schema = f"doc_id {docs.schema[id_column].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)


def lower_bound(lengths: np.ndarray, capacity: int) -> Fraction:
    """The largest bound on the bins needed that two families of dual feasible functions prove, before rounding up."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    bounds = [Fraction(int(counts @ sizes), capacity)]
    # Items above capacity - e fill a bin, items below e vanish, the rest keep their size.
    at_most, size_at_most = np.cumsum(counts), np.cumsum(counts * sizes)
    e = np.arange(1, capacity // 2 + 1)
    whole = at_most[capacity] - at_most[capacity - e]
    rest = size_at_most[capacity - e] - size_at_most[e - 1]
    bounds.append(Fraction(int((whole * capacity + rest).max(initial=0)), capacity))
    # Sizes are rounded down to multiples of capacity / k, unless (k + 1) of them fill bins exactly.
    for k in range(1, 33):
        exact = (k + 1) * sizes % capacity == 0
        kept = int((counts * sizes)[exact].sum())
        steps = int((counts * ((k + 1) * sizes // capacity))[~exact].sum())
        bounds.append(Fraction(kept * k + steps * capacity, capacity * k))
    return max(bounds)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin and offset of each length, longest first into the fullest bin that still takes it; fill per bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin with room r exists
    fill: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            waiting = open_bins[room]
            chosen = waiting.pop()
            if not waiting:
                rooms ^= 1 << room
        else:
            chosen, room = len(fill), capacity
            fill.append(0)
        bins[item], offsets[item] = chosen, fill[chosen]
        fill[chosen] += length
        left = room - length
        if left:
            open_bins.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins, offsets, np.array(fill, np.int64)


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``capacity`` ids.

    Returns all columns of ``pieces`` plus ``sequence_id`` and ``offset``;
    columns of these names in the input are replaced. Lengths must lie between
    1 and ``capacity``. Equal pieces are packed like any others, and an empty
    table gives an empty result. Full pieces are sequences of their own. Only
    lengths are exchanged; the other columns join their places at the end.
    """
    kept = [F.col(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(
        pieces.select(
            F.struct(*kept).alias("item"),
            F.col(length_column).cast("long").alias("length"),
            F.monotonically_increasing_id().alias("key"),
        ),
        "packing",
    )
    done = []
    waiting = rows.filter(F.col("length") < capacity).select(
        "key", "length", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    packed_schema = StructType(waiting.schema.fields).add("released", BooleanType())

    most = EXCHANGED_SEQUENCES

    def packer(exchange: int, last: bool):
        def pack_group(table: pa.Table) -> pa.Table:
            lengths = table.column("length").to_numpy()
            old = table.column("sequence_id").to_numpy()
            bins, offsets, fill = best_fit_decreasing(lengths, capacity)
            names = (exchange << 56) + (table.column("group")[0].as_py() << 24) + bins
            if exchange and len(np.unique(old)) < len(fill):
                names, offsets = old, table.column("offset").to_numpy()
                used, bins = np.unique(old, return_inverse=True)
                fill = np.bincount(bins, weights=lengths, minlength=len(used))
            released = np.zeros(len(fill), bool)
            if not last and len(fill) > lower_bound(lengths, capacity):
                released[np.argsort(fill, kind="stable")[: min(most, -(-len(fill) // 4))]] = True
            return pa.table(
                [table.column("key"), table.column("length"), names, offsets, released[bins]],
                schema=pa.schema(
                    [
                        table.schema.field("key"),
                        table.schema.field("length"),
                        ("sequence_id", pa.int64()),
                        ("offset", pa.int64()),
                        ("released", pa.bool_()),
                    ]
                ),
            )

        return pack_group

    exchange, count = 0, waiting.count()
    sequences = count
    while count or not done:
        # Two sequences a group on average, so that some always meet.
        groups = max(1, min(-(-count // GROUP_PIECES), -(-sequences // 2)))
        packed = stored(
            waiting.withColumn("group", F.pmod(F.xxhash64("sequence_id", F.lit(exchange)), F.lit(groups)))
            .groupBy("group")
            .applyInArrow(packer(exchange, groups == 1), packed_schema),
            "packing",
        )
        done.append(packed.filter(~F.col("released")).select("key", "sequence_id", "offset"))
        waiting = packed.filter("released").select("key", "length", "sequence_id", "offset")
        count, sequences = waiting.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        exchange += 1
    places = done[0]
    for part in done[1:]:
        places = places.unionByName(part)
    return rows.join(places.hint("shuffle_hash"), "key", "left").select(
        "item.*",
        F.coalesce("sequence_id", -1 - F.col("key")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0).cast("long")).alias("offset"),
    )
