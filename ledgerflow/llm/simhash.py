"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits agree in at
least 8 - ``max_bits`` of their eight bytes. An inverted index on byte
positions finds such pairs: its entries hold several bytes at once, chosen so
that any guaranteed set of shared positions contains an entry. For each pair
that meets, the shared positional bytes are tallied; pairs below the
guaranteed count are dropped and the rest verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BATCH_SHINGLES = 100_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is set where more than half of the shingle hashes have it set; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(shingles), BATCH_SHINGLES):
        part = shingles[at : at + BATCH_SHINGLES]
        digests = b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in part])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(shingles)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number; 0 for a text that is null or has no words."""

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(text.as_py(), shingle_words) for text in column], pa.int64())

    return fingerprints(text)


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any 8 - ``max_bits`` positions contain one of them.

    The eight positions form two halves; of the guaranteed positions, half or
    more (rounded up) lie in one half.
    """
    size = -(-(8 - max_bits) // 2)
    return [*combinations(range(4), size), *combinations(range(4, 8), size)]


def byte_at(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(255)


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the different values in column ``fp`` that differ in at most ``max_bits`` bits."""
    entries = F.array(
        *(
            F.struct(
                F.lit(i).alias("entry"),
                sum((byte_at(F.col("fp"), p) * (1 << 8 * k) for k, p in enumerate(positions)), F.lit(0)).alias("bytes"),
            )
            for i, positions in enumerate(index_positions(max_bits))
        )
    )
    index = fingerprints.select("fp", F.explode(entries).alias("at")).select("fp", "at.entry", "at.bytes")
    left = index.select(F.col("fp").alias("a"), F.col("entry").alias("entry_a"), F.col("bytes").alias("bytes_a"))
    right = index.select(F.col("fp").alias("b"), F.col("entry").alias("entry_b"), F.col("bytes").alias("bytes_b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared_bytes = sum(((byte_at(differing, p) == 0).cast("int") for p in range(8)), F.lit(0))
    return (
        left.join(
            right,
            (F.col("entry_a") == F.col("entry_b"))
            & (F.col("bytes_a") == F.col("bytes_b"))
            & (F.col("a") < F.col("b"))
            & (shared_bytes >= 8 - max_bits)
            & (F.bit_count(differing) <= max_bits),
        )
        .select("a", "b")
        .distinct()
    )


def components(pairs: DataFrame) -> DataFrame:
    """Connected components of the links ``a``-``b``: each linked value ``fp`` with its smallest member ``root``.

    Every step hangs the larger neighbours of a value on its smallest
    neighbour, then does the same for the smaller ones, until nothing moves;
    the number of steps grows with the logarithm of the longest chain. The
    minima are stored before they are joined to the links, so that adaptive
    execution can split the links of a value that very many others hang on.
    """
    links = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "components")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "components")
        large = both.join(lowest, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.filter("a <> b").distinct(), "components")
        parent = stored(large.groupBy("a").agg(F.min("b").alias("low")), "components")
        small = (
            large.join(parent, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*")
            .filter("a <> b")
            .distinct()
        )
        moved = stored(small, "components")
        same = links.count() == moved.count() and links.join(moved, ["a", "b"], "left_anti").isEmpty()
        links = moved
        if same:
            return links.select(F.col("a").alias("fp"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
    row_column: str | None = None,
) -> DataFrame:
    """One row per input row: row (an identifier), doc_id, fp, component_id, keeper.

    ``row`` is taken from ``row_column``, a different whole number in each
    row, or made up when none is given.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that links reach,
    and ``keeper`` is true for one row of each component, that with the
    smallest id (the first row among equals). Texts without words share
    fingerprint 0. Null ids take part, but a component has a null
    ``component_id`` only when it has no other. Equal fingerprints are one
    value while pairs are searched, so copies cost nothing there.
    """
    rows = stored(
        docs.select(
            (F.col(row_column) if row_column else F.monotonically_increasing_id()).alias("row"),
            F.col(id_column).alias("doc_id"),
            fingerprint(F.col(text_column), shingle_words).alias("fp"),
        ),
        "simhash",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    values = stored(rows.groupBy("fp").agg(first.alias("first")), "simhash")
    roots = components(near_pairs(values, max_bits))
    rooted = stored(values.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "simhash")
    lead = stored(rooted.groupBy("root").agg(F.min("first").alias("lead")), "simhash")
    classes = rooted.join(lead, "root").select("fp", "lead")
    return rows.join(classes, "fp").select(
        "row", "doc_id", "fp", F.col("lead.doc_id").alias("component_id"), (F.col("row") == F.col("lead.row")).alias("keeper")
    )
