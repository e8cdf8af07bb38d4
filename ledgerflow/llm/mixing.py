"""Mixing sources to target weights with a low-discrepancy schedule.

Each source gets a share of all words by its weight, at most a given number of
repeats of its own words. A van der Corput sequence (whole numbers with their
binary digits mirrored behind the point) deals slots to sources: any stretch
of the schedule holds every source close to its share. The documents of a
source are shuffled by a hash and laid end to end; its slots take equal blocks
of words from that line, one after the other, starting over when it ends.
Everything is a DataFrame expression, and reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import running_sum, stored, word_count

SLOT_WORDS = 1024
DIGITS = 40
STEPS = 1024
CELLS = 1024


def source_targets(sized: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """One row per source: its place, words (``source_size``) and ``target`` words.

    Sources are ordered by code point, null last, and take ``weights`` in
    turn. Targets share all words by weight; one that would pass ``repeats``
    times its source's words stops there and the others share the excess.
    The level that the open sources reach is the highest that any source, taken
    in the order of filling up, would leave for the rest.
    """
    everything = Window.partitionBy(F.lit(1))
    by_place = everything.orderBy(F.col("source").asc_nulls_last())
    ranked = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_place))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * repeats)
        .withColumn("total", F.sum("source_size").over(everything))
    )
    filling = everything.orderBy(F.col("most") / F.col("weight"), "place")
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    levelled = ranked.withColumn("level", left / F.sum("weight").over(later))
    return levelled.select(
        "source",
        "place",
        "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Deal ``slots`` slots to the sources: slot, place of the source, rank of the slot in its source.

    A source whose share is too small to be met gets one slot at the end.
    """
    by_place = Window.partitionBy(F.lit(1)).orderBy("place")
    share = F.sum("target").over(by_place) / F.sum("target").over(Window.partitionBy(F.lit(1)))
    ranges = (
        targets.filter(F.round("target") > 0)
        .withColumn("high", F.when(F.lead("place").over(by_place).isNull(), 1.0).otherwise(share))
        .withColumn("low", F.coalesce(F.lag("high").over(by_place), F.lit(0.0)))
        .select("place", "low", "high")
    )
    cells = ranges.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))))
    )
    mirrored = F.conv(F.reverse(F.lpad(F.bin("slot"), DIGITS, "0")), 2, 10).cast("double") / 2**DIGITS
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot")).withColumn("point", mirrored)
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .filter((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "place")
    )
    missed = ranges.join(dealt, "place", "left_anti").select((F.lit(slots) + F.col("place")).alias("slot"), "place")
    one = dealt.unionByName(missed).withColumn("one", F.lit(1).cast("long"))
    step = F.floor(F.col("slot") / max(1, slots // STEPS))
    return running_sum(one, "place", "slot", step, "one", "rank").select("slot", "place", "rank")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    row_column: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Mix the documents; returns (documents, blocks).

    ``documents`` has a row for each input row: row (an identifier, taken from
    ``row_column`` or made up when none is given), doc_id, source, size in
    words, source_size and target. ``blocks`` has what the mix
    takes: slot, row, copy (from 0), first_word and n_words. No document is
    taken more than ``repeats`` times. Documents without words, null texts
    included, are never taken; null sources are one source. Repeated rows are
    documents of their own. An empty table gives two empty results.
    """
    sized = stored(
        docs.select(
            (F.col(row_column) if row_column else F.monotonically_increasing_id()).alias("row"),
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
            F.xxhash64(F.col(id_column), F.col(text_column)).alias("spread"),
        ),
        "mixing",
    )
    targets = stored(source_targets(sized, weights, repeats), "mixing")
    documents = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "row", "doc_id", sized["source"], "size", "source_size", "target", "place", "spread"
    )
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    slots = stored(schedule(targets, -(-words // SLOT_WORDS)), "mixing")
    blocks = (
        slots.groupBy("place")
        .agg(F.count("*").alias("slots"))
        .join(targets, "place")
        .select("place", "source_size", F.round("target").cast("long").alias("quota"), "slots")
        .withColumn("block_words", F.ceil(F.col("quota") / F.col("slots")))
    )
    step = F.shiftright("spread", 64 - (STEPS.bit_length() - 1))
    line = running_sum(
        documents.filter(F.col("size") > 0).select("place", "row", "size", "spread"), "place", "spread", step, "size", "position"
    )
    begin = F.col("copy") * F.col("source_size") + F.col("position")
    copies = (
        line.join(blocks, "place")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("begin", begin)
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("quota")))
        .filter(F.col("begin") < F.col("end"))
        .withColumn(
            "rank",
            F.explode(F.sequence(F.floor(F.col("begin") / F.col("block_words")), F.floor((F.col("end") - 1) / F.col("block_words")))),
        )
    )
    first = F.greatest(F.col("begin"), F.col("rank") * F.col("block_words"))
    last = F.least(F.col("end"), (F.col("rank") + 1) * F.col("block_words"))
    taken = copies.join(slots, ["place", "rank"]).select(
        "slot", "row", "copy", (first - F.col("begin")).alias("first_word"), (last - first).alias("n_words")
    )
    return documents.drop("place", "spread"), taken
