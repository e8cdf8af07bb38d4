"""Removal of long passages that an earlier document already holds.

Stretches of a few words (k-mers) are the edges of a de Bruijn graph over the
corpus. One edge is drawn from every window of the wanted length by a rule
that looks at the words alone, so equal windows draw equal edges. Edges found
in several documents are joined into their nonbranching paths, which gives
each document a few spans that may repeat. At these coordinates the whole
windows are compared, and a word goes when a window over it also starts in an
earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import numbered, stored

WINDOW_WORDS = 50
EDGE_WORDS = 16
DOCUMENTS_PER_CALL = 512
PLACE_BITS = 24
# Any odd number: word hashes times this one give windows a second hash.
CHECK_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in a row, and where each text begins (and the last one ends)."""
    split = [(text or "").encode().split() for text in texts]
    hashes = {word: xxhash.xxh3_64_intdigest(word) for words in split for word in set(words)}
    bounds = np.concatenate([[0], np.cumsum([len(words) for words in split], dtype=np.int64)])
    return np.fromiter((hashes[word] for words in split for word in words), np.uint64, int(bounds[-1])), bounds


def stretch_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all stretches of ``length`` words, from those of stretches half as long."""

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))

    hashes, width = words, 1
    while width < length and len(hashes):
        step = min(width, length - width)
        hashes = joined(hashes[:-step], hashes[step:])
        width += step
    return hashes


def draw_edges(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of the edges drawn: of each window inside a text, the edge with the smallest hash, the first among equals."""
    edges = stretch_hashes(words, EDGE_WORDS)
    place = np.uint64((1 << PLACE_BITS) - 1)
    lowest = (edges & ~place) | (np.arange(len(edges), dtype=np.uint64) & place)
    width, most = 1, WINDOW_WORDS - EDGE_WORDS + 1
    while width < most and len(lowest):
        step = min(width, most - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    text_end = np.repeat(bounds[1:], np.diff(bounds))[: len(lowest)]
    starts = np.flatnonzero(np.arange(len(lowest)) + WINDOW_WORDS <= text_end)
    behind = (lowest[starts] & place).astype(np.int64) - (starts & int(place))
    return np.unique(starts + (behind & int(place)))


def document_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, DOCUMENTS_PER_CALL):
            batch = whole.slice(at, DOCUMENTS_PER_CALL)
            words, bounds = hash_words(batch.column("text").to_pylist())
            drawn = draw_edges(words, bounds)
            text = np.searchsorted(bounds, drawn, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(text)),
                    batch.column("place").take(pa.array(text)),
                    pa.array((drawn - bounds[text]).astype(np.int32)),
                    pa.array(stretch_hashes(words, EDGE_WORDS)[drawn].view(np.int64)),
                ],
                names=["row", "place", "at", "edge"],
            )


def span_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows that start inside the spans of each text: 96 bits each, in two columns."""
    for whole in batches:
        for at in range(0, whole.num_rows, DOCUMENTS_PER_CALL):
            batch = whole.slice(at, DOCUMENTS_PER_CALL)
            words, bounds = hash_words(batch.column("text").to_pylist())
            windows = stretch_hashes(words, WINDOW_WORDS)
            checks = stretch_hashes(words * CHECK_FACTOR, WINDOW_WORDS) >> np.uint64(32)
            wanted = np.zeros(len(words) + 1, np.int64)
            for text, spans in enumerate(batch.column("spans").to_pylist()):
                begin, last = int(bounds[text]), int(bounds[text + 1]) - WINDOW_WORDS
                for span in spans:
                    first = max(begin, begin + span["first"])
                    if first <= (end := min(last, begin + span["last"])):
                        wanted[first] += 1
                        wanted[end + 1] -= 1
            starts = np.flatnonzero(np.cumsum(wanted) > 0)
            text = np.searchsorted(bounds, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(text)),
                    batch.column("place").take(pa.array(text)),
                    pa.array((starts - bounds[text]).astype(np.int32)),
                    pa.array(windows[starts].view(np.int64)),
                    pa.array(checks[starts].astype(np.uint32).view(np.int32)),
                ],
                names=["row", "place", "at", "window", "check"],
            )


def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words under its windows; -1 stands for every window of the text."""
    for whole in batches:
        for at in range(0, whole.num_rows, DOCUMENTS_PER_CALL):
            batch = whole.slice(at, DOCUMENTS_PER_CALL)
            kept, words, removed = [], [], []
            for text, windows in zip(batch.column("text").to_pylist(), batch.column("windows"), strict=True):
                split = (text or "").encode().split()
                words.append(len(split))
                if windows.is_valid and len(split) >= WINDOW_WORDS:
                    starts = windows.values.to_numpy()
                    cover = np.zeros(len(split) + 1, np.int64)
                    if (starts < 0).any():
                        cover[0] = 1
                    else:
                        np.add.at(cover, starts, 1)
                        np.add.at(cover, starts + WINDOW_WORDS, -1)
                    split = [split[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()]
                removed.append(words[-1] - len(split))
                kept.append(b" ".join(split).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "doc_id", "text", "n_words", "n_removed"],
            )


def repeated_paths(edges: DataFrame) -> DataFrame:
    """Spans of nonbranching paths of repeated edges: row, first and last (places of the edges).

    An edge is repeated when several documents hold it. It continues a path
    when its neighbour is the same wherever either of the two occurs.
    """
    # Stored, like the degrees below, so that the join reads plain tables and can split a very common edge.
    shared = stored(
        edges.groupBy("edge").agg(F.min("place").alias("low"), F.max("place").alias("high")).filter("low < high").select("edge"),
        "substrings",
    )
    in_text = Window.partitionBy("row").orderBy("at")
    repeated = stored(
        edges.join(shared, "edge")
        .withColumn("next", F.lead("edge").over(in_text))
        .withColumn("previous", F.lag("edge").over(in_text)),
        "substrings",
    )

    def single(neighbour: str):
        return (F.min(neighbour) == F.max(neighbour)) & (F.count(neighbour) == F.count("*"))

    degrees = stored(
        repeated.groupBy("edge").agg(single("next").alias("one_next"), single("previous").alias("one_previous")), "substrings"
    )
    near = F.col("at") - F.lag("at").over(in_text) <= WINDOW_WORDS
    continues = F.lag("one_next").over(in_text) & F.col("one_previous") & near
    return (
        repeated.join(degrees, "edge")
        .withColumn("breaks", F.when(continues, 0).otherwise(1))
        .withColumn("path", F.sum("breaks").over(in_text))
        .groupBy("row", "path")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", row_column: str | None = None
) -> DataFrame:
    """Remove every word under a WINDOW_WORDS-word window that also starts in a document with a smaller id.

    One row per input row: row (an identifier, taken from ``row_column`` or
    made up, with a copy of the texts, when none is given), doc_id, text (the kept words,
    joined by single spaces), n_words, n_removed. Windows are judged on the
    input. Null ids count as larger than any other; equal ids don't remove
    each other's words. Texts that are null or shorter than a window lose
    nothing. Ids are whole numbers.
    """
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("place")
    texts = [F.col(id_column).alias("doc_id"), place, F.col(text_column).alias("text")]
    rows = docs.select(F.col(row_column).alias("row"), *texts) if row_column else numbered(docs.select(*texts)).select("row", "doc.*")
    # Copies of a whole text need no search: all their windows start in the first one.
    texts = stored(
        rows.select("row", "place", F.xxhash64("text").alias("hash"), F.crc32(F.col("text").cast("binary")).alias("check")),
        "substrings",
    )
    firsts = texts.groupBy("hash", "check").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    firsts = stored(firsts.select("hash", "check", "first"), "substrings")
    copies = stored(texts.join(firsts, ["hash", "check"]).filter("first < place").select("row"), "substrings")
    edges = stored(
        rows.select("row", "place", "text").mapInArrow(document_edges, "row long, place long, at int, edge long"), "substrings"
    )
    spans = (
        repeated_paths(edges.join(copies, "row", "left_anti"))
        .groupBy("row")
        .agg(F.collect_list(F.struct((F.col("first") - (WINDOW_WORDS - EDGE_WORDS)).alias("first"), "last")).alias("spans"))
    )
    windows = stored(
        rows.select("row", "place", "text")
        .join(spans, "row")
        .mapInArrow(span_windows, "row long, place long, at int, window long, check int"),
        "substrings",
    )
    same_window = ["window", "check"]
    firsts = windows.groupBy(*same_window).agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    # Stored, so that the join below reads two plain tables and can split a very common window.
    firsts = stored(firsts.select(*same_window, "first"), "substrings")
    repeats = (
        windows.join(firsts, same_window)
        .filter("first < place")
        .select("row", "at")
        .unionByName(copies.select("row", F.lit(-1).alias("at")))
        .groupBy("row")
        .agg(F.collect_list("at").alias("windows"))
    )
    return (
        rows.select("row", "doc_id", "text")
        .join(repeats, "row", "left")
        .mapInArrow(
            cut_windows,
            f"row long, doc_id {docs.schema[id_column].dataType.simpleString()}, text string, n_words long, n_removed long",
        )
    )
