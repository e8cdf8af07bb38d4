"""Line deduplication by pairwise alignment.

Lines are compared by their hashes. A rare line leads to every pair of documents
that hold it; a frequent one pairs its holders with the first document that has
the line and enough around it to make a block. Each pair is aligned with
patience diff, and blocks of lines that both documents have in the same order
are deleted from the later one if they are long enough not to match by chance,
or if a good share of all documents holds their lines.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import numbered, stored, word_count

# How pairs are found: a line in at most so many documents pairs all of them, a more frequent one each with the first.
RARE_DOCUMENTS = 8
# Aligned blocks with fewer words stay, since short phrases repeat in unrelated texts...
BLOCK_WORDS = 10
# ...except lines that stand in at least this share of all documents (and of a small table in more than a few).
WIDESPREAD = 0.05
# Scripts without spaces: two Chinese or Japanese characters make about a word, and four of Thai, Lao, Tibetan, Burmese or Khmer.
UNSPACED_WORD = r"[\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]{2}|[\u0E00-\u109F\u1780-\u17FF]{4}"


def words_of_line(line: Column) -> Column:
    """Number of words of a line, estimated from its characters where a script has no spaces."""
    unspaced = F.when(F.octet_length(line) > F.length(line), F.regexp_count(line, F.lit(UNSPACED_WORD))).otherwise(0)
    return word_count(line) + unspaced


def increasing(positions: list[int]) -> list[int]:
    """Indices of a longest increasing subsequence of distinct numbers."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(positions)
    for i, position in enumerate(positions):
        at = bisect_left(tails, position)
        before[i] = ends[at - 1] if at else -1
        tails[at : at + 1] = [position]
        ends[at : at + 1] = [i]
    chosen, i = [], ends[-1] if ends else -1
    while i >= 0:
        chosen.append(i)
        i = before[i]
    return chosen[::-1]


def once(lines: list[int], start: int, end: int) -> dict[int, int]:
    """Lines that occur exactly once between two places, with their place."""
    found: dict[int, int] = {}
    for i in range(start, end):
        found[lines[i]] = -1 if lines[i] in found else i
    return {line: i for line, i in found.items() if i >= 0}


def aligned_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Common blocks of two lists of lines by patience diff, as (start, length) in ``later``.

    Lines that are unique in both anchor the alignment; equal lines next to an
    anchor or to either end extend it. Stretches without an anchor stay unaligned.
    """
    matches: list[tuple[int, int]] = []
    todo = [(0, len(earlier), 0, len(later))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and earlier[a] == later[b]:
            matches.append((b, a))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and earlier[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((b_end, a_end))
        if a == a_end or b == b_end:
            continue
        in_a, in_b = once(earlier, a, a_end), once(later, b, b_end)
        common = [(place, in_a[line]) for line, place in in_b.items() if line in in_a]
        anchors = [common[i] for i in increasing([place for _, place in common])]
        for (b_from, a_from), (b_to, a_to) in zip([(b, a), *anchors], [*anchors, (b_end, a_end)], strict=True):
            if anchors and (a_from < a_to and b_from < b_to):
                todo.append((a_from, a_to, b_from, b_to))
    blocks: list[tuple[int, int]] = []
    last = (-2, -2)
    for match in sorted(matches):
        if match == (last[0] + 1, last[1] + 1):
            blocks[-1] = (blocks[-1][0], blocks[-1][1] + 1)
        else:
            blocks.append((match[0], 1))
        last = match
    return blocks


def short_line_stretches(lines: list[int], words: list[int]) -> set[int]:
    """Hashes of the shortest stretches of BLOCK_WORDS words or more that begin or end with a shorter line.

    A shared block of that many words is covered by such stretches and by
    longer lines, so each part of it leads to a document that has it.
    """
    filled = [i for i, n in enumerate(words) if n]
    before = np.concatenate([[0], np.cumsum([words[i] for i in filled], dtype=np.int64)])
    stretches = set()
    for k, i in enumerate(filled):
        if words[i] < BLOCK_WORDS:
            end = int(np.searchsorted(before, before[k] + BLOCK_WORDS))
            begin = int(np.searchsorted(before, before[k + 1] - BLOCK_WORDS, side="right")) - 1
            if end <= len(filled):
                stretches.add(hash(tuple(lines[j] for j in filled[k:end])))
            if begin >= 0:
                stretches.add(hash(tuple(lines[j] for j in filled[begin : k + 1])))
    return stretches


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [short_line_stretches(*row) for row in zip(batch.column("lines").to_pylist(), batch.column("words").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array([sorted(keys) for keys in found], pa.list_(pa.int64()))],
            names=["row", "doc_id", "keys"],
        )


def deleted_parts(start: int, lines: list[int], words: list[int], widespread: frozenset[int]) -> Iterator[tuple[int, int]]:
    """What goes of an aligned block: all of it, or its widespread lines with the wordless ones between them."""
    if sum(words) >= BLOCK_WORDS:
        yield start, start + len(lines)
        return
    last = -1
    for i, (line, n_words) in enumerate(zip(lines, words, strict=True)):
        if line in widespread:
            yield start + (i if last < 0 else last + 1), start + i + 1
            last = i
        elif n_words:
            last = -1


def align_pairs(widespread: frozenset[int]):
    """An Arrow function from pairs of documents to the parts that the later one loses."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, earlier, later, words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for start, length in aligned_blocks(earlier, later):
                    end = start + length
                    found += [(row, *part) for part in deleted_parts(start, later[start:end], words[start:end], widespread)]
            rows, starts, ends = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["row", "start", "end"]
            )

    return align


def mark_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, whether each line goes, up to the last that does."""
    for batch in batches:
        marks = []
        for parts in batch.column("parts").to_pylist():
            gone = np.zeros(max(part["end"] for part in parts), bool)
            for part in parts:
                gone[part["start"] : part["end"]] = True
            marks.append(gone)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(marks, pa.list_(pa.bool_()))], names=["row", "gone"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents that lose lines: row and ``gone``, which tells for each line, up to the last deleted one, whether it is.

    ``docs`` has row (a different number in each), doc_id and text. Of two
    documents, that with the larger id is the later; null ids come last, and
    equal ids follow the order of rows.
    """
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    rows = stored(
        docs.select(
            "row",
            "doc_id",
            F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
            F.transform(lines, words_of_line).alias("words"),
        ),
        "lines",
    )
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row").alias("place")
    filled = F.array_distinct(F.filter(F.arrays_zip("lines", "words"), lambda line: line["words"] > 0))
    short = F.exists("words", lambda n: (n > 0) & (n < BLOCK_WORDS))
    kind = rows.schema["doc_id"].dataType.simpleString()
    stretches = rows.where(short).select("row", "doc_id", "lines", "words").mapInArrow(
        find_stretches, f"row long, doc_id {kind}, keys array<long>"
    )
    held = stored(
        rows.select(place, F.explode(filled).alias("line"))
        .select("place", F.col("line.lines").alias("key"), (F.col("line.words") >= BLOCK_WORDS).alias("long"))
        .unionByName(stretches.select(place, F.explode("keys").alias("key"), F.lit(True).alias("long"))),
        "lines",
    )
    holders = held.groupBy("key", "long").agg(F.min("place").alias("first"), F.count("*").alias("holders"))
    # Stored, so that the join below reads two plain tables and can split a line that a third of all documents hold.
    shared = stored(holders.filter("holders > 1"), "lines")
    common = ~F.col("long") & (F.col("holders") >= max(WIDESPREAD * rows.count(), RARE_DOCUMENTS + 1))
    # At most the short lines of an average document, divided by the share.
    widespread = frozenset(row.key for row in shared.filter(common).select("key").collect())
    known = stored(held.join(shared, ["key", "long"]).filter((F.col("holders") <= RARE_DOCUMENTS) | F.col("long") | common), "lines")
    frequent = known.filter((F.col("holders") > RARE_DOCUMENTS) & (F.col("first") != F.col("place")))
    rare = known.filter(F.col("holders") <= RARE_DOCUMENTS).select("key", "place")
    partner = rare.select(F.col("key").alias("same_key"), F.col("place").alias("first"))
    pairs = (
        rare.join(partner, (F.col("key") == F.col("same_key")) & (F.col("first") < F.col("place")))
        .select("first", "place")
        .unionByName(frequent.select("first", "place"))
        .select(F.col("first.row").alias("earlier"), F.col("place.row").alias("later"))
        .distinct()
    )
    before = rows.select(F.col("row").alias("earlier"), F.col("lines").alias("earlier_lines"))
    after = rows.select(F.col("row").alias("later"), F.col("lines").alias("later_lines"), "words")
    # The earlier documents join last: one that many are compared with is then split, and its lines go no further.
    aligned = (
        pairs.join(after, "later")
        .join(before, "earlier")
        .select("later", "earlier_lines", "later_lines", "words")
        .mapInArrow(align_pairs(widespread), "row long, start int, end int")
    )
    return aligned.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("parts")).mapInArrow(mark_lines, "row long, gone array<boolean>")


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", row_column: str | None = None
) -> DataFrame:
    """Delete from each document the blocks of lines that earlier ones hold.

    ``row_column``, a different whole number in each row, saves a copy of the
    texts that is made to number them; it is not returned. Returns all other
    columns of ``docs`` with the text shortened, plus a struct
    ``line_dedup`` (n_lines, n_removed) that replaces a column of that name. A
    text without such lines, a null text included, stays exactly as it was;
    one that consists of them becomes empty. See repeated_lines for the order
    of documents.
    """
    columns = [c for c in docs.columns if c not in ("line_dedup", row_column)]
    if row_column:
        rows = docs.select(F.struct(*columns).alias("doc"), F.col(row_column).alias("row"))
    else:
        rows = numbered(docs.select(*columns))
    repeated = repeated_lines(rows.select("row", F.col("doc")[id_column].alias("doc_id"), F.col("doc")[text_column].alias("text")))
    text = F.col("doc")[text_column]
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.coalesce(F.get("gone", i), F.lit(False)))
    return (
        rows.join(repeated, "row", "left")
        .withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
        .select(
            *(
                F.when(F.col("gone").isNull(), text).otherwise(F.array_join("kept", "\n")).alias(c)
                if c == text_column
                else F.col("doc")[c].alias(c)
                for c in columns
            ),
            F.struct(
                F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                F.when(F.col("gone").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).alias("n_removed"),
            ).alias("line_dedup"),
        )
    )
