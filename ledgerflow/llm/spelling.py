"""Spelling variants: words one letter apart, found through a reduced alphabet.

Letters are hashed to a few symbols, so that most one-letter edits of a word
can be written down as edits of its reduced word. The words around each reduced
word are joined with the reduced vocabulary, and every pair that meets is
verified on the original letters. Words are only ever compared with those that
share such a reduced word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {code: code + 32 for code in range(65, 91)}
# Different words a task counts before it passes its counts on.
COUNTED_WORDS = 300_000
# Numbers in a block of neighbourhoods.
BLOCK_NUMBERS = 4_000_000
BASE = 0x9E3779B97F4A7C15


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a task's texts with their counts, in parts."""

    def counted() -> pa.RecordBatch:
        words = [word.translate(LOWER) for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(LETTERS.findall(text.as_py() or ""))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def vocabulary(docs: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The words of all texts (word, n): runs of Latin letters, A-Z lower-cased.

    Words shorter than ``min_length`` letters or rarer than ``min_count`` are
    left out; a null text has none. A run of any length is a word.
    """
    return (
        docs.select(text_column)
        .mapInArrow(count_batches, "word string, n long")
        .where(F.char_length("word") >= min_length)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def reduced_neighbourhoods(letters: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length (a row of code points each): a number for each reduced word, and those around it.

    Around a reduced word are those with one symbol replaced and those with one
    symbol deleted. The ones with a symbol more are found from the longer word,
    and of two reduced words of one length only that with the smaller number
    lists the other; in place of the rest stands the word's own number.
    """
    count, length = letters.shape
    hashed = (letters.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)
    digits = (hashed >> np.uint64(33)) % np.uint64(symbols) + np.uint64(1)
    powers = np.array([pow(BASE, i, 2**64) for i in range(length)], np.uint64)
    placed = digits * powers
    own = placed.sum(axis=1, dtype=np.uint64)[:, None]
    replaced = [own + (np.uint64(symbol) - digits) * powers for symbol in range(1, symbols + 1)]
    larger = [np.where(codes > own, codes, own) for codes in replaced]
    # Symbols behind a deleted one move a place to the front.
    moved = np.zeros((count, length + 1), np.uint64)
    moved[:, 1:length] = digits[:, 1:] * powers[:-1]
    behind = moved.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(moved, axis=1, dtype=np.uint64)[:, :length]
    deleted = np.cumsum(placed, axis=1, dtype=np.uint64) - placed + behind
    return own[:, 0], np.concatenate([*larger, deleted], axis=1)


def reduced_words(symbols: int):
    """An Arrow function from words (word, n) to their reduced words and those around them.

    Rows (code, own, word, n): ``own`` is true for the word's own reduced word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths).tolist():
                same = np.flatnonzero(lengths == length)
                step = max(1, BLOCK_NUMBERS // (length * (symbols + 1)))
                for at in range(0, len(same), step):
                    rows = same[at : at + step]
                    text = "".join([words[i] for i in rows]).encode("utf-32-le")
                    own, around = reduced_neighbourhoods(np.frombuffer(text, "<u4").reshape(len(rows), length), symbols)
                    around.sort(axis=1)
                    new = around != own[:, None]
                    new[:, 1:] &= around[:, 1:] != around[:, :-1]
                    owners = np.concatenate([rows, np.repeat(rows, new.sum(axis=1))])
                    codes = np.concatenate([own, around[new]]).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(codes),
                            pa.array(np.arange(len(codes)) < len(own)),
                            *(batch.column(c).take(pa.array(owners)) for c in ("word", "n")),
                        ],
                        names=["code", "own", "word", "n"],
                    )

    return run


def near_words(words: DataFrame) -> DataFrame:
    """The pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, in both directions.

    Columns word, n, near and near_n. The alphabet grows with the logarithm of
    the vocabulary, so that few words share a reduced word at any size.
    """
    symbols = max(4, words.count().bit_length() - 12)
    codes = stored(words.select("word", "n").mapInArrow(reduced_words(symbols), "code long, own boolean, word string, n long"), "spelling")
    index = codes.where("own").select(F.col("code").alias("same_code"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = codes.join(index, (F.col("code") == F.col("same_code")) & (F.levenshtein("word", "near", 1) == 1))
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Words with one reduced word meet twice, all others once.
    return met.select(F.inline(F.when(F.col("own"), F.array(there)).otherwise(F.array(there, back))))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow the links word -> form to their ends: (word, root).

    Every step doubles the distance covered. Counts at least double along a
    chain of forms, so chains are short and never close.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling")
        links = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return links


def spelling_forms(words: DataFrame) -> DataFrame:
    """Group the spelling variants of a vocabulary, as :func:`vocabulary` returns it.

    Returns word, form, root, n, n_near and form_n. A word's ``form`` is its
    near word with the largest n (ties: the first in code point order) if that
    is at least twice the word's own; ``root`` is where forms lead in the end,
    the word itself without one. An empty vocabulary gives an empty result.
    """
    words = stored(words.select("word", "n"), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    around = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near_n = -F.col("best.minus_n")
    leads = near_n >= 2 * F.col("n")
    judged = stored(
        words.join(around, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, F.col("best.near")).alias("form"),
            F.when(leads, near_n).alias("form_n"),
        ),
        "spelling",
    )
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
