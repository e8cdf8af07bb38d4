"""Quality rules on the repetition inside a text.

A suffix array over the words of a text puts equal stretches next to each
other; the intervals of its longest-common-prefix array are the maximal
repeated stretches. Their spans are united, and a text is rejected when they
cover too much of it or when a single one is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest stretch, in words, that counts as a repeat.
REPEAT_WORDS = 10
MAX_REPEATED_SHARE = 0.3
MAX_LONGEST_REPEAT = 100
WORDS_PER_CALL = 500_000

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_long_repeat_words",
    "longest_repeat",
)


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest stretch from there that also starts elsewhere.

    The suffix array is built by doubling: ranks by 1, 2, 4... symbols, each
    from the one before, and only suffixes that still have an equal are sorted
    again. The saved ranks then give the common prefix of neighbours.
    """
    n = len(symbols)
    counts = np.bincount(symbols, minlength=1)
    rank = np.append((np.cumsum(counts) - counts)[symbols], -1)
    active = np.flatnonzero(counts[symbols] > 1)
    levels, width = [rank], 1
    while len(active):
        key = rank[active] * (n + 1) + rank[active + width] + 1
        order = np.argsort(key)
        active, key = active[order], key[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(key)))
        group = rank[active[starts]]
        group_starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        in_group = starts - np.repeat(starts[group_starts], np.diff(np.append(group_starts, len(starts))))
        rank = rank.copy()
        rank[active] = np.repeat(group + in_group, sizes)
        active = active[np.repeat(sizes > 1, sizes)]
        levels.append(rank)
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        step = (levels[k][left] == levels[k][right]).astype(np.int64) << k
        left, right, common = left + step, right + step, common + step
    longest = np.zeros(n, np.int64)
    longest[suffixes[:-1]] = common
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    return longest


def covered(longest: np.ndarray, least: int, whole: bool) -> np.ndarray:
    """Which positions lie in a repeat of ``least`` or more; each counts whole, or for ``least`` positions only."""
    at = np.arange(len(longest))
    ends = np.where(longest >= least, at + (longest if whole else least), 0)
    return np.maximum.accumulate(ends) > at


def measure_texts(texts: list[str | None]) -> list[np.ndarray]:
    """The columns of MEASURES for a list of texts; a null text is an empty one."""
    symbols, sizes, plain = [], [], []
    base = 0
    for text in texts:
        text = text or ""
        words = text.encode().split()
        places = {word: base + i for i, word in enumerate(dict.fromkeys(words))}
        symbols.append(np.fromiter(map(places.__getitem__, words), np.int64, len(words)))
        base += len(places)
        sizes.append(len(words))
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        plain.append(
            (
                len(text) - sum(map(text.count, SPACES)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
            )
        )
    bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    # Symbols differ between texts, so no repeat reaches from one into another.
    longest = longest_repeats(np.concatenate([*symbols, np.empty(0, np.int64)]))

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    top = np.zeros(len(texts), np.int64)
    filled = np.diff(bounds) > 0
    if filled.any():
        top[filled] = np.maximum.reduceat(longest, bounds[:-1][filled])
    chars, marks, lines = np.array(plain, np.int64).reshape(-1, 3).T
    return [
        np.diff(bounds),
        chars,
        marks,
        lines,
        per_text(covered(longest, 3, whole=False)),
        per_text(covered(longest, REPEAT_WORDS, whole=True)),
        top,
    ]


def text_measures(text: Column) -> Column:
    """A struct of the MEASURES of each whole text, all long.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that occur twice or more;
    ``n_long_repeat_words``, words under maximal repeats of REPEAT_WORDS or
    more; ``longest_repeat`` in words. All are 0 for a null or empty text.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(column: pa.Array) -> pa.Array:
        parts, texts, size = [], [], 0
        for text in column.to_pylist():
            texts.append(text)
            size += len(text or "")
            if size > 6 * WORDS_PER_CALL:
                parts.append(measure_texts(texts))
                texts, size = [], 0
        parts.append(measure_texts(texts))
        columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
        return pa.StructArray.from_arrays(columns, names=list(MEASURES))

    return measure(text)


def base_failed(measures: str) -> Column:
    """Too short to judge, or more than half of the words in repeated three-word windows."""
    words = F.col(f"{measures}.n_words")
    return (words < 50) | (100 * F.col(f"{measures}.n_repeat_words") > 50 * words)


def repetition_passes(
    measures: str, max_share: float = MAX_REPEATED_SHARE, max_longest: int = MAX_LONGEST_REPEAT
) -> Column:
    """Long repeats cover at most ``max_share`` of the words, and none is longer than ``max_longest`` words."""
    return (F.col(f"{measures}.n_long_repeat_words") <= max_share * F.col(f"{measures}.n_words")) & (
        F.col(f"{measures}.longest_repeat") <= max_longest
    )
