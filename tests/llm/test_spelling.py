"""Spelling variants compared with a search over all pairs of words."""

import random
import re
from collections import Counter

import numpy as np

from ledgerflow.llm.spelling import reduced_neighbourhoods, spelling_forms, vocabulary


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_forms(words):
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda b: (-words[b], b), default=None)
        form[word] = best if best and words[best] >= 2 * n else None
    rows = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(rows)


def test_forms_match_all_pairs(spark):
    # Invented words from few letters, so that many are near each other, and odd ones: very long, accented, repeated letters.
    draw = random.Random(5)
    made = {"".join(draw.choice("abcé") for _ in range(draw.randint(5, 8))) for _ in range(900)}
    made |= {"x" * 3000, "x" * 3001, "x" * 2999 + "y", "aaaaa", "aaaaaa", "ééééé", "éééÿé"}
    words = {word: draw.choice([3, 3, 4, 6, 12, 25, 50]) for word in made}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling_forms(frame).collect())) == plain_forms(words)
    assert spelling_forms(frame.where("false")).count() == 0


def test_vocabulary(spark, odd_docs, odd_rows, no_docs):
    runs = Counter(w for _, text, *_ in odd_rows for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    lower = Counter()
    for word, n in runs.items():
        lower["".join(c.lower() if c.isascii() else c for c in word)] += n
    for length, count in ((5, 3), (1, 1)):
        want = {word: n for word, n in lower.items() if len(word) >= length and n >= count}
        assert dict(map(tuple, vocabulary(odd_docs, min_length=length, min_count=count).collect())) == want != {}
    assert vocabulary(no_docs).count() == 0


def test_neighbourhoods_hold_every_near_word():
    def reduced(word):
        own, around = reduced_neighbourhoods(np.array([[ord(c) for c in word]]), 5)
        return own[0], {own[0], *around[0].tolist()}

    for a, b in [("letter", "leter"), ("letter", "lettxr"), ("abcde", "bcde"), ("abcde", "abcd"), ("abcde", "zbcde"), ("abcde", "abcdz")]:
        (own_a, around_a), (own_b, around_b) = reduced(a), reduced(b)
        assert own_b in around_a or own_a in around_b
