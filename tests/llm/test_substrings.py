import random

from ledgerflow.llm.substrings import WINDOW_WORDS, remove_repeated_passages


def expected(rows):
    """Each text without the words under a window that starts in a document with a smaller id."""
    largest = 2**63 - 1
    texts = [(largest if key is None else key, (text or "").encode().split()) for key, text in rows]
    first = {}
    for key, words in texts:
        for i in range(len(words) - WINDOW_WORDS + 1):
            window = tuple(words[i : i + WINDOW_WORDS])
            first[window] = min(first.get(window, key), key)
    kept = []
    for key, words in texts:
        gone = {
            i + j
            for i in range(len(words) - WINDOW_WORDS + 1)
            if first[tuple(words[i : i + WINDOW_WORDS])] < key
            for j in range(WINDOW_WORDS)
        }
        kept.append((None if key == largest else key, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(gone)))
    return sorted(kept, key=str)


def found(docs):
    return sorted(((r.doc_id, r.text, r.n_removed) for r in remove_repeated_passages(docs).collect()), key=str)


def test_passages_match_a_direct_search(spark, tmp_path):
    draw = random.Random(3)
    vocabulary = [f"v{i}" for i in range(200)]
    passages = [[draw.choice(vocabulary) for _ in range(n)] for n in (49, 50, 51, 70, 200)] + [["la"] * 90]
    rows = []
    for i in range(60):
        words = []
        for _ in range(draw.randint(1, 4)):
            words += draw.choice(passages) if draw.random() < 0.5 else [draw.choice(vocabulary) for _ in range(draw.randint(1, 90))]
        rows.append((draw.randint(0, 50), " ".join(words)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    assert found(spark.read.parquet(str(tmp_path / "docs"))) == expected(rows)


def test_odd_rows(odd_docs, odd_rows, no_docs):
    assert found(odd_docs) == expected([row[:2] for row in odd_rows])
    assert found(no_docs) == []
