import random

from ledgerflow.llm.lines import aligned_blocks, remove_repeated_lines


def test_patience_alignment():
    assert aligned_blocks([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [(1, 2), (4, 1)]
    assert aligned_blocks([1, 2], [3, 4]) == []
    assert aligned_blocks([5, 5, 1, 5], [5, 1, 5, 5]) == [(0, 1), (2, 1), (3, 1)]
    assert aligned_blocks([1, 2, 3], [1, 2, 3]) == [(0, 3)]
    assert aligned_blocks([], [1]) == []


def test_blocks_leave_the_later_document(spark, tmp_path):
    def line(i):
        return " ".join(f"l{i}w{k}" for k in range(12))

    rows = [(i, f"{line(100 + i)}\n{line(1)}\n{line(2)}\nok\n{line(200 + i)}") for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = {r.doc_id: r for r in remove_repeated_lines(spark.read.parquet(str(tmp_path / "docs"))).collect()}
    assert found[0].text == rows[0][1]
    assert all(found[i].text == f"{line(100 + i)}\n{line(200 + i)}" and found[i].line_dedup.n_removed == 3 for i in range(1, 20))


def test_short_shared_lines_stay(spark, tmp_path):
    rows = [(1, "read more\nfirst text"), (2, "read more\nsecond text")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    assert {tuple(r)[:2] for r in remove_repeated_lines(spark.read.parquet(str(tmp_path / "docs"))).collect()} == set(rows)


def test_frequent_short_lines_stay_only_in_the_first_document(spark, tmp_path):
    rows = [(i, f"text {i}\nread more\n\nshare this\nend {i}\nread more") for i in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.read.parquet(str(tmp_path / "docs"))).collect()}
    assert found == {0: rows[0][1]} | {i: f"text {i}\nend {i}" for i in range(1, 12)}


def test_frequent_blocks_go_whole_when_their_lines_start_in_different_documents(spark, tmp_path):
    one, two = "a line of five words", "another line of five words"
    rows = [(0, f"{one}\nfirst"), (1, f"{two}\nsecond"), *((i, f"own {i}\n{one}\n{two}\nclose {i}") for i in range(2, 14))]
    rows += [(20, f"{one}\nrare line\n{two}\nx"), (21, f"y\n{one}\nrare line\n{two}")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.read.parquet(str(tmp_path / "docs"))).collect()}
    assert found == dict(rows[:2]) | {i: f"own {i}\nclose {i}" for i in range(2, 14)} | {20: "rare line\nx", 21: "y"}


def test_frequent_lines_go_only_with_a_block_or_if_widespread(spark, tmp_path):
    one, two, three = "In.", "a line of five words", "another line of five words"
    # The two longer lines first stand in different documents, so only a document with both shows the block.
    rows = [(0, f"{one}\n{two}"), (1, f"{three}\nx"), *((i, f"own {i}\n{two}\n{three}\nclose {i}\n{one}") for i in range(2, 14))]
    rows += [(i, f"text {i}") for i in range(14, 400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.read.parquet(str(tmp_path / "docs"))).collect()}
    assert found == dict(rows) | {i: f"own {i}\nclose {i}\n{one}" for i in range(3, 14)}


def test_matches_an_alignment_of_all_pairs(spark):
    # Invented documents: ascending picks from few lines, so that common lines are in the same order everywhere.
    draw = random.Random(6)
    lines = [" ".join([f"line{i}"] * draw.choice([1, 2, 4, 7, 12])) for i in range(60)]
    texts = []
    for _ in range(150):
        start = draw.randrange(50)
        picked = range(start, min(60, start + draw.randint(1, 12)))
        texts.append([lines[i] for i in picked if draw.random() < 0.9] + [f"own {len(texts)}"])
    count = {line: sum(line in text for text in texts) for line in lines}
    want = {}
    for i, later in enumerate(texts):
        gone = set()
        for earlier in texts[:i]:
            for start, length in aligned_blocks(earlier, later):
                block = range(start, start + length)
                long = sum(len(later[k].split()) for k in block) >= 10
                gone |= {k for k in block if long or len(later[k].split()) < 10 and count.get(later[k], 1) >= max(9, 0.05 * len(texts))}
        want[i] = "\n".join(line for k, line in enumerate(later) if k not in gone)
    frame = spark.createDataFrame([(i, "\n".join(text), i) for i, text in enumerate(texts)], "doc_id long, text string, number long")
    found = remove_repeated_lines(frame, row_column="number")
    assert found.columns == ["doc_id", "text", "line_dedup"]
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_long_shared_lines_without_spaces_go(spark, tmp_path):
    shared = "".join(chr(0x4E00 + 7 * i) for i in range(40))  # made-up text of Chinese characters
    rows = [(1, f"first\n{shared}"), (2, f"{shared}\nsecond")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.read.parquet(str(tmp_path / "docs"))).collect()}
    assert found == {1: rows[0][1], 2: "second"}


def test_odd_rows(odd_docs, odd_rows, no_docs):
    found = remove_repeated_lines(odd_docs)
    assert found.columns == [*odd_docs.columns, "line_dedup"]
    texts = sorted((str(r.doc_id), str(r.text)) for r in found.collect())
    first = odd_rows[0][1].split("\n")[0]
    expected = [(str(row[0]), str(row[1])) for row in odd_rows]
    expected[2] = ("3", "")  # a copy of the first document
    expected[10] = ("None", "")  # the shared line alone
    assert first in odd_rows[10][1] and texts == sorted(expected)
    assert remove_repeated_lines(no_docs).count() == 0
