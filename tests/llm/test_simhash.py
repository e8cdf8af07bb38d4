import random

from ledgerflow.llm import simhash


def test_index_entries_are_guaranteed_to_meet():
    from itertools import combinations

    for bits in range(1, 7):
        entries = simhash.index_positions(bits)
        assert all(any(set(e) <= set(shared) for e in entries) for shared in combinations(range(8), 8 - bits))


def test_components_match_a_direct_search(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(40)}
    for value in list(values)[:12]:  # chains of near values
        for _ in range(12):
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
            values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in signed], "fp long")
    pairs = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    near = simhash.near_pairs(frame)
    assert {tuple(row) for row in near.collect()} == pairs
    root = {v: v for v in signed}
    for _ in signed:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    linked = {v for pair in pairs for v in pair}
    found = {row.fp: row.root for row in simhash.components(near).collect()}
    assert all(found.get(v, v) == root[v] for v in linked)


def test_odd_rows_keep_one_row_of_each_group(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == 12
    empty = [row for row in rows if row.doc_id in (4, 5, 6)]
    assert {(row.fp, row.component_id) for row in empty} == {(0, 4)} and sum(row.keeper for row in empty) == 1
    groups = {row.fp for row in rows}
    assert sum(row.keeper for row in rows) == len(groups)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_tied_ids_keep_one_row(spark, tmp_path):
    spark.createDataFrame([(1, "the same text")] * 3, "doc_id long, text string").write.parquet(str(tmp_path / "same"))
    assert simhash.near_duplicates(spark.read.parquet(str(tmp_path / "same"))).filter("keeper").count() == 1
