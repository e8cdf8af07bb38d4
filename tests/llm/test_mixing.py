import pytest

from ledgerflow.llm.mixing import mix_sources


def targets(sizes, weights=(1, 2, 3), repeats=3):
    """Share by weight; sources above their limit stop there and the rest is shared again."""
    open_, fixed, total = dict(enumerate(sizes)), {}, sum(sizes)
    while True:
        left, weight = total - sum(fixed.values()), sum(weights[i % len(weights)] for i in open_)
        share = {i: left * weights[i % len(weights)] / weight for i in open_}
        over = {i: repeats * open_[i] for i in open_ if share[i] > repeats * open_[i]}
        if not over:
            return fixed | share
        fixed |= over
        open_ = {i: s for i, s in open_.items() if i not in over}


def test_targets_are_met_and_reruns_agree(spark, tmp_path):
    sizes = {"a": 9000, "b": 40, "c": 700, "é": 3000, None: 1500}
    rows = []
    for source, words in sizes.items():
        for part in (words // 2, words // 3, words - words // 2 - words // 3):
            rows.append((len(rows), " ".join(["word"] * part), source, "x"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    documents, blocks = mix_sources(docs)
    mixed = documents.join(blocks, "row").toPandas()
    expected = {source: targets(list(sizes.values()))[i] for i, source in enumerate(sizes)}
    goal = {row.source: row.target for row in documents.collect()}
    assert goal == pytest.approx(expected)
    taken = mixed.groupby("source", dropna=False).n_words.sum()
    assert all(abs(taken[source if source else float("nan")] - expected[source]) <= 1 for source in sizes)
    per_document = mixed.groupby("doc_id").agg(taken=("n_words", "sum"), size=("size", "first"))
    assert (per_document.taken <= 3 * per_document["size"]).all()
    again = mix_sources(docs)[1].toPandas().sort_values(["slot", "row", "copy"]).reset_index(drop=True)
    assert again.equals(blocks.toPandas().sort_values(["slot", "row", "copy"]).reset_index(drop=True))


def test_odd_rows(odd_docs, no_docs):
    documents, blocks = mix_sources(odd_docs)
    assert documents.count() == 12
    sizes = {row.row: row.size for row in documents.collect()}
    assert all(sizes[row.row] > 0 for row in blocks.collect())
    assert [frame.count() for frame in mix_sources(no_docs)] == [0, 0]
