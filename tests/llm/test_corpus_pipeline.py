import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_each_stage_takes_odd_rows_and_keeps_the_columns(spark, name, request, tmp_path):
    docs = request.getfixturevalue(name)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        alone = stage(spark, docs, "")
        alone.write.parquet(str(tmp_path / str(i)))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert alone.columns == docs.columns
        assert (alone.count() == 0) == (docs.count() == 0)


def test_the_whole_run_keeps_clean_documents_and_one_copy(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert 0.8 * docs.count() < good.count() <= docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").isEmpty()


def test_a_mix_cuts_only_long_documents_and_keeps_their_white_space(spark, tmp_path):
    long = {source: " " + "".join(f"{source}{i}\n\t" for i in range(600)) for source in "abc"}
    short = [(i, f"one  two\nthree four five six {i}", source) for source in "abc" for i in range(201)]
    for name, rows in (("long", [(1, text, source) for source, text in long.items()]), ("short", short)):
        spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / name))
    cut = corpus_pipeline.mix_by_weight(spark, spark.read.parquet(str(tmp_path / "long")), "").collect()
    assert all(long[r.source].startswith(r.text) for r in cut)
    assert sorted((r.source, len(r.text.split())) for r in cut) == [("a", 300), ("b", 600), ("c", 300), ("c", 600)]
    whole = corpus_pipeline.mix_by_weight(spark, spark.read.parquet(str(tmp_path / "short")), "").collect()
    assert {r.text for r in whole} <= {text for _, text, _ in short}
