import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.llm import packing
from ledgerflow.llm.tokens import vocabulary_path


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=60))
def test_best_fit_fills_bins_without_overlap_and_respects_the_bound(sizes):
    lengths = np.array(sizes)
    bins, offsets, fill = packing.best_fit_decreasing(lengths, 60)
    assert fill.max() <= 60 and fill.sum() == lengths.sum()
    for b in range(len(fill)):
        order = np.argsort(offsets[bins == b])
        ends = np.cumsum(lengths[bins == b][order])
        assert list(offsets[bins == b][order]) == [0, *ends[:-1]]
    assert int(lengths.sum()) <= 60 * packing.lower_bound(lengths, 60) <= 60 * len(fill)


def test_lower_bound_sees_items_that_cannot_share_a_bin():
    assert packing.lower_bound(np.array([31] * 10), 60) == 10
    assert packing.lower_bound(np.array([21] * 9), 60) == 4.5


def test_exchange_saves_sequences_of_groups_with_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    monkeypatch.setattr(packing, "EXCHANGED_SEQUENCES", 2)
    pieces = spark.range(800).select("id", (F.pmod(F.xxhash64("id"), F.lit(30)) + 5).alias("length"))
    packed = packing.pack(pieces, 100).toPandas()
    assert sorted(packed.id) == list(range(800))
    assert packed.groupby("sequence_id").length.sum().max() <= 100
    monkeypatch.setattr(packing, "EXCHANGED_SEQUENCES", 0)
    alone = packing.pack(pieces, 100).toPandas()
    assert packing.lower_bound(packed.length.to_numpy(), 100) <= packed.sequence_id.nunique() < alone.sequence_id.nunique()


def test_short_pieces_leave_one_partly_filled_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    pieces = spark.range(20_000).select("id", (F.pmod(F.xxhash64("id"), F.lit(5)) + 1).alias("length"))
    packed = packing.pack(pieces, 100).toPandas()
    fill = packed.groupby("sequence_id").length.sum()
    assert sorted(packed.id) == list(range(20_000)) and fill.max() <= 100
    assert len(fill) == -(-fill.sum() // 100)


def test_documents_are_cut_and_packed(spark, odd_docs, odd_rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(vocabulary_path()).encode
    pieces = packing.cut_into_pieces(odd_docs, vocabulary_path(), 1, 4096)
    packed = packing.pack(pieces.withColumn("offset", F.lit("a clashing column")), 4096).toPandas()
    expected = sorted(len(encode(row[1] or "", add_special_tokens=False).ids) + 1 for row in odd_rows)
    whole = packed.assign(doc=packed.doc_id.fillna(-1)).groupby("doc").length.sum()
    assert packed.length.sum() == sum(expected) and packed.length.max() == 4096
    assert whole[4] == whole[5] == whole[6] == 1
    assert (packed.groupby("sequence_id").length.sum() <= 4096).all()
    assert (packed.ids.map(len) == 4 * packed.length).all()
    for doc_id, text in ((1, odd_rows[0][1]), (8, odd_rows[8][1]), (9, odd_rows[9][1])):
        ids = b"".join(packed[packed.doc_id == doc_id].sort_values("piece").ids)
        assert np.frombuffer(ids, "<u4").tolist() == [*encode(text, add_special_tokens=False).ids, 1]


def test_empty_table(no_docs):
    assert packing.pack(packing.cut_into_pieces(no_docs, vocabulary_path(), 1, 4096), 4096).count() == 0
