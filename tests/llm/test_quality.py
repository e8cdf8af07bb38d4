import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.llm import quality


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_longest_repeats_match_a_direct_search(symbols):
    n = len(symbols)
    expected = [
        max([next((k for k in range(n) if max(i, j) + k >= n or symbols[i + k] != symbols[j + k]), n) for j in range(n) if j != i], default=0)
        for i in range(n)
    ]
    assert list(quality.longest_repeats(np.array(symbols, np.int64))) == expected


def test_measures_and_verdicts(spark, odd_docs, no_docs):
    passage = " ".join(f"p{i}" for i in range(120))
    filler = " ".join(f"f{i}" for i in range(400))
    extra = odd_docs.limit(2).withColumn("text", F.when(F.monotonically_increasing_id() % 2 == 0, f"{passage} {filler} {passage}").otherwise(filler))
    judged = odd_docs.unionByName(extra).select("doc_id", "text", quality.text_measures(F.col("text")).alias("m"))
    rows = judged.select("text", "m.*", quality.base_failed("m").alias("failed"), quality.repetition_passes("m").alias("passes")).collect()
    by_text = {row.text: row for row in rows}
    assert by_text[None].n_words == by_text[""].n_words == 0 and by_text[None].failed
    assert by_text["again and again " * 40].failed and by_text["again and again " * 40].longest_repeat == 117
    assert by_text["short text\nshort text"].n_dup_lines == 1
    assert by_text[filler].passes and not by_text[filler].failed
    doubled = by_text[f"{passage} {filler} {passage}"]
    assert (doubled.longest_repeat, doubled.n_long_repeat_words, doubled.passes, doubled.failed) == (120, 240, False, False)
    assert no_docs.select(quality.text_measures(F.col("text"))).count() == 0
