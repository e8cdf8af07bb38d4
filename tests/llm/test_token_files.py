import glob
import zlib
from array import array

import pyarrow.parquet as pq
import pytest

from ledgerflow.llm.token_files import read_checksums, read_token_files, write_token_files
from ledgerflow.llm.tokens import WordEncoder, vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path())


def test_words_encode_like_whole_texts(tokenizer, odd_rows, monkeypatch):
    import numpy as np

    from ledgerflow.llm import tokens

    texts = [row[1] for row in odd_rows] + ["é ́a ..a.. 'S it's x ΑΣ Σ\u0085y <|startoftext|>z", "ﬁ ① ½ a‍b 12 3a", "One, ONE. one., École. École, İx. ΑΣ. ʼn, ªº. don't. x's, <|EndOfText|>"]
    for limit in (tokens.REMEMBERED_WORDS, 5):
        monkeypatch.setattr(tokens, "REMEMBERED_WORDS", limit)
        encoder = WordEncoder(open(vocabulary_path(), encoding="utf-8").read())
        for text in texts:
            ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("delta", [False, True])
def test_files_read_back(spark, odd_docs, odd_rows, tokenizer, tmp_path, delta):
    path = str(tmp_path / "tokens")
    write_token_files(odd_docs, path, vocabulary_path(), 2, delta=delta)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = sorted((row[0] is not None, row[0] or 0, tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]) for row in odd_rows)
    assert sorted((row.doc_id is not None, row.doc_id or 0, row.ids) for row in rows) == expected
    assert [row.doc_id or 0 for row in rows] == sorted(row.doc_id or 0 for row in rows)
    start = 0
    for row in rows:
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens
    sums = [(row.start, row.doc_id, row.n_tokens, zlib.crc32(array("I", row.ids).tobytes())) for row in rows]
    assert sorted(map(tuple, read_checksums(spark, path).select("start", "doc_id", "n_tokens", "ids_crc32").collect())) == sums
    column = pq.ParquetFile(glob.glob(f"{path}/*.parquet")[0]).metadata.row_group(0).column(1)
    assert column.has_offset_index and any(("DELTA" if delta else "DICTIONARY") in name for name in column.encodings)


def test_empty_table(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path / "none"), vocabulary_path(), 2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert read_checksums(spark, str(tmp_path / "none")).count() == 0
