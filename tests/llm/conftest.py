import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, `row` string, size int, shard string"


def prose(seed: int, words: int) -> str:
    """Made-up prose without repeats: each word is new."""
    return " ".join(f"w{seed}x{i}" for i in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Invented documents: null, empty, long and repeated ones, tied ids, and columns named like results."""
    shared = prose(1, 80)
    return [
        (1, shared + "\n" + prose(2, 60), "en", "a", 1, "r", 1, "s"),
        (2, prose(3, 30) + " " + shared + " " + prose(4, 5), "en", "a", 1, None, None, None),
        (3, shared + "\n" + prose(2, 60), None, "b", None, "r", 1, "s"),
        (3, "short text\nshort text", "en", None, 1, "r", 1, "s"),
        (4, None, "en", None, 1, "r", 1, "s"),
        (5, "", "en", "é", 1, "r", 1, "s"),
        (6, " \n\t ", "en", "b", 1, "r", 1, "s"),
        (7, "again and again " * 40, "en", "b", 1, "r", 1, "s"),
        (8, prose(5, 9000), "en", "a", 1, "r", 1, "s"),
        (9, "Ünï code </s> # $ <b>\r\nline\x0bbreak <|endoftext|> 中文 don't", "en", "c", 1, "r", 1, "s"),
        (None, shared, "en", "c", 1, "r", 1, "s"),
        (None, "no id at all", None, None, None, None, None, None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "docs")
    spark.createDataFrame(odd_rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "docs")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)
