import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import label_equals, parse_locale_number, resolve_url, url_basename
from ledgerflow.schemas import MINISTRY_LABEL


@pytest.mark.parametrize(
    "text,value",
    [
        ("6.123,45", 6123.45),
        ("7.000", 7000.0),
        ("6123.45", 612345.0),
        ("-1,5", -1.5),
        (" 6.003,16 ", 6003.16),
        (" 6.012,97 ", 6012.97),
        ("\n  5.998,86  \n", 5998.86),
        ("0,00", 0.0),
        ("ND", None),
        ("", None),
        ("1,2,3", None),
        ("1d", None),
        ("NaN", None),
        ("Infinity", None),
        (None, None),
    ],
)
def test_parse_locale_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_locale_number("s")).first()[0] == value


def test_label_matching(spark):
    import unicodedata

    values = [
        MINISTRY_LABEL,
        unicodedata.normalize("NFD", MINISTRY_LABEL),
        MINISTRY_LABEL.lower(),
        "007-MINISTERIO DE INSTRUCCION PUBLICA Y CIENCIAS",
        MINISTRY_LABEL + " ",
        " " + MINISTRY_LABEL,
        MINISTRY_LABEL.replace(" DE ", "  DE "),
        None,
        "099-OTRA ENTIDAD",
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    folded = [r[0] for r in df.select(label_equals("s", MINISTRY_LABEL)).collect()]
    exact = [r[0] for r in df.select(label_equals("s", MINISTRY_LABEL, collation=None)).collect()]
    assert folded == [True, True, True, True, False, False, False, False, False]
    assert exact == [True] + [False] * 8


def test_resolve_url_and_basename(spark):
    df = spark.createDataFrame([("/a.zip",), ("a.zip",), ("httpdocs/a.zip",), ("https://x.example/b/c.zip",)], "h string")
    out = df.select(resolve_url("h", "https://h.example").alias("u")).withColumn("f", url_basename("u")).collect()
    assert [r.u for r in out] == [
        "https://h.example/a.zip",
        "https://h.example/a.zip",
        "httpdocs/a.zip",
        "https://x.example/b/c.zip",
    ]
    assert [r.f for r in out] == ["a.zip", "a.zip", "a.zip", "c.zip"]


def test_labels_match_by_case_and_accents_only(spark):
    label = "007-MINISTERIO Nº 1 DE EDUCACIÓN"
    same = [label.lower(), "007-Ministerio Nº 1 de Educacion", "007-MINISTERIO Nº 1 DE EDUCACIO\u0301N"]
    other = [label.replace(" ", "\u00a0"), label.replace("MIN", "MI\u00adN"), label.replace("MIN", "MI\u200bN"), label.replace("º", "O"), label + " ", None]
    df = spark.createDataFrame([(s,) for s in same + other], "s string")
    assert sorted(r.s for r in df.where(label_equals("s", label)).collect()) == sorted(same)
