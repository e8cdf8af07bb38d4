"""Golden cases for the latest-report selection, the duplicate audit and the conversion."""

import datetime as dt
import itertools

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from ledgerflow.operators.currency import collapse_rates, complete_months, convert_currency, monthly_average
from ledgerflow.operators.ledger import distinct_rows, latest_snapshot, redundant_duplicates, row_digest, stale_rows

D = dt.date


def _snap(spark):
    rows = [
        (1, 2019, 1, D(2019, 2, 1)),
        (2, 2019, 1, D(2019, 3, 1)),
        (3, 2019, 1, D(2019, 3, 1)),
        (4, 2019, 2, None),
        (5, 2019, None, D(2019, 3, 1)),
        (6, 2020, 1, D(2020, 2, 1)),
    ]
    return spark.createDataFrame(rows, "id int, anio int, mes int, fechaCorte date")


def test_latest_snapshot_keeps_ties_and_drops_unplaceable(spark):
    df = _snap(spark)
    kept = sorted(r.id for r in latest_snapshot(df).collect())
    stale = sorted(r.id for r in stale_rows(df).collect())
    assert kept == [2, 3, 6]
    assert stale == [1, 4, 5]
    assert latest_snapshot(df).columns == df.columns


def test_latest_snapshot_is_idempotent(spark):
    once = latest_snapshot(_snap(spark))
    assert sorted(map(tuple, latest_snapshot(once).collect())) == sorted(map(tuple, once.collect()))


def test_latest_snapshot_literal_form(spark):
    df = _snap(spark)
    other = spark.createDataFrame([(1, D(2019, 2, 1))], "mes int, fechaCorte date")
    kept = [r.id for r in latest_snapshot(df, keys=("mes",), cutoffs_from=other).collect()]
    assert kept == [1]


def test_redundant_duplicates(spark):
    df = spark.createDataFrame([(v,) for v in "aaabbc"], "v string")
    assert redundant_duplicates(df).first()[0] == 3
    assert distinct_rows(df).count() == 3
    none = spark.createDataFrame([("a",), ("b",)], "v string")
    assert redundant_duplicates(none).first()[0] is None
    empty = spark.createDataFrame([], "v string")
    assert redundant_duplicates(empty).first()[0] is None


def test_audit_key_counts_rows_differing_in_one_column(spark):
    df = spark.createDataFrame([("x", "SG-A"), ("x", "SG-B")], "k string, sg string")
    assert redundant_duplicates(df).first()[0] is None
    assert redundant_duplicates(df, keys=["k"]).first()[0] == 1


def _ledger(spark):
    rows = [(1, 2019, 1, 12_000_000), (2, 2019, 1, -6_000), (3, 2019, 1, None), (4, 2019, 2, 12_000_000),
            (5, 2019, 3, 12_000_000), (6, 2019, 4, 12_000_000), (7, 2019, 5, 12_000_000)]
    return spark.createDataFrame(rows, "id int, anio int, mes int, montoEjecutado bigint")


def test_conversion(spark):
    rates = spark.createDataFrame(
        [(2019, 1, 6000.0), (2019, 2, 0.0), (2019, 3, None), (2019, 5, 6000.0), (2019, 5, 6000.0)],
        "anio int, mes int, compra double",
    )
    out = convert_currency(_ledger(spark), rates, mapping={"montoEjecutado": "montoEjecutado_usd"})
    got = {r.id: r.montoEjecutado_usd for r in out.collect()}
    assert got == {1: 2000.0, 2: -1.0, 3: None, 4: None, 5: None, 6: None, 7: 2000.0}
    assert out.count() == 7


def test_conflicting_rates_fail(spark):
    rates = spark.createDataFrame([(2019, 1, 6000.0), (2019, 1, 6100.0)], "anio int, mes int, compra double")
    with pytest.raises((PySparkException, Py4JJavaError)):
        collapse_rates(rates).collect()


def test_monthly_average_and_complete_months(spark):
    quotes = spark.createDataFrame([(2019, 1, 6000.0), (2019, 1, 6100.0), (2019, 1, None)], "anio int, mes int, quote double")
    rates = complete_months(monthly_average(quotes.where("quote IS NOT NULL")), [2019]).orderBy("mes").collect()
    assert len(rates) == 12
    assert rates[0].compra == 6050.0
    assert all(r.compra is None for r in rates[1:])


def test_row_digest_tells_exactly_the_different_rows_apart(spark):
    texts = [None, "", ",", "a", "A", "a ", "á", "a\u0301", "1:a", "a,1:a", "0:", "1"]
    rows = [(a, n, b) for a, n, b in itertools.product(texts, [None, 0, 1, -1], texts)]
    df = spark.createDataFrame(rows + rows[::3], "a string, n int, b string")
    digests = df.select("*", row_digest(df).alias("d")).distinct()
    assert digests.count() == digests.select("d").distinct().count() == len(rows)
