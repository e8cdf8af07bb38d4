"""Catalog tables and small column helpers."""

from pyspark.sql import functions as F

from ledgerflow.functions import calendar_period
from ledgerflow.operators.currency import add_usd_columns
from ledgerflow.schemas import RATE_SCHEMA, USD_COLUMNS
from ledgerflow.sources.archives import is_csv_member
from ledgerflow.sources.tables import append_table, create_table, materialize, truncate_table


def test_create_append_truncate(spark):
    create_table(spark, "rates_catalog_test", RATE_SCHEMA)
    rows = spark.createDataFrame([(2019, 1, 6000.0), (2019, 2, None)], RATE_SCHEMA)
    append_table(rows, "rates_catalog_test")
    append_table(rows, "rates_catalog_test")
    assert spark.table("rates_catalog_test").count() == 4
    truncate_table(spark, "rates_catalog_test")
    assert spark.table("rates_catalog_test").count() == 0
    assert spark.table("rates_catalog_test").schema == RATE_SCHEMA
    materialize(rows, "rates_copy_test")
    assert sorted(map(tuple, spark.table("rates_copy_test").collect()), key=str) == sorted(
        map(tuple, rows.collect()), key=str
    )


def test_add_usd_columns_and_period(spark):
    df = add_usd_columns(spark.createDataFrame([(1,)], "x int"))
    assert df.columns == ["x", *USD_COLUMNS.values()]
    assert all(v is None for v in df.first()[1:])
    periods = spark.createDataFrame([("2019", 0), ("2019.0", 11), (None, 3)], "y string, m int")
    out = periods.select(calendar_period(F.col("y"), F.col("m")).alias("p")).select("p.*").collect()
    assert [tuple(r) for r in out] == [(2019, 1), (2019, 12), (None, 4)]


def test_csv_member_names():
    assert is_csv_member("a.csv") and not is_csv_member("b.CSV") and not is_csv_member("c.txt")
