"""The star joins back to the ledger without losing or doubling a row."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import curation, star
from ledgerflow.plans.jobs import monthly_rates, staging_rows
from ledgerflow.schemas import USD_LEDGER_COLUMNS


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_star_joins_back(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    ledger = curation.curate_ledger(staging_rows(spark, folder), monthly_rates(spark, folder)).select(*USD_LEDGER_COLUMNS)
    blank = ledger.limit(1).withColumns({c: F.lit(None).cast("string") for cs in star.DIMENSIONS.values() for c in cs})
    ledger.unionByName(blank).write.parquet(str(tmp_path / "ledger"))
    ledger = spark.read.parquet(str(tmp_path / "ledger"))
    star.publish_star(ledger, str(tmp_path / "star"))
    back = star.read_star(spark, str(tmp_path / "star"))
    assert back.columns == list(USD_LEDGER_COLUMNS)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, ledger.collect()))
    fact = spark.read.parquet(str(tmp_path / "star" / "fact"))
    assert not set(fact.columns) & {c for cs in star.DIMENSIONS.values() for c in cs}
    for name, columns in star.DIMENSIONS.items():
        dimension = spark.read.parquet(str(tmp_path / "star" / name))
        assert dimension.count() == dimension.select(*columns).distinct().count() == dimension.select(f"{name}_key").distinct().count()


def test_a_key_without_its_dimension_row_is_an_error(spark, sf001, tmp_path):
    ledger = curation.curate_ledger(staging_rows(spark, sf001), monthly_rates(spark, sf001)).select(*USD_LEDGER_COLUMNS)
    star.publish_star(ledger, str(tmp_path / "star"))
    spark.read.parquet(str(tmp_path / "star" / "funding")).limit(0).write.parquet(str(tmp_path / "empty"))
    spark.read.parquet(str(tmp_path / "empty")).write.mode("overwrite").parquet(str(tmp_path / "star" / "funding"))
    with pytest.raises(Exception, match="no funding for key"):
        star.read_star(spark, str(tmp_path / "star")).collect()
