"""The yearly load of landed archives into one table per year."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.text import label_equals
from ledgerflow.plans.ingest import load_by_name
from ledgerflow.plans.yearly import load_years
from ledgerflow.schemas import CURATED_COLUMNS, CURATED_YEARS, MINISTRY_LABEL, STAGING_SCHEMA
from ledgerflow.sources.tables import load_table


@pytest.fixture
def database(spark, tmp_path):
    name = "yearly_load_test"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/tables'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def _plain(responses):
    """The year tables in plain Python: (year, row) with each row's number of copies."""
    urls = {r.response_id: r.url for r in responses.select("response_id", "url").collect()}
    loaded = load_by_name(responses).rows.where(label_equals("descripcionEntidad", MINISTRY_LABEL))
    rows = loaded.select("response_id", *CURATED_COLUMNS).collect()
    want = Counter()
    for year in CURATED_YEARS:
        staged = [r for r in rows if str(year) in urls[r.response_id] and None not in (r.anio, r.mes, r.fechaCorte)]
        last = {}
        for r in staged:
            last[r.anio, r.mes] = max(last.get((r.anio, r.mes), r.fechaCorte), r.fechaCorte)
        want.update((year, *r[1:]) for r in staged if r.fechaCorte == last[r.anio, r.mes])
    return want


def test_year_tables_match_a_plain_load(spark, odd, database, tmp_path):
    responses = load_table(spark, odd, "download_responses")
    # Each archive once more, under a URL that also names 2021.
    twice = responses.select(
        (F.col("response_id") + 1_000_000).alias("response_id"),
        F.concat("url", F.lit("?2021")).alias("url"),
        *[c for c in responses.columns if c not in ("response_id", "url")],
    )
    landed = responses.unionByName(twice)
    want = _plain(landed)
    got = load_years(landed, database, str(tmp_path / "first"))
    assert got.columns == ["year_table", *CURATED_COLUMNS]
    first = sorted(map(tuple, got.collect()), key=str)
    assert first == sorted(want, key=str) and max(want.values()) > 1
    surplus = {r.year_table: r.surplus_copies for r in spark.table(f"{database}.surplus_copies").collect()}
    assert surplus == {y: sum(n - 1 for row, n in want.items() if row[0] == y) for y in CURATED_YEARS}
    staging = spark.table(f"{database}.staging")
    assert staging.count() == 0 and staging.schema == STAGING_SCHEMA
    again = load_years(landed, database, str(tmp_path / "second"), reversed(CURATED_YEARS))
    assert sorted(map(tuple, again.collect()), key=str) == first


def test_years_without_archives_have_empty_tables(spark, sf001, database, tmp_path):
    none = load_table(spark, sf001, "download_responses").where("false")
    assert load_years(none, database, str(tmp_path / "rows")).count() == 0
    assert all(spark.table(f"{database}.ledger_{year}").columns == list(CURATED_COLUMNS) for year in CURATED_YEARS)
