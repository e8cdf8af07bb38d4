"""Rebuilds leave other years alone, and refreshes survive failures and reruns."""

import pytest
from ledgerflow.plans.ingest import append_to_staging, load_by_name
from ledgerflow.plans.jobs import monthly_rates, staging_rows
from ledgerflow.schemas import STAGING_COLUMNS
from ledgerflow.sources.tables import create_table, load_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_appending_twice_to_one_staging_table(spark, sf001):
    start = load_table(spark, sf001, "budget_lines").count()
    added = load_by_name(load_table(spark, sf001, "download_responses")).rows.count()
    create_table(spark, "given_staging", load_table(spark, sf001, "budget_lines").select(*STAGING_COLUMNS).schema)
    assert append_to_staging(spark, sf001, "given_staging").count() == added > 0
    assert append_to_staging(spark, sf001, "given_staging").count() == 2 * added
    assert append_to_staging(spark, sf001).count() == start + added
