"""Jobs compared with SQL statements run by DuckDB over the same tables."""

import duckdb
import pytest

from ledgerflow.plans import analysis, ingest, jobs

TABLES = ["budget_lines", "download_responses", "listing_pages", "calendar_pages", "quote_pages", "rate_lines"]

CASES = [
    (jobs.entity_rows, jobs.ENTITY_ROWS_SQL),
    (jobs.entity_rows_exact, jobs.ENTITY_ROWS_EXACT_SQL),
    (jobs.latest_cutoff_per_period, jobs.LATEST_CUTOFF_PER_PERIOD_SQL),
    (jobs.latest_snapshot_rows, jobs.LATEST_SNAPSHOT_ROWS_SQL),
    (jobs.stale_snapshot_rows, jobs.STALE_SNAPSHOT_ROWS_SQL),
    (jobs.union_years_all_rows, jobs.UNION_YEARS_ALL_ROWS_SQL),
    (jobs.distinct_curated_rows, jobs.DISTINCT_CURATED_ROWS_SQL),
    (jobs.duplicate_line_groups, jobs.DUPLICATE_LINE_GROUPS_SQL),
    (jobs.redundant_duplicate_count, jobs.REDUNDANT_DUPLICATE_COUNT_SQL),
    (jobs.cutoff_consistency_audit, jobs.CUTOFF_CONSISTENCY_AUDIT_SQL),
    (jobs.entity_code_label_mismatch, jobs.ENTITY_CODE_LABEL_MISMATCH_SQL),
    (jobs.period_snapshot_summary, jobs.PERIOD_SNAPSHOT_SUMMARY_SQL),
    (ingest.failed_downloads, ingest.FAILED_DOWNLOADS_SQL),
    (jobs.duplicate_line_groups_audit_key, jobs.DUPLICATE_LINE_GROUPS_AUDIT_KEY_SQL),
    (jobs.redundant_duplicate_count_audit_key, jobs.REDUNDANT_DUPLICATE_COUNT_AUDIT_KEY_SQL),
    (jobs.latest_snapshot_literal, jobs.LATEST_SNAPSHOT_LITERAL_SQL),
    (jobs.entity_execution_by_period, jobs.ENTITY_EXECUTION_BY_PERIOD_SQL),
    (jobs.late_restatements, jobs.LATE_RESTATEMENTS_SQL),
    (jobs.snapshot_revision_totals, jobs.SNAPSHOT_REVISION_TOTALS_SQL),
    (jobs.staging_quarantine, jobs.STAGING_QUARANTINE_SQL),
    (jobs.execution_by_program, jobs.EXECUTION_BY_PROGRAM_SQL),
    (jobs.funding_source_share, jobs.FUNDING_SOURCE_SHARE_SQL),
    (jobs.unit_share_within_entity, jobs.UNIT_SHARE_WITHIN_ENTITY_SQL),
    (jobs.pending_payments_by_unit, jobs.PENDING_PAYMENTS_BY_UNIT_SQL),
    (jobs.budget_modification_by_unit, jobs.BUDGET_MODIFICATION_BY_UNIT_SQL),
    (jobs.execution_change_month_over_month, jobs.EXECUTION_CHANGE_MONTH_OVER_MONTH_SQL),
    (jobs.varchar_overflow_audit, jobs.VARCHAR_OVERFLOW_AUDIT_SQL),
    (jobs.rate_conflicts, jobs.RATE_CONFLICTS_SQL),
    (analysis.ledger_as_of, analysis.LEDGER_AS_OF_SQL),
    (analysis.amount_patterns, analysis.AMOUNT_PATTERNS_SQL),
    (analysis.code_book, analysis.CODE_BOOK_SQL),
    (analysis.execution_change_drivers, analysis.EXECUTION_CHANGE_DRIVERS_SQL),
]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql_statement(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=_key)
    want = sorted(_duck(folder).execute(sql).fetchall(), key=_key)
    assert got == want
