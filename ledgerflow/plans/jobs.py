"""Jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``budget_lines``, ``download_responses``, ``listing_pages``,
``calendar_pages``, ``quote_pages``) and returns a DataFrame. Jobs that
publish tables write them below the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import quality, reports, snapshots, versions
from ledgerflow.operators.ledger import (
    distinct_rows,
    duplicate_groups,
    filter_entity,
    latest_cutoffs,
    latest_snapshot,
    stale_rows,
)
from ledgerflow.plans import curation
from ledgerflow.plans import rates as rate_plans
from ledgerflow.schemas import (
    AUDIT_KEY_COLUMNS,
    CURATED_COLUMNS,
    DECLARED_LENGTHS,
    RATE_YEARS,
    STAGING_COLUMNS,
    USD_LEDGER_COLUMNS,
)
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.tables import load_table


def staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging ledger ``budget_lines`` of ``data_dir`` in its 52 columns."""
    return load_table(spark, data_dir, "budget_lines").select(*STAGING_COLUMNS)


def _entity(spark, data_dir, collation="UNICODE_CI_AI") -> DataFrame:
    return filter_entity(staging_rows(spark, data_dir), collation=collation)


# ---------------------------------------------------------------- rates


def monthly_rates(spark: SparkSession, data_dir: str, years=RATE_YEARS) -> DataFrame:
    """One dollar buy rate per month of ``years`` from the saved quote pages.

    The table has exactly 12 rows a year, so it is materialized once in the
    checkpoint folder: jobs that use it twice do not parse the pages twice.
    """
    checkpoint_root(spark)
    return rate_plans.build_monthly_rates(
        load_table(spark, data_dir, "calendar_pages"),
        load_table(spark, data_dir, "quote_pages"),
        years,
    ).checkpoint(eager=True)


def rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months for which the loaded rate files (``rate_lines``) state different rates."""
    return versions.rate_conflicts(load_table(spark, data_dir, "rate_lines"))


# States what rate_conflicts returns.
RATE_CONFLICTS_SQL = """
SELECT anio, mes, count(DISTINCT compra) AS n_rates, min(compra) AS least_compra, max(compra) AS greatest_compra,
       first(compra ORDER BY loaded_at DESC, line_id DESC) AS latest_compra,
       list_sort(list(DISTINCT file_name)) AS file_names
FROM rate_lines
WHERE anio IS NOT NULL AND mes IS NOT NULL AND compra IS NOT NULL AND NOT isnan(compra)
GROUP BY anio, mes
HAVING count(DISTINCT compra) > 1
"""


def calendar_available_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each saved calendar month offers a quote for."""
    return rate_plans.offered_days(load_table(spark, data_dir, "calendar_pages"))


def daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed buy quote of every offered day with a saved quote page."""
    return rate_plans.daily_quotes(
        load_table(spark, data_dir, "calendar_pages"), load_table(spark, data_dir, "quote_pages")
    )


def unusable_quote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered days that add no quote to their month, with the reason."""
    return rate_plans.unusable_quote_days(
        load_table(spark, data_dir, "calendar_pages"), load_table(spark, data_dir, "quote_pages")
    )


def unlisted_quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved quote pages for days the calendar does not offer."""
    return rate_plans.unlisted_quote_pages(
        load_table(spark, data_dir, "calendar_pages"), load_table(spark, data_dir, "quote_pages")
    )


def monthly_quote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each month's usable quotes."""
    return rate_plans.monthly_quote_stats(
        load_table(spark, data_dir, "calendar_pages"), load_table(spark, data_dir, "quote_pages")
    )


# ---------------------------------------------------------------- ledger


def entity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ministry's staging rows, label matched ignoring case and accents."""
    return _entity(spark, data_dir)


def entity_rows_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ministry's staging rows, label matched exactly."""
    return _entity(spark, data_dir, collation=None)


def latest_cutoff_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest cut-off date per period of the ministry's rows."""
    return latest_cutoffs(_entity(spark, data_dir))


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ministry's rows of each period's latest report."""
    return latest_snapshot(_entity(spark, data_dir))


def stale_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ministry's superseded rows and rows that cannot be placed."""
    return stale_rows(_entity(spark, data_dir))


def latest_snapshot_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 ministry rows kept where they match 2023's monthly greatest cut-offs."""
    entity = _entity(spark, data_dir)
    return latest_snapshot(
        entity.where(F.col("anio") == 2019),
        keys=("mes",),
        cutoffs_from=entity.where(F.col("anio") == 2023),
    )


def union_years_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-report ministry rows of 2019-2024 in the curated columns, repeats kept."""
    return curation.consolidated_rows(staging_rows(spark, data_dir))


def distinct_curated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated guaraní ledger: consolidated rows without whole-row duplicates."""
    return distinct_rows(curation.consolidated_rows(staging_rows(spark, data_dir)))


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated consolidated rows with their number of copies."""
    return duplicate_groups(curation.consolidated_rows(staging_rows(spark, data_dir)), CURATED_COLUMNS)


def duplicate_line_groups_audit_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated consolidated rows judged on the 30-column audit key."""
    return duplicate_groups(curation.consolidated_rows(staging_rows(spark, data_dir)), AUDIT_KEY_COLUMNS)


def redundant_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies per curated year."""
    return curation.redundant_duplicates_per_year(curation.consolidated_rows(staging_rows(spark, data_dir)))


def redundant_duplicate_count_audit_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies per curated year under the 30-column audit key."""
    return curation.redundant_duplicates_per_year(
        curation.consolidated_rows(staging_rows(spark, data_dir)), keys=AUDIT_KEY_COLUMNS
    )


# ---------------------------------------------------------------- curated


def curated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated US dollar ledger of the ministry (not written)."""
    rates = monthly_rates(spark, data_dir)
    return curation.curate_ledger(staging_rows(spark, data_dir), rates).select(*USD_LEDGER_COLUMNS)


def curate_all_entities_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated dollar ledger of every institution."""
    rates = monthly_rates(spark, data_dir)
    return curation.curate_all_entities(staging_rows(spark, data_dir), rates).select(*USD_LEDGER_COLUMNS)


def curate_ledger_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal consolidation: 2019 pruned against 2023's monthly maxima, other years
    against their own, stacked with repeats kept, then converted."""
    rates = monthly_rates(spark, data_dir)
    return curation.curate_ledger_literal(staging_rows(spark, data_dir), rates).select(*USD_LEDGER_COLUMNS)


def unconverted_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curated month: rows, the rate and its status, rows without executed dollars."""
    rates = monthly_rates(spark, data_dir)
    curated = curation.curate_ledger(staging_rows(spark, data_dir), rates)
    per_month = curated.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("montoEjecutado_usd").isNull()).cast("bigint").alias("n_null_executed_usd"),
    )
    marked = rates.select("anio", "mes", "compra", F.lit(True).alias("_has_rate"))
    status = (
        F.when(F.col("_has_rate").isNull(), F.lit("missing"))
        .when(F.col("compra").isNull(), F.lit("null"))
        .when(F.col("compra") == 0, F.lit("zero"))
        .otherwise(F.lit("ok"))
    )
    return per_month.join(marked, ["anio", "mes"], "left").select(
        "anio", "mes", "n_rows", "compra", status.alias("rate_status"), "n_null_executed_usd"
    )


def monthly_execution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: the ministry's six guaraní totals and executed dollars."""
    return reports.monthly_totals(curated_ledger(spark, data_dir))


def execution_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and programme: current budget, executed amount and ratio."""
    return reports.execution_by(distinct_curated_rows(spark, data_dir), "descripcionPrograma")


def usd_spend_by_object_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and object-of-expense group: executed and paid dollars."""
    return reports.usd_spend_by(curated_ledger(spark, data_dir), "grupoObjetoGasto")


def top_programs_by_executed_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the five programmes with most executed dollars."""
    return reports.top_by_executed_usd(curated_ledger(spark, data_dir), "descripcionPrograma", 5)


def funding_source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, each funding source's executed amount and share."""
    return reports.executed_share(distinct_curated_rows(spark, data_dir), "descripcionFuenteFinanciamiento")


def department_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and territory: executed and paid dollars."""
    return reports.usd_spend_by(curated_ledger(spark, data_dir), "departamento")


def pending_payments_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and unit: executed but not yet paid."""
    return reports.pending_payments(distinct_curated_rows(spark, data_dir), "descripcionUnidadResponsable")


def budget_modification_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and unit: current minus initially approved budget."""
    return reports.budget_modification(distinct_curated_rows(spark, data_dir), "descripcionUnidadResponsable")


def execution_change_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per programme and month: executed amount and change from the previous month."""
    return reports.month_over_month(distinct_curated_rows(spark, data_dir), "descripcionPrograma")


def object_of_expense_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, executed amounts along the object-of-expense tree."""
    return reports.expense_tree_rollup(curated_ledger(spark, data_dir))


def unit_share_within_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, each responsible unit's share of the executed amount."""
    return reports.executed_share(distinct_curated_rows(spark, data_dir), "descripcionUnidadResponsable")


def approx_executed_quantiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of executed amounts per group and month."""
    curated = distinct_rows(curation.consolidated_rows(staging_rows(spark, data_dir)))
    return reports.executed_quantiles(curated, "grupoObjetoGasto")


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly measures of the spending dashboards, from the curated dollar ledger."""
    return reports.dashboard_measures(curated_ledger(spark, data_dir))


# ---------------------------------------------------------------- audits


def approx_distinct_lines_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct budget lines per reported period."""
    return quality.approx_distinct_lines(staging_rows(spark, data_dir))


def entity_code_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose ministry code and label disagree."""
    return quality.code_label_mismatch(staging_rows(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label spellings that differ only in case or accents."""
    return quality.label_variants(staging_rows(spark, data_dir))


def varchar_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column: values longer than the declared length."""
    return quality.varchar_overflow(staging_rows(spark, data_dir))


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows that break a validation rule, with the first rule broken."""
    return quality.split_quarantine(staging_rows(spark, data_dir))[1]


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and column: missing values."""
    return quality.null_profile(staging_rows(spark, data_dir))


def cutoff_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose cut-off parts disagree with the cut-off date."""
    return quality.cutoff_inconsistencies(staging_rows(spark, data_dir))


def entity_execution_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and institution: amounts of the latest report."""
    return snapshots.entity_execution(staging_rows(spark, data_dir))


def period_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: the reports that exist and their rows."""
    return snapshots.period_snapshot_summary(staging_rows(spark, data_dir))


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods decided by a report that came long after the period ended."""
    return snapshots.late_restatements(staging_rows(spark, data_dir))


def snapshot_revision_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the ministry's amounts between the last two reports of each period."""
    return snapshots.revision_totals(_entity(spark, data_dir))


def line_revision_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each budget line's amounts across successive reports of its period."""
    return snapshots.line_revisions(staging_rows(spark, data_dir))



# ---------------------------------------------------------------- SQL statements
# DuckDB statements over the landed tables (registered as views under their
# names) that state what some jobs above return; tests compare the two.

_ENTITY_MATCH = (
    "lower(strip_accents(nfc_normalize(descripcionEntidad))) = "
    "'007-ministerio de instruccion publica y ciencias'"
)
_CURATED_LIST = ", ".join(CURATED_COLUMNS)

ENTITY_ROWS_SQL = f"SELECT * FROM budget_lines WHERE {_ENTITY_MATCH}"

ENTITY_ROWS_EXACT_SQL = (
    "SELECT * FROM budget_lines WHERE descripcionEntidad = '007-MINISTERIO DE INSTRUCCIÓN PÚBLICA Y CIENCIAS'"
)

LATEST_CUTOFF_PER_PERIOD_SQL = f"""
SELECT anio, mes, max(fechaCorte) AS fechaCorte
FROM budget_lines WHERE {_ENTITY_MATCH}
GROUP BY anio, mes
"""

LATEST_SNAPSHOT_ROWS_SQL = f"""
WITH e AS (SELECT * FROM budget_lines WHERE {_ENTITY_MATCH}),
m AS (SELECT anio, mes, max(fechaCorte) AS f FROM e
      WHERE anio IS NOT NULL AND mes IS NOT NULL AND fechaCorte IS NOT NULL GROUP BY anio, mes)
SELECT e.* FROM e JOIN m ON e.anio = m.anio AND e.mes = m.mes AND e.fechaCorte = m.f
"""

STALE_SNAPSHOT_ROWS_SQL = f"""
WITH e AS (SELECT * FROM budget_lines WHERE {_ENTITY_MATCH}),
m AS (SELECT anio, mes, max(fechaCorte) AS f FROM e
      WHERE anio IS NOT NULL AND mes IS NOT NULL AND fechaCorte IS NOT NULL GROUP BY anio, mes)
SELECT e.* FROM e ANTI JOIN m ON e.anio = m.anio AND e.mes = m.mes AND e.fechaCorte = m.f
"""

_CONSOLIDATED_SQL = f"""
WITH e AS (SELECT * FROM budget_lines WHERE anio BETWEEN 2019 AND 2024 AND {_ENTITY_MATCH}),
m AS (SELECT anio, mes, max(fechaCorte) AS f FROM e
      WHERE mes IS NOT NULL AND fechaCorte IS NOT NULL GROUP BY anio, mes),
u AS (SELECT {_CURATED_LIST} FROM e SEMI JOIN m ON e.anio = m.anio AND e.mes = m.mes AND e.fechaCorte = m.f)
"""

UNION_YEARS_ALL_ROWS_SQL = _CONSOLIDATED_SQL + "SELECT * FROM u"

DISTINCT_CURATED_ROWS_SQL = _CONSOLIDATED_SQL + "SELECT DISTINCT * FROM u"

DUPLICATE_LINE_GROUPS_SQL = (
    _CONSOLIDATED_SQL
    + f"SELECT {_CURATED_LIST}, count(*) AS dup_count FROM u GROUP BY ALL HAVING count(*) > 1"
)

REDUNDANT_DUPLICATE_COUNT_SQL = (
    _CONSOLIDATED_SQL
    + f""", g AS (SELECT anio, count(*) AS c FROM u GROUP BY {_CURATED_LIST} HAVING count(*) > 1)
SELECT y.anio, CAST(sum(g.c - 1) AS BIGINT) AS redundant_duplicates
FROM (SELECT CAST(range AS INTEGER) AS anio FROM range(2019, 2025)) y LEFT JOIN g ON g.anio = y.anio
GROUP BY y.anio"""
)

CUTOFF_CONSISTENCY_AUDIT_SQL = """
SELECT anio, mes, mesCorte, anioCorte, fechaCorte, descripcionEntidad FROM budget_lines
WHERE mesCorte IS DISTINCT FROM CAST(month(fechaCorte) AS INTEGER)
   OR anioCorte IS DISTINCT FROM CAST(year(fechaCorte) AS INTEGER)
"""

ENTITY_CODE_LABEL_MISMATCH_SQL = f"""
SELECT anio, mes, fechaCorte, codigoEntidad, descripcionEntidad FROM budget_lines
WHERE (coalesce(codigoEntidad = 7, false) AND NOT coalesce({_ENTITY_MATCH}, false))
   OR (coalesce({_ENTITY_MATCH}, false) AND NOT coalesce(codigoEntidad = 7, false))
"""

PERIOD_SNAPSHOT_SUMMARY_SQL = """
WITH p AS (SELECT * FROM budget_lines WHERE anio IS NOT NULL AND mes IS NOT NULL),
s AS (SELECT anio, mes, count(*) AS n_rows, count(*) FILTER (WHERE fechaCorte IS NULL) AS null_cutoff_rows,
             count(DISTINCT fechaCorte) AS n_cutoffs, min(fechaCorte) AS first_cutoff, max(fechaCorte) AS last_cutoff
      FROM p GROUP BY anio, mes)
SELECT s.anio, s.mes, s.n_rows, s.null_cutoff_rows, s.n_cutoffs, s.first_cutoff, s.last_cutoff,
       (SELECT count(*) FROM p WHERE p.anio = s.anio AND p.mes = s.mes AND p.fechaCorte = s.last_cutoff) AS rows_at_last
FROM s
"""

_AUDIT_KEY_LIST = ", ".join(AUDIT_KEY_COLUMNS)

DUPLICATE_LINE_GROUPS_AUDIT_KEY_SQL = (
    _CONSOLIDATED_SQL
    + f"SELECT {_AUDIT_KEY_LIST}, count(*) AS dup_count FROM u GROUP BY ALL HAVING count(*) > 1"
)

REDUNDANT_DUPLICATE_COUNT_AUDIT_KEY_SQL = (
    _CONSOLIDATED_SQL
    + f""", g AS (SELECT anio, count(*) AS c FROM u GROUP BY {_AUDIT_KEY_LIST} HAVING count(*) > 1)
SELECT y.anio, CAST(sum(g.c - 1) AS BIGINT) AS redundant_duplicates
FROM (SELECT CAST(range AS INTEGER) AS anio FROM range(2019, 2025)) y LEFT JOIN g ON g.anio = y.anio
GROUP BY y.anio"""
)

LATEST_SNAPSHOT_LITERAL_SQL = f"""
WITH e AS (SELECT * FROM budget_lines WHERE {_ENTITY_MATCH}),
m AS (SELECT mes, max(fechaCorte) AS f FROM e WHERE anio = 2023 AND mes IS NOT NULL AND fechaCorte IS NOT NULL GROUP BY mes)
SELECT e.* FROM e SEMI JOIN m ON e.mes = m.mes AND e.fechaCorte = m.f WHERE e.anio = 2019
"""

ENTITY_EXECUTION_BY_PERIOD_SQL = """
WITH r AS (SELECT * FROM budget_lines
           WHERE codigoEntidad IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL AND fechaCorte IS NOT NULL),
m AS (SELECT codigoEntidad, anio, mes, max(fechaCorte) AS f FROM r GROUP BY ALL),
k AS (SELECT r.* FROM r SEMI JOIN m ON r.codigoEntidad = m.codigoEntidad AND r.anio = m.anio AND r.mes = m.mes AND r.fechaCorte = m.f)
SELECT anio, mes, codigoEntidad, count(*) AS n_rows,
       CAST(sum(montoVigente) AS BIGINT) AS sum_vigente, CAST(sum(montoEjecutado) AS BIGINT) AS sum_ejecutado,
       CAST(sum(montoEjecutado) AS DOUBLE) / NULLIF(CAST(sum(montoVigente) AS DOUBLE), 0) AS execution_ratio
FROM k GROUP BY anio, mes, codigoEntidad
"""

LATE_RESTATEMENTS_SQL = """
WITH r AS (SELECT * FROM budget_lines WHERE mes BETWEEN 1 AND 12 AND anio IS NOT NULL AND fechaCorte IS NOT NULL),
c AS (SELECT anio, mes, fechaCorte, count(*) AS n FROM r GROUP BY ALL),
l AS (SELECT anio, mes, max(fechaCorte) AS last_cutoff FROM c GROUP BY ALL),
p AS (SELECT l.anio, l.mes, l.last_cutoff, max(c.fechaCorte) AS previous_cutoff
      FROM l LEFT JOIN c ON c.anio = l.anio AND c.mes = l.mes AND c.fechaCorte < l.last_cutoff GROUP BY ALL)
SELECT p.anio, p.mes, p.last_cutoff, p.previous_cutoff,
       CAST(date_diff('day', last_day(make_date(p.anio, p.mes, 1)), p.last_cutoff) AS INTEGER) AS lag_days,
       cl.n AS rows_at_last, coalesce(cp.n, 0) AS rows_at_previous
FROM p JOIN c cl ON cl.anio = p.anio AND cl.mes = p.mes AND cl.fechaCorte = p.last_cutoff
LEFT JOIN c cp ON cp.anio = p.anio AND cp.mes = p.mes AND cp.fechaCorte = p.previous_cutoff
WHERE date_diff('day', last_day(make_date(p.anio, p.mes, 1)), p.last_cutoff) > 180
"""

SNAPSHOT_REVISION_TOTALS_SQL = f"""
WITH e AS (SELECT * FROM budget_lines WHERE {_ENTITY_MATCH} AND anio IS NOT NULL AND mes IS NOT NULL AND fechaCorte IS NOT NULL),
c AS (SELECT anio, mes, fechaCorte, sum(montoEjecutado) AS ej, sum(montoVigente) AS vi FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY anio, mes ORDER BY fechaCorte DESC) AS k FROM c)
SELECT a.anio, a.mes, a.fechaCorte AS last_cutoff, b.fechaCorte AS prev_cutoff,
       CAST(a.ej AS BIGINT) AS ejecutado_last, CAST(b.ej AS BIGINT) AS ejecutado_prev,
       CAST(a.ej - b.ej AS BIGINT) AS ejecutado_change,
       CAST(a.vi AS BIGINT) AS vigente_last, CAST(b.vi AS BIGINT) AS vigente_prev
FROM r a LEFT JOIN r b ON b.anio = a.anio AND b.mes = a.mes AND b.k = 2
WHERE a.k = 1
"""

STAGING_QUARANTINE_SQL = (
    "SELECT *, CASE WHEN anio IS NULL OR mes IS NULL OR mes NOT BETWEEN 1 AND 12 THEN 'bad_period' "
    "WHEN fechaCorte IS NULL THEN 'no_cutoff' ELSE 'too_long' END AS reason FROM budget_lines "
    "WHERE anio IS NULL OR mes IS NULL OR mes NOT BETWEEN 1 AND 12 OR fechaCorte IS NULL OR "
    + " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in DECLARED_LENGTHS.items())
)

# Reports on guaraní amounts only need the distinct consolidated rows, so SQL
# can state them without the rate table.
CURATED_SQL = _CONSOLIDATED_SQL + ", c AS (SELECT DISTINCT * FROM u)\n"

EXECUTION_BY_PROGRAM_SQL = CURATED_SQL + """
SELECT anio, mes, descripcionPrograma, CAST(sum(montoVigente) AS BIGINT) AS sum_vigente,
       CAST(sum(montoEjecutado) AS BIGINT) AS sum_ejecutado,
       CAST(sum(montoEjecutado) AS DOUBLE) / NULLIF(CAST(sum(montoVigente) AS DOUBLE), 0) AS execution_ratio
FROM c GROUP BY anio, mes, descripcionPrograma
"""


def _share_sql(label: str) -> str:
    return CURATED_SQL + f""", g AS (SELECT anio, mes, {label}, sum(montoEjecutado) AS s FROM c GROUP BY ALL),
t AS (SELECT anio, mes, sum(montoEjecutado) AS total FROM c GROUP BY ALL)
SELECT g.anio, g.mes, g.{label}, CAST(g.s AS BIGINT) AS sum_ejecutado,
       CAST(g.s AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) AS share
FROM g JOIN t ON g.anio = t.anio AND g.mes = t.mes
"""


FUNDING_SOURCE_SHARE_SQL = _share_sql("descripcionFuenteFinanciamiento")
UNIT_SHARE_WITHIN_ENTITY_SQL = _share_sql("descripcionUnidadResponsable")

PENDING_PAYMENTS_BY_UNIT_SQL = CURATED_SQL + """
SELECT anio, mes, descripcionUnidadResponsable,
       count(*) FILTER (WHERE montoEjecutado IS NOT NULL AND montoPagado IS NOT NULL) AS n_lines,
       CAST(sum(montoEjecutado - montoPagado) AS BIGINT) AS pending
FROM c GROUP BY anio, mes, descripcionUnidadResponsable
"""

BUDGET_MODIFICATION_BY_UNIT_SQL = CURATED_SQL + """
SELECT anio, mes, descripcionUnidadResponsable,
       count(*) FILTER (WHERE presupuestoInicialAprobado IS NOT NULL AND montoVigente IS NOT NULL) AS n_lines,
       CAST(sum(presupuestoInicialAprobado) FILTER (WHERE montoVigente IS NOT NULL) AS BIGINT) AS sum_inicial,
       CAST(sum(montoVigente) FILTER (WHERE presupuestoInicialAprobado IS NOT NULL) AS BIGINT) AS sum_vigente,
       CAST(sum(montoVigente) FILTER (WHERE presupuestoInicialAprobado IS NOT NULL)
            - sum(presupuestoInicialAprobado) FILTER (WHERE montoVigente IS NOT NULL) AS BIGINT) AS modification
FROM c GROUP BY anio, mes, descripcionUnidadResponsable
"""

EXECUTION_CHANGE_MONTH_OVER_MONTH_SQL = CURATED_SQL + """, s AS (
  SELECT anio, mes, descripcionPrograma, sum(montoEjecutado) AS e FROM c WHERE mes BETWEEN 1 AND 12 GROUP BY ALL)
SELECT a.anio, a.mes, a.descripcionPrograma, CAST(a.e AS BIGINT) AS sum_ejecutado,
       CAST(b.e AS BIGINT) AS prev_ejecutado, CAST(a.e - b.e AS BIGINT) AS change
FROM s a LEFT JOIN s b ON b.anio = a.anio AND b.mes = a.mes - 1
     AND b.descripcionPrograma IS NOT DISTINCT FROM a.descripcionPrograma
"""

VARCHAR_OVERFLOW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {n} AS declared_length, count(*) FILTER (WHERE length({c}) > {n}) AS n_over, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM budget_lines"
    for c, n in DECLARED_LENGTHS.items()
)
