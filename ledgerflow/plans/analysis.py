"""Jobs that explain the ministry's ledger: its history, its codes and how its amounts move.

Each takes a SparkSession and the folder holding ``budget_lines``. The
DuckDB statements at the end state what the jobs return.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.codes import CODE_LABELS
from ledgerflow.operators.codes import code_book as book_of
from ledgerflow.operators.dependencies import code_dependencies as dependencies_of
from ledgerflow.operators.drivers import change_drivers
from ledgerflow.operators.history import LINE_COLUMNS, known_totals, line_history
from ledgerflow.operators.ledger import filter_entity, filter_years, latest_snapshot
from ledgerflow.operators.patterns import amount_patterns as patterns_of
from ledgerflow.plans.jobs import CURATED_SQL, ENTITY_ROWS_SQL, LATEST_SNAPSHOT_ROWS_SQL, distinct_curated_rows, staging_rows
from ledgerflow.schemas import AMOUNT_COLUMNS, CURATED_YEARS, DROPPED_COLUMNS, LINE_LABEL_COLUMNS
from ledgerflow.session import run_folder

VALID_MONTH = "mes BETWEEN 1 AND 12"


def ledger_as_of(spark: SparkSession, data_dir: str, dates: Iterable[str] | None = None) -> DataFrame:
    """Store the ministry's ledger with the dates between which each line was known.

    Writes ``history``, partitioned by anio, and ``known_totals``: each
    period's totals as they were known on ``dates`` (default: the end of each
    curated year), read from the stored history. Returns the history as
    written; ``operators.history.known_on`` reads the ledger of any date from it.
    """
    target = run_folder(spark, "ledger_history")
    rows = filter_entity(filter_years(staging_rows(spark, data_dir), CURATED_YEARS))
    history = line_history(rows)
    history.hint("rebalance", "anio").write.partitionBy("anio").parquet(f"{target}/history")
    stored = spark.read.schema(history.schema).parquet(f"{target}/history").select(*history.columns)
    known_totals(stored, dates or [f"{year}-12-31" for year in CURATED_YEARS]).write.parquet(f"{target}/known_totals")
    return stored


def amount_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the six amounts accumulate through the year, by how often lines rise, stay or fall."""
    return patterns_of(distinct_curated_rows(spark, data_dir).where(VALID_MONTH))


def code_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish what each of the ministry's codes was called and when; return the book as written."""
    path = run_folder(spark, "code_book")
    rows = filter_entity(filter_years(staging_rows(spark, data_dir), CURATED_YEARS))
    book_of(latest_snapshot(rows).where(VALID_MONTH)).write.parquet(path)
    return spark.read.parquet(path)


def code_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labels of the curated ledger still tell each code that curation drops.

    A code that no label determines is lost for good: lines that differ only in
    it become duplicates. Judged on the ministry's rows in all reports of the
    curated years.
    """
    rows = filter_entity(filter_years(staging_rows(spark, data_dir), CURATED_YEARS))
    return dependencies_of(rows, [c for c in DROPPED_COLUMNS if c in CODE_LABELS], LINE_LABEL_COLUMNS)


def execution_change_drivers(spark: SparkSession, data_dir: str, min_share: float = 0.1) -> DataFrame:
    """The units, programmes and object groups behind each month's change in executed spending."""
    found = change_drivers(distinct_curated_rows(spark, data_dir).where(VALID_MONTH), min_share=min_share)
    return found.withColumnsRenamed({"previous_value": "ejecutado_previous", "value": "ejecutado"})


# ---------------------------------------------------------------- SQL statements

_LINE_LIST = ", ".join(LINE_COLUMNS)
_LABEL_LIST = ", ".join(LINE_LABEL_COLUMNS)

LEDGER_AS_OF_SQL = f"""
WITH e AS ({ENTITY_ROWS_SQL} AND anio BETWEEN 2019 AND 2024 AND mes IS NOT NULL AND fechaCorte IS NOT NULL),
r AS (SELECT anio, mes, fechaCorte, row_number() OVER p AS n, lead(fechaCorte) OVER p AS following
      FROM (SELECT DISTINCT anio, mes, fechaCorte FROM e) WINDOW p AS (PARTITION BY anio, mes ORDER BY fechaCorte)),
l AS (SELECT DISTINCT {_LINE_LIST}, fechaCorte FROM e),
i AS (SELECT l.*, r.following, r.n - row_number() OVER (PARTITION BY {", ".join("l." + c for c in LINE_COLUMNS)} ORDER BY r.n) AS run, r.n
      FROM l JOIN r USING (anio, mes, fechaCorte))
SELECT {_LINE_LIST}, min(fechaCorte) AS known_from, arg_max({{'f': following}}, n).f AS known_until
FROM i GROUP BY {_LINE_LIST}, run
"""

AMOUNT_PATTERNS_SQL = CURATED_SQL + ", s AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS amount, anio, mes, {_LABEL_LIST}, sum({c}) AS v FROM c WHERE mes BETWEEN 1 AND 12 "
    f"GROUP BY ALL HAVING sum({c}) IS NOT NULL"
    for c in AMOUNT_COLUMNS
) + f"""),
n AS (SELECT *, lead(anio) OVER w - anio AS years, lead(v) OVER w AS next
      FROM s WINDOW w AS (PARTITION BY amount, {_LABEL_LIST} ORDER BY anio, mes)),
y AS (SELECT amount, anio, count(*) FILTER (years = 0 AND next > v) AS up, count(*) FILTER (years = 0 AND next = v) AS same,
             count(*) FILTER (years = 0 AND next < v) AS down, count(*) FILTER (years = 1) AS turns,
             count(*) FILTER (years = 1 AND next < v) AS turn_down
      FROM n GROUP BY amount, anio, {_LABEL_LIST})
SELECT a.amount, CAST(g.range AS INTEGER) AS anio, count(*) FILTER (up + same + down > 0) AS n_lines,
       count(*) FILTER (up + same + down > 0 AND down = 0) AS n_never_fall,
       CAST(coalesce(sum(up), 0) AS BIGINT) AS n_rises, CAST(coalesce(sum(same), 0) AS BIGINT) AS n_equal,
       CAST(coalesce(sum(down), 0) AS BIGINT) AS n_falls, CAST(coalesce(sum(turns), 0) AS BIGINT) AS n_turns,
       CAST(coalesce(sum(turn_down), 0) AS BIGINT) AS n_turn_falls
FROM (SELECT unnest({list(AMOUNT_COLUMNS)}) AS amount) a CROSS JOIN range(2019, 2025) g
LEFT JOIN y ON y.amount = a.amount AND y.anio = g.range
GROUP BY a.amount, g.range
"""

CODE_BOOK_SQL = f"WITH s AS ({LATEST_SNAPSHOT_ROWS_SQL}), p AS (" + " UNION ALL ".join(
    f"SELECT '{code}' AS code_column, CAST({code} AS VARCHAR) AS code, {label} AS label, make_date(anio, mes, 1) AS m "
    "FROM s WHERE anio BETWEEN 2019 AND 2024 AND mes BETWEEN 1 AND 12"
    for code, label in CODE_LABELS.items()
) + """),
b AS (SELECT code_column, code, label, min(m) AS first_period, max(m) AS last_period, count(*) AS n_rows
      FROM p WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
SELECT *, first_value(label) OVER (PARTITION BY code_column, code ORDER BY last_period DESC, n_rows DESC, label) AS current_label,
       count(*) OVER (PARTITION BY code_column, label) AS n_codes
FROM b
"""

EXECUTION_CHANGE_DRIVERS_SQL = CURATED_SQL + """,
f AS (SELECT anio, mes, descripcionUnidadResponsable AS u, descripcionPrograma AS p, grupoObjetoGasto AS g,
             coalesce(sum(montoEjecutado), 0) AS v FROM c WHERE mes BETWEEN 1 AND 12 GROUP BY ALL),
n AS (SELECT DISTINCT anio, mes FROM f),
d AS (SELECT x.anio, x.mes, x.u, x.p, x.g, sum(x.old) AS old, sum(x.new) AS new
      FROM (SELECT anio, mes, u, p, g, 0 AS old, v AS new FROM f UNION ALL SELECT anio, mes + 1, u, p, g, v, 0 FROM f) x
      SEMI JOIN (SELECT a.anio, a.mes FROM n a JOIN n b ON a.anio = b.anio AND a.mes = b.mes + 1) k ON k.anio = x.anio AND k.mes = x.mes
      GROUP BY ALL),
t AS (SELECT anio, mes, sum(abs(new - old)) AS movement FROM d GROUP BY ALL),
q AS (SELECT anio, mes, u, p, g, grouping(u) AS gu, grouping(p) AS gp, grouping(g) AS gg, sum(old) AS old, sum(new) AS new
      FROM d GROUP BY GROUPING SETS ((anio, mes, u), (anio, mes, p), (anio, mes, g), (anio, mes, u, p), (anio, mes, u, g),
                                     (anio, mes, p, g), (anio, mes, u, p, g))),
l AS (SELECT q.*, new - old AS change, CAST(new - old AS DOUBLE) / CAST(movement AS DOUBLE) AS share
      FROM q JOIN t ON q.anio = t.anio AND q.mes = t.mes
      WHERE new <> old AND abs(CAST(new - old AS DOUBLE)) / CAST(movement AS DOUBLE) >= 0.1)
SELECT anio, mes, concat_ws('+', CASE gu WHEN 0 THEN 'descripcionUnidadResponsable' END, CASE gp WHEN 0 THEN 'descripcionPrograma' END,
                            CASE gg WHEN 0 THEN 'grupoObjetoGasto' END) AS level,
       u, p, g, CAST(old AS BIGINT), CAST(new AS BIGINT), CAST(change AS BIGINT), share
FROM l a
WHERE NOT EXISTS (SELECT 1 FROM l b WHERE b.anio = a.anio AND b.mes = a.mes AND b.gu + b.gp + b.gg < a.gu + a.gp + a.gg
                  AND (a.gu = 1 OR (b.gu = 0 AND b.u IS NOT DISTINCT FROM a.u))
                  AND (a.gp = 1 OR (b.gp = 0 AND b.p IS NOT DISTINCT FROM a.p))
                  AND (a.gg = 1 OR (b.gg = 0 AND b.g IS NOT DISTINCT FROM a.g)))
"""
