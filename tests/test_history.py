"""The stored history gives the ledger as it was known on any date; the code book follows renamed codes."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import functions as F

from ledgerflow.operators.codes import code_book, with_current_labels
from ledgerflow.operators.drivers import change_drivers
from ledgerflow.operators.history import LINE_COLUMNS, known_on, known_totals, line_history
from ledgerflow.operators.patterns import amount_patterns
from ledgerflow.plans.jobs import entity_rows
from ledgerflow.schemas import AMOUNT_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA


def _staging(spark, rows):
    """Invented staging rows given as dictionaries; every other field is NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in STAGING_COLUMNS) for r in rows], STAGING_SCHEMA)


def test_known_on_any_date_is_the_latest_report_up_to_then(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = entity_rows(spark, folder).cache()
        history = line_history(rows).cache()
        plain = [r for r in rows.select(*LINE_COLUMNS, "fechaCorte").collect() if None not in (r.anio, r.mes, r.fechaCorte)]
        dates = sorted({r.fechaCorte for r in plain})
        asked = [dates[0] - timedelta(1), dates[0], dates[len(dates) // 2], dates[-1] - timedelta(1), dates[-1]]
        totals = known_totals(history, [d.isoformat() for d in asked]).collect()
        for day in asked:
            last = {}
            for r in plain:
                if r.fechaCorte <= day:
                    last[r.anio, r.mes] = max(last.get((r.anio, r.mes), r.fechaCorte), r.fechaCorte)
            want = {tuple(r)[:-1] for r in plain if last.get((r.anio, r.mes)) == r.fechaCorte}
            got = list(map(tuple, known_on(history, day.isoformat()).collect()))
            assert len(got) == len(want) and set(got) == want
            assert {(t.anio, t.mes): t.n_lines for t in totals if t.known_on == day} == Counter(r[:2] for r in want)


def test_a_line_that_returns_has_two_rows(spark):
    days = [date(2023, 2, d) for d in (1, 2, 3, 4)]
    rows = [{"anio": 2023, "mes": 1, "fechaCorte": day, "montoPagado": 5} for day in (days[0], days[0], days[1], days[3])]
    rows += [{"anio": 2023, "mes": 1, "fechaCorte": days[2], "montoPagado": 6}, {"anio": 2023, "fechaCorte": days[0]}, {"anio": 2023, "mes": 1}]
    got = line_history(_staging(spark, rows)).select("montoPagado", "known_from", "known_until").collect()
    assert sorted(map(tuple, got), key=str) == [(5, days[0], days[2]), (5, days[3], None), (6, days[2], days[3])]


def test_code_book_follows_renamed_codes(spark):
    def row(mes, code, label):
        return {"anio": 2023, "mes": mes, "codigoPrograma": code, "descripcionPrograma": label}

    rows = _staging(spark, [row(1, 1, "OLD"), row(1, 1, "OLD"), row(2, 1, "NEW"), row(2, 1, "ALSO"), row(2, 2, "NEW"), row(3, None, "X"), row(3, 3, None)])
    book = code_book(rows)
    got = sorted((r.code, r.label, r.n_rows, r.current_label, r.n_codes) for r in book.collect())
    assert got == [("1", "ALSO", 1, "ALSO", 1), ("1", "NEW", 1, "ALSO", 2), ("1", "OLD", 2, "ALSO", 1), ("2", "NEW", 1, "NEW", 2)]
    renamed = with_current_labels(rows, book, "codigoPrograma")
    assert renamed.columns == rows.columns
    assert Counter(r.descripcionPrograma for r in renamed.collect()) == Counter({"ALSO": 4, "NEW": 1, "X": 1, None: 1})


def test_accumulating_amounts_fall_only_at_turns(spark):
    def row(anio, mes, paid, executed=None):
        return {"anio": anio, "mes": mes, "montoPagado": paid, "montoEjecutado": executed}

    rows = [row(2022, 1, 1), row(2022, 1, 2), row(2022, 4, 5, 9), row(2022, 6, None), row(2022, 7, 5, 8), row(2023, 3, 1), row(2023, 5, 4)]
    found = {(r.amount, r.anio): tuple(r)[2:] for r in amount_patterns(_staging(spark, rows)).collect()}
    assert len(found) == 6 * len(AMOUNT_COLUMNS)
    assert found["montoPagado", 2022] == (1, 1, 1, 1, 0, 1, 1)
    assert found["montoPagado", 2023] == (1, 1, 1, 0, 0, 0, 0)
    assert found["montoEjecutado", 2022] == (1, 0, 0, 0, 1, 0, 0)
    assert found["montoVigente", 2019] == (0,) * 7


def test_drivers_are_the_most_specific_cells(spark):
    def row(mes, unit, programme, value):
        return {"anio": 2023, "mes": mes, "descripcionUnidadResponsable": unit, "descripcionPrograma": programme, "montoEjecutado": value}

    # Unit A moves by one programme; unit B by many small ones, none of which is large alone.
    rows = [row(1, "A", "p", 10), row(2, "A", "p", 110), row(2, None, "q", None)]
    rows += [row(m, "B", f"small {i}", m * 5) for i in range(20) for m in (1, 2)]
    rows.append(row(4, "A", "p", 1))
    found = change_drivers(_staging(spark, rows)).orderBy("change").collect()
    assert [(r.mes, r.descripcionUnidadResponsable, r.descripcionPrograma, r.change, r.share) for r in found] == [
        (2, "A", "p", 100, 0.5),
        (2, "B", None, 100, 0.5),
    ]
    assert found[1].level == "descripcionUnidadResponsable+grupoObjetoGasto"
    assert change_drivers(_staging(spark, rows).where(F.lit(False))).count() == 0
