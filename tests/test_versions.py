"""Changes between versions of the ledger and the rates, and what they set off."""

from collections import Counter

from ledgerflow.operators.versions import changed_rates, ledger_changes
from ledgerflow.plans.jobs import monthly_rates, staging_rows
from ledgerflow.schemas import AMOUNT_COLUMNS, LINE_LABEL_COLUMNS

LINE = ("anio", "mes", *LINE_LABEL_COLUMNS)


def _ledger(spark, rows):
    """Rows given as (mes, programme, executed amount); every other field is NULL."""
    fields = ", ".join(f"{c} {'int' if c in ('anio', 'mes') else 'string'}" for c in LINE)
    schema = fields + ", " + ", ".join(f"{c} bigint" for c in AMOUNT_COLUMNS)
    place = {"mes": 0, "descripcionPrograma": 1, "montoEjecutado": 2}
    columns = (*LINE, *AMOUNT_COLUMNS)
    return spark.createDataFrame([tuple(2022 if c == "anio" else r[place[c]] if c in place else None for c in columns) for r in rows], schema)


def _changes(old, new):
    rows = ledger_changes(old, new).collect()
    return Counter((r.change, r.mes, r.descripcionPrograma, r.old_montoEjecutado, r.new_montoEjecutado) for r in rows)


def test_added_removed_and_changed_lines(spark):
    old = _ledger(spark, [(1, "a", 5), (1, "a", 5), (1, None, 7), (2, "b", 1), (2, "b", 2), (3, "c", None), (4, "d", 1)])
    new = _ledger(spark, [(1, "a", 5), (1, None, 8), (2, "b", 2), (2, "b", 3), (2, "b", 4), (3, "c", None), (5, "e", None)])
    assert _changes(old, new) == Counter(
        [
            ("changed", 1, None, 7, 8),
            ("removed", 2, "b", 1, None),
            ("added", 2, "b", None, 3),
            ("added", 2, "b", None, 4),
            ("removed", 4, "d", 1, None),
            ("added", 5, "e", None, None),
        ]
    )
    assert not _changes(new, new)
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert _changes(new, old) == Counter((swapped[c], m, p, n, o) for c, m, p, o, n in _changes(old, new))


def test_changed_rates(spark):
    schema = "anio int, mes int, compra double"
    old = spark.createDataFrame([(2020, 1, 5.0), (2020, 2, None), (2020, 3, 7.0), (2020, 4, 0.0), (2020, 5, None), (2020, 6, 1.0)], schema)
    new = spark.createDataFrame([(2020, 1, 5.0 + 1e-12), (2020, 2, 6.0), (2020, 3, 7.1), (2020, 4, 0.0), (2020, 5, None)], schema)
    assert sorted(r.mes for r in changed_rates(old, new).collect()) == [2, 3, 6]
