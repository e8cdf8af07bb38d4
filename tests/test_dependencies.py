"""Dependencies between labels and codes compared with a search through all sets."""

import random
from itertools import combinations

from ledgerflow.operators.codes import CODE_LABELS
from ledgerflow.operators.dependencies import code_dependencies
from ledgerflow.plans import analysis
from ledgerflow.plans.jobs import entity_rows
from ledgerflow.schemas import CURATED_YEARS, DROPPED_COLUMNS, LINE_LABEL_COLUMNS


def determines(rows, columns, code):
    value = {}
    return all(value.setdefault(tuple(r[c] for c in columns), r[code]) == r[code] for r in rows)


def expected(rows, codes, labels):
    found = set()
    for code in codes:
        by_size = [[s for s in combinations(labels, size) if determines(rows, s, code)] for size in range(3)]
        sets = next(filter(None, by_size), [])
        found |= {(code, len(s), s) for s in sets} or {(code, None, None)}
    return found


def found(df):
    rows = [(r.code_column, r.n_labels, r.determined_by and tuple(r.determined_by)) for r in df.collect()]
    rows = [(code, n, () if n == 0 else labels and tuple(labels)) for code, n, labels in rows]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_small_tables_match_a_full_search(spark):
    draw = random.Random(11)
    codes, labels = ["c0", "c1", "c2", "c3", "c4"], ["l0", "l1", "l2", "l3", "l4"]
    for n_rows in (1, 30, 3000):
        rows = []
        for _ in range(n_rows):
            a, b, c = (draw.choice([None, *range(9)]) for _ in range(3))
            text = [None if v is None else f"label {v}" for v in (a, b, c)]
            # c0 follows one label, c1 two, c2 needs three, c3 never changes, c4 is NULL or not by one label.
            row = [a, (a or 0) * 10 + (b or 0), (a or 0) + (b or 0) + (c or 0), 7, None if a is None else 1]
            rows.append(dict(zip(codes + labels, [*row, *text, text[0] and text[0][:7], "same"], strict=True)))
        schema = ", ".join([f"{c} int" for c in codes] + [f"{c} string" for c in labels])
        table = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
        assert found(code_dependencies(table, codes, labels)) == expected(rows, codes, labels)
    assert found(code_dependencies(table.limit(0), codes, labels)) == {(code, 0, ()) for code in codes}


def test_ministry_ledger_matches_a_full_search(spark, odd):
    codes = [c for c in DROPPED_COLUMNS if c in CODE_LABELS]
    kept = entity_rows(spark, odd).where(f"anio BETWEEN {min(CURATED_YEARS)} AND {max(CURATED_YEARS)}")
    rows = [r.asDict() for r in kept.select(*codes, *LINE_LABEL_COLUMNS).distinct().collect()]
    assert found(analysis.code_dependencies(spark, odd)) == expected(rows, codes, LINE_LABEL_COLUMNS)
