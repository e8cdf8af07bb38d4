"""ZIP expansion and staging loads on archives built by the test."""

import datetime as dt
import io
import zipfile

from ledgerflow.plans.ingest import expand, load_by_name, load_by_position, write_audit
from ledgerflow.schemas import STAGING_COLUMNS


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _csv(header, rows):
    lines = [",".join(header)] + [",".join(r) for r in rows]
    return ("\n".join(lines) + "\n").encode("latin-1")


def _responses(spark, contents):
    rows = [(i, f"https://h.example/a_{i}.zip", status, dt.datetime(2020, 1, i), data)
            for i, (status, data) in enumerate(contents, 1)]
    return spark.createDataFrame(rows, "response_id bigint, url string, status int, fetched_at timestamp_ntz, content binary")


def test_members_quarantine_and_header_binding(spark, tmp_path):
    cols = list(STAGING_COLUMNS)
    row = {c: "" for c in cols}
    row.update(anio="2019", mes="1", descripcionEntidad='"x, ""y"""', montoEjecutado="10", fechaCorte="2019-02-01")
    ordered = _csv(cols, [[row[c] for c in cols]])
    swapped_cols = ["mes", "anio"] + cols[2:]
    swapped = _csv(swapped_cols, [[row[c] for c in swapped_cols]])
    bad = _csv(cols, [[("x" if c == "anio" else row[c]) for c in cols]])
    archive = _zip({"a.csv": ordered, "b.CSV": ordered, "c.txt": b"note", "d.csv": swapped, "e.csv": bad})
    # A status-200 body that is an HTML page, not a ZIP (made up for the test).
    responses = _responses(spark, [(200, archive), (200, b"<html>not a zip</html>"), (404, b"gone"), (200, None)])
    exp = expand(responses)
    members = {(r.member, r.is_csv) for r in exp.members.collect()}
    assert members == {("a.csv", True), ("b.CSV", False), ("c.txt", False), ("d.csv", True), ("e.csv", True)}
    assert sorted(r.response_id for r in exp.unreadable.collect()) == [2, 4]
    load = load_by_name(responses)
    rows = load.rows.collect()
    assert sorted((r.member, r.anio, r.mes) for r in rows) == [("a.csv", 2019, 1), ("d.csv", 2019, 1)]
    assert rows[0].descripcionEntidad == 'x, "y"'
    assert rows[0].fechaCorte == dt.date(2019, 2, 1)
    assert [r.member for r in load.rejected_members.collect()] == ["e.csv"]
    audit = write_audit(load, str(tmp_path)).orderBy("response_id").select("response_id", "n_members", "n_csv", "n_rows", "loaded")
    assert list(map(tuple, audit.collect())) == [(1, 5, 3, 2, False), (2, 0, 0, 0, False), (4, 0, 0, 0, False)]
    totals = dict(map(tuple, spark.read.parquet(str(tmp_path / "audit_totals")).collect()))
    assert totals == {"csv_members_found": 3, "csv_members_loaded": 2, "rows_loaded": 2}
    by_position = load_by_position(responses).rows.collect()
    assert sorted(r.member for r in by_position) == ["a.csv", "d.csv"]
    swapped_row = [r for r in by_position if r.member == "d.csv"][0]
    assert (swapped_row.anio, swapped_row.mes) == (1, 2019)


def test_a_field_of_any_length_loads(spark):
    row = {c: "" for c in STAGING_COLUMNS} | {"anio": "2020", "mes": "2", "descripcionEntidad": "x" * 200_000}
    member = _csv(list(STAGING_COLUMNS), [list(row.values())])
    load = load_by_name(_responses(spark, [(200, _zip({"long.csv": member, "short.csv": member}))]))
    assert [len(r.descripcionEntidad) for r in load.rows.collect()] == [200_000, 200_000]
    assert load.expansion.unreadable.count() == 0


def test_archives_read_only_as_far_as_needed(spark):
    whole = _zip({"a.csv": b"anio\n2019\n", "b.txt": b"note"})
    with zipfile.ZipFile(io.BytesIO(whole)) as z:
        start = z.getinfo("a.csv").header_offset + 30 + len("a.csv")
    # Deliberately damaged for the test: the first member's data no longer decompresses to its checksum.
    damaged = whole[:start] + bytes(b ^ 0xFF for b in whole[start : start + 4]) + whole[start + 4 :]
    responses = _responses(spark, [(200, whole), (200, damaged), (200, b"not a zip")])
    found = {read: expand(responses, read) for read in ("lines", "bytes", "directory")}
    members = {read: sorted(map(tuple, exp.members.collect())) for read, exp in found.items()}
    assert len(members["lines"]) == 4 and members["lines"] == members["bytes"] == members["directory"]
    bad = {read: sorted(map(tuple, exp.unreadable.collect())) for read, exp in found.items()}
    assert [r[0] for r in bad["lines"]] == [2, 3] and bad["lines"] == bad["bytes"]
    assert [r[0] for r in bad["directory"]] == [3]
    assert {read: exp.rows.where("kind = 'line'").isEmpty() for read, exp in found.items()} == {"lines": False, "bytes": True, "directory": True}
