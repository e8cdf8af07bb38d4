"""Daily quotes and monthly rates checked against a plain-Python computation."""

import re

from ledgerflow.plans import jobs
from ledgerflow.sources.html import available_days, table_cell_text

PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _parse(raw):
    if raw is None:
        return None
    text = raw.strip().replace(".", "").replace(",", ".")
    return float(text) if PLAIN.match(text) else None


def _expected(spark, folder):
    calendar = spark.read.parquet(f"{folder}/calendar_pages.parquet").collect()
    pages = spark.read.parquet(f"{folder}/quote_pages.parquet").collect()
    offered = {(int(float(c.year)), c.month0 + 1, d) for c in calendar for d in available_days(c.html)}
    latest = {}
    for p in pages:
        key = (int(float(p.year)), p.month0 + 1, p.dia)
        if key not in latest or (p.saved_at, p.page_id) > (latest[key].saved_at, latest[key].page_id):
            latest[key] = p
    daily = {}
    for key in offered & latest.keys():
        raw = table_cell_text(latest[key].html)
        daily[key] = (latest[key].page_id, raw, _parse(raw))
    return offered, daily


def test_daily_quotes_and_rates(spark, sf001):
    offered, daily = _expected(spark, sf001)
    got = {(r.anio, r.mes, r.dia): (r.page_id, r.raw, r.quote) for r in jobs.daily_quotes(spark, sf001).collect()}
    assert got == daily
    sums = {}
    for (y, m, _), (_, _, q) in daily.items():
        if q is not None and 2019 <= y <= 2025:
            sums.setdefault((y, m), []).append(q)
    rates = {(r.anio, r.mes): r.compra for r in jobs.monthly_rates(spark, sf001).collect()}
    assert len(rates) == 84
    for key, value in rates.items():
        quotes = sums.get(key)
        if quotes is None:
            assert value is None
        else:
            assert abs(value - sum(quotes) / len(quotes)) < 1e-9
    unusable = {(r.anio, r.mes, r.dia): r.reason for r in jobs.unusable_quote_days(spark, sf001).collect()}
    want = {k: "no_page" for k in offered - daily.keys()}
    want.update({k: "unparsable" for k, v in daily.items() if v[2] is None})
    assert unusable == want
