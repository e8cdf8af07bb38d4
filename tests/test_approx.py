"""Approximate queries checked against exact brute-force answers."""

import math
from ledgerflow.plans import jobs


def test_quantiles_within_rank_bound(spark, sf001):
    got = {(r.anio, r.mes, r.grupoObjetoGasto): r for r in jobs.approx_executed_quantiles_by_group(spark, sf001).collect()}
    rows = jobs.distinct_curated_rows(spark, sf001).where("montoEjecutado IS NOT NULL").select(
        "anio", "mes", "grupoObjetoGasto", "montoEjecutado"
    ).toPandas()
    groups = rows.groupby(["anio", "mes", "grupoObjetoGasto"], dropna=False)
    assert len(groups) == len(got)
    for key, g in groups:
        key = tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in key)
        values = sorted(g["montoEjecutado"].tolist())
        n = len(values)
        r = got[key]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (key, q, est)
