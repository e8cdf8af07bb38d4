"""Physical plan checks of the curated ledger."""

import contextlib
import io

from ledgerflow.plans import jobs


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_curated_ledger_plan(spark, sf001):
    plan = _plan(jobs.curated_ledger(spark, sf001))
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "BatchEvalPython" not in plan
    assert "StringStartsWith(descripcionEntidad" in plan
    assert "codigoPrograma" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_label_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.entity_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(descripcionEntidad), StringStartsWith(descripcionEntidad,007-)]" in plan
