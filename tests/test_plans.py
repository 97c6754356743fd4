"""Physical plans: pruned scans, broadcast registry joins, and no Python outside archive expansion."""

from __future__ import annotations

import contextlib
import io

import pytest

from claimsbook.plans import expenses, registry, requests, summary

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        expenses.growth_top5,
        expenses.quarter_changes,
        summary.summarize_expenses,
        summary.state_top5,
        registry.clean_registry,
        requests.operator_history,
        requests.search_operators,
        requests.request_daily_usage,
    ],
)
def test_no_python_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_summary_enrichment_is_broadcast(spark, sf001):
    plan = _plan(summary.summarize_expenses(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_growth_has_no_cross_join(spark, sf001):
    plan = _plan(expenses.growth_top5(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "TakeOrderedAndProject" in plan
