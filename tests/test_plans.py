"""Physical plan shape of the default recommender: no Python, no cross product, limited windows."""

from __future__ import annotations

from nearfolk.operators import prepare
from nearfolk.operators.neighbors import knn
from nearfolk.plans.recommend import top_recommendations
from nearfolk.sources import tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_plan_shape(spark):
    cells = prepare.prepare_cells(tables.ratings(spark, data_dir("sf0.001")))
    nb_plan = _plan(knn(cells))
    assert "WindowGroupLimit" in nb_plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in nb_plan
    top_plan = _plan(top_recommendations(cells))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in top_plan


def test_scan_reads_only_needed_columns(spark):
    cells = prepare.prepare_cells(tables.ratings(spark, data_dir("sf0.001")))
    plan = _plan(cells)
    assert "rated_at" not in plan and "received_at" not in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)]" in plan
