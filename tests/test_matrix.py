"""The wide export of cells: listed columns only, and rows that are not shuffled at full width."""

from __future__ import annotations

import pytest

from nearfolk.operators.prepare import rating_matrix


@pytest.mark.parametrize("zero_fill, gap", [(False, None), (True, 0.0)])
def test_listed_items_become_columns(spark, zero_fill, gap):
    rows = [(1, 30, 4.5), (1, 10, 0.0), (2, 20, 3.0), (3, 99, 5.0), (3, 5, 1.0)]
    cells = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    wide = rating_matrix(cells, [30, 10, 20], zero_fill)
    assert wide.columns == ["user_id", "30", "10", "20"]
    assert sorted(map(tuple, wide.collect()), key=lambda row: row[0]) == [(1, 4.5, 0.0, gap), (2, gap, gap, 3.0), (3, gap, gap, gap)]


def test_wide_rows_are_not_shuffled(spark):
    cells = spark.range(5).selectExpr("id AS user_id", "id % 3 AS item_id", "1.0D AS rating")
    plan = rating_matrix(cells, [0, 1, 2])._jdf.queryExecution().executedPlan().toString()
    assert "pivotfirst" not in plan and "MapInArrow" in plan
