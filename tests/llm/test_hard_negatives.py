"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearfolk.llm import hyperplane_tree as trees
from nearfolk.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank int"


def by_comparison(rows: list[tuple]) -> list[tuple]:
    """Every hundredth row with its positives and their negatives, from all scores."""
    sound = [
        (i, label, np.floor(256 * np.array(v, np.float32).astype(float)))
        for i, label, v, *_ in rows
        if None not in (i, label, v) and None not in v and np.isfinite(v).all()
    ]
    found = []
    for anchor, own, vector in sound:
        if anchor % 100:
            continue
        others = sorted((-int(vector @ other), i, label) for i, label, other in sound if i != anchor)
        for positive, j, _ in [row for row in others if row[2] == own][:5]:
            hard = [(n, i) for n, i, label in others if label != own and -80 * positive <= -100 * n <= -100 * positive]
            found += [(anchor, j, rank, i, -positive, -n) for rank, (n, i) in enumerate(hard[:5], 1)]
    return sorted(found)


def vectors(count: int, seed: int) -> list[tuple]:
    """Made-up rows around a few centres, a third of them alike."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = centres[rng.integers(0, 6, count)] + rng.normal(size=(count, 8)) * 0.2
    rows[: count // 3] = centres[0]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True) * rng.uniform(0.8, 1.2, (count, 1))
    return [(i, int(rng.integers(0, 3)), v.tolist(), "clash", 1) for i, v in enumerate(rows)]


ODD = [
    (None, 1, [0.5] * 8, None, None),
    (9000, None, [0.5] * 8, None, None),
    (9100, 1, None, None, None),
    (9200, 1, [0.5] * 7 + [None], None, None),
    (9300, 1, [0.5] * 7 + [float("nan")], None, None),
    (9400, 1, [0.5] * 7 + [float("inf")], None, None),
    (9500, 1, [0.0] * 8, None, None),
]


@pytest.mark.parametrize("rows", [vectors(900, 1), vectors(300, 2) + ODD, vectors(1, 3), []])
def test_equals_comparison_of_all_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 100 == 0, block_rows=50, anchors_per_task=4)
    assert sorted(map(tuple, found.collect())) == by_comparison(rows)


def test_tree_skips_leaves_but_loses_no_row():
    points = np.array([row[2] for row in vectors(2000, 4)])
    tree, count = trees.fit(points[::4], 10)
    leaves = trees.leaves_of(tree, points)
    trees.widen(tree, points, leaves)
    queries, every = points[::50], np.arange(40)
    inner, outer = np.full(40, 0.2), np.full(40, 0.4)
    met = {(leaf, row) for leaf, rows in trees.reachable(tree, queries, inner, outer, every) for row in rows.tolist()}
    away = trees.distances(queries, points)
    needed = {(int(leaves[point]), int(query)) for query, point in zip(*np.nonzero((away >= 0.2) & (away <= 0.4)))}
    assert needed <= met
    assert len(met) < 0.7 * count * len(queries)
