"""Scores added up by parts of the users, against scores worked out one by one."""

from __future__ import annotations

import random

import pytest

from nearfolk.operators.scoring import exclude_score_matches, neighbor_ratings, scores_by_parts, top_n_items, unseen_scores

CELLS = "user_id long, item_id long, rating double"


def tables(seed: int = 5) -> tuple[dict[int, dict[int, float]], dict[int, list[int]]]:
    """Cells and neighbours of some users; one has no cells, one no neighbours."""
    draw = random.Random(seed)
    cells = {user: {item: draw.choice([-1.0, 0.0, 2.5, 4.0, 5.0]) for item in draw.sample(range(20), 8)} for user in range(1, 30)}
    chosen = {user: draw.sample([other for other in cells if other != user], draw.randint(1, 5)) for user in [*range(2, 30), 99]}
    return cells, chosen


def frames(spark, cells, chosen):
    rows = [(user, item, rating) for user, own in cells.items() for item, rating in own.items()]
    pairs = [(user, other) for user, others in chosen.items() for other in others]
    return spark.createDataFrame(pairs, "user_id long, neighbor_id long"), spark.createDataFrame(rows, CELLS)


def one_by_one(cells, chosen, rule: str) -> dict[tuple[int, int], tuple[float, int]]:
    found = {}
    for user, others in chosen.items():
        own = cells.get(user, {})
        for item in range(20):
            gave = [cells[other][item] for other in others if item in cells[other]]
            if rule in ("raters", "unseen"):
                if gave and (rule == "raters" or item not in own):
                    found[user, item] = (round(sum(gave) / len(gave), 9), len(gave))
            elif own.get(item, 0) > 0 or (rule == "nonzero" and own.get(item, 0) != 0):
                found[user, item] = (round(sum(gave) / len(others), 9), len(gave))
    return found


@pytest.mark.parametrize("rule", ["raters", "unseen", "positive", "nonzero"])
def test_scores_by_parts(spark, rule):
    cells, chosen = tables()
    expected = one_by_one(cells, chosen, rule)
    scores = scores_by_parts(*frames(spark, cells, chosen), rule, part_cells=50, least_parts=3)
    rows = scores.collect()
    assert {(r.user_id, r.item_id): (round(r.score, 9), r.n_raters) for r in rows} == expected
    assert len(rows) == len(expected)
    best = scores_by_parts(*frames(spark, cells, chosen), rule, n=3, least_parts=3)
    assert sorted(top_n_items(best, 3).collect()) == sorted(top_n_items(scores, 3).collect())


def test_ratings_of_neighbours_are_not_shuffled_one_by_one(spark):
    plan = unseen_scores(*frames(spark, *tables()))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("item_id" in line.split("hashpartitioning")[1] for line in exchanges)


def test_neighbor_ratings_of_some_items(spark):
    cells, chosen = tables()
    neighbors, rated = frames(spark, cells, chosen)
    some = spark.createDataFrame([(user, item) for user in (2, 3, 99) for item in (4, 7, 11)], "user_id long, item_id long")
    every = neighbor_ratings(neighbors, rated).join(some, ["user_id", "item_id"], "left_semi")
    columns = ("user_id", "neighbor_id", "item_id", "rating")
    assert sorted(neighbor_ratings(neighbors, rated, of_items=some).collect()) == sorted(every.select(*columns).collect()) != []


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_score_matches_at_the_ends_of_the_range(spark, broadcast_rows):
    cells = spark.createDataFrame([(1, 1, 1.0), (1, 5, 5.0), (1, 700, 2.0), (2, 3, 4.5)], CELLS)
    scores = spark.createDataFrame([(1, 8, 1.0), (1, 9, 5.0), (1, 10, 3.0), (2, 8, 1.0), (2, 9, 3.0)], "user_id long, item_id long, score double")
    left = exclude_score_matches(scores, cells, broadcast_rows).collect()
    assert sorted(map(tuple, left)) == [(1, 10, 3.0), (2, 8, 1.0)]
