"""Neighbours found by blocks, in several rounds, against the table of all pairs."""

from __future__ import annotations

import random
from dataclasses import replace

import pyarrow as pa
import pytest

from nearfolk.functions.metrics import CORRELATION, COSINE, EUCLIDEAN, LARGEST, MANHATTAN
from nearfolk.operators.blocks import fewest_copies, nearest_by_blocks, nearest_of, nearest_within, pairs_by_blocks
from nearfolk.operators.neighbors import knn
from nearfolk.operators.similarity import user_distances


def by_pairs(cells: list[tuple], k: int, finish, term, include_self: bool, strangers: bool) -> list[tuple]:
    rated: dict[int, dict[int, float]] = {}
    for user, item, rating in cells:
        rated.setdefault(user, {})
        if rating > 0:
            rated[user][item] = rating
    found = []
    for user, own in rated.items():
        pairs = []
        for other, theirs in rated.items():
            common = own.keys() & theirs.keys()
            if (common or strangers) and (include_self or user != other):
                distance = finish(sum(term(own[i], theirs[i]) for i in common)) if common else -1.0
                pairs.append((round(distance, 9), other, len(common)))
        found += [(user, rank, other, n, distance) for rank, (distance, other, n) in enumerate(sorted(pairs)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("include_self, strangers", [(False, False), (True, True)])
def test_rounds_equal_all_pairs(spark, include_self, strangers):
    rng = random.Random(5)
    cells = [(u, i, rng.choice([0.0, 2.0, 3.5, 3.5])) for u in range(0, 90, 3) for i in range(12) if rng.random() < 0.2]
    cells += [(4, i, 3.5) for i in range(12)]
    table = spark.createDataFrame(cells, "user_id long, item_id long, rating double").coalesce(1)
    for metric, finish, term in (
        (EUCLIDEAN, lambda total: total**0.5, lambda a, b: (a - b) ** 2),
        (MANHATTAN, lambda total: total, lambda a, b: abs(a - b)),
    ):
        found = nearest_by_blocks(
            table, 2, metric, include_self, strangers, first_round=5, growth=2, block_users=4, least_parts=2
        ).select("user_id", "rank", "neighbor_id", "n_common", "distance")
        assert sorted((*row[:4], round(row[4], 9)) for row in found.collect()) == by_pairs(
            cells, 2, finish, term, include_self, strangers
        )


def test_search_ends_when_nobody_can_get_nearer_neighbours(spark):
    cells = spark.createDataFrame([(u, 1, 3.0) for u in range(40)], "user_id long, item_id long, rating double")
    found = nearest_by_blocks(cells, 2, EUCLIDEAN, first_round=5)
    assert "CoGroup" not in found._jdf.queryExecution().executedPlan().toString()
    lowest = {0: [1, 2], 1: [0, 2]}
    expected = [(u, v, rank) for u in range(40) for rank, v in enumerate(lowest.get(u, [0, 1]), 1)]
    assert sorted(tuple(r) for r in found.select("user_id", "neighbor_id", "rank").collect()) == expected


def few_ratings(spark):
    rng = random.Random(8)
    cells = [(u, i, rng.choice([0.0, 2.0, 3.5])) for u in range(0, 60, 3) for i in range(12) if rng.random() < 0.2]
    return cells, spark.createDataFrame(cells, "user_id long, item_id long, rating double")


@pytest.mark.parametrize("strangers", [False, True])
def test_all_pairs_of_several_groups(spark, strangers):
    cells, table = few_ratings(spark)
    found = pairs_by_blocks(table, EUCLIDEAN, include_self=False, strangers=strangers, block_users=4).collect()
    every = by_pairs(cells, len(cells), lambda total: total**0.5, lambda a, b: (a - b) ** 2, False, True)
    expected = [(u, v, n, -1.0 if strangers else round(d, 9)) for u, _, v, n, d in every if (n == 0) == strangers]
    assert sorted((*row[:3], -1.0 if row[3] is None else round(row[3], 9)) for row in found) == sorted(expected)


def test_pairs_are_made_without_a_shuffle_of_pairs(spark):
    plan = user_distances(few_ratings(spark)[1])._jdf.queryExecution().executedPlan().toString()
    assert "CoGroup" in plan and "Aggregate" not in plan


@pytest.mark.parametrize("metric", [LARGEST, COSINE, CORRELATION], ids=lambda metric: metric.name)
def test_blocks_give_the_distances_of_the_aggregate(spark, metric):
    rng = random.Random(3)
    cells = [(u, i, rng.choice([0.0, 1.0, 2.5, 10 / 3, 4.0])) for u in range(25) for i in range(9) if rng.random() < 0.6]
    table = spark.createDataFrame(cells, "user_id long, item_id long, rating double")
    assert metric.totals
    by_blocks, by_aggregate = (
        sorted((*row[:3], round(row[3], 8), row[4]) for row in knn(table, 4, m).collect())
        for m in (metric, replace(metric, totals=()))
    )
    assert by_blocks == by_aggregate


@pytest.mark.parametrize("strangers", [False, True])
@pytest.mark.parametrize("metric", [EUCLIDEAN, MANHATTAN, LARGEST], ids=lambda metric: metric.name)
def test_bounds_lose_no_nearer_candidate(metric, strangers):
    rng = random.Random(6)
    users = [sorted(rng.sample(range(40), rng.choice([0, 1, 3, 12, 30]))) for _ in range(120)]
    ratings = [[rng.choice([1.0, 2.5, 10 / 3, 4.0, float("inf")]) for _ in items] for items in users]
    columns = [pa.array(range(120)), pa.array(users, pa.list_(pa.int64())), pa.array(ratings, pa.list_(pa.float64()))]
    bounds = [rng.choice([0.5, 1.5, 3.0, float("inf")]) for _ in users]
    searching = pa.table([*columns, bounds], ["user_id", "items", "ratings", "bound"])
    candidates = pa.table(columns, ["neighbor_id", "other_items", "other_ratings"])
    every, nearer = (
        [(u, v, n, round(d, 9)) for u, v, n, d in zip(*find(metric, 5, False, strangers)(searching, candidates).to_pydict().values())]
        for find in (nearest_of, nearest_within)
    )
    assert sorted(nearer) == sorted(row for row in every if row[3] < bounds[row[0]])


def test_many_candidates_are_not_copied_for_few_users():
    # A million ratings of candidates against a thousand of users still searching.
    blocks, parts = fewest_copies((9_000, 1_000_000), (10, 1_000), 32_768, 2_000_000, 32)
    assert (blocks, parts) == (32, 1)
    blocks, parts = fewest_copies((100_000, 9_000_000), (70_000, 5_000_000), 32_768, 2_000_000, 32)
    assert blocks >= 5 and parts >= 3 and blocks * parts >= 32
