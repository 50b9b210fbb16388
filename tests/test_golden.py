"""The four presets on the 15-rating golden table (thresholds 0, K=2, N=3)."""

from __future__ import annotations

import pytest

from nearfolk.operators.prepare import prepare_cells
from nearfolk.operators.similarity import user_distances
from nearfolk.plans.recommend import choose_neighbors, recommend
from tests.fixtures import GOLDEN, movies_df, rating_rows, ratings_df

ITEMS = [4, 10, 20, 30, 40, 50, 60]


@pytest.fixture(scope="module")
def cells(spark):
    return prepare_cells(ratings_df(spark, rating_rows(GOLDEN)), 0, 0).cache()


@pytest.fixture(scope="module")
def movies(spark):
    return movies_df(spark, ITEMS)


def _recs(cells, movies, preset, user):
    df = recommend(cells, movies, k=2, n=3, preset=preset)
    order = "rank" if "rank" in df.columns else "position"
    return [(r.item_id, r.score, r.title) for r in df.where(f"user_id = {user}").orderBy(order).collect()]


def _neighbors(cells, preset, user):
    nb = choose_neighbors(cells, k=2, preset=preset)
    return [r.neighbor_id for r in nb.where(f"user_id = {user}").orderBy("rank").collect()]


def test_distances(cells):
    d = {(r.user_id, r.neighbor_id): r.distance for r in user_distances(cells).collect()}
    assert d[(1, 2)] == pytest.approx(1.0)
    assert d[(1, 3)] == pytest.approx(2.0)
    assert d[(1, 4)] == pytest.approx(5.0)
    assert d[(2, 3)] == pytest.approx(5**0.5)
    assert d[(2, 4)] == pytest.approx(13**0.5)
    assert d[(3, 4)] == pytest.approx(3.0)
    assert d[(1, 1)] == 0.0
    assert all(5 not in pair or pair == (5, 5) for pair in d)


@pytest.mark.parametrize(
    "user,neighbors,expected",
    [
        (1, [2, 3], [(50, 5.0), (30, 4.0), (40, 2.0)]),
        (2, [1, 3], [(4, 5.0), (50, 5.0)]),
        (3, [1, 2], [(4, 5.0), (40, 2.0)]),
        (4, [3, 2], [(50, 5.0), (30, 4.0), (20, 2.0)]),
        (5, [], []),
    ],
)
def test_default(cells, movies, user, neighbors, expected):
    assert _neighbors(cells, "default", user) == neighbors
    got = _recs(cells, movies, "default", user)
    assert [(i, pytest.approx(s)) for i, s, _ in got] == expected
    assert [t for _, _, t in got] == [f"Item {i}" for i, _ in expected]


def test_unfiltered(cells, movies):
    assert _neighbors(cells, "unfiltered", 1) == [1, 2]
    got = _recs(cells, movies, "unfiltered", 1)
    # Item 30 scores 4.0, which equals the id of seen item 4, so it is dropped.
    assert [(i, pytest.approx(s)) for i, s, _ in got] == [(4, 5.0), (10, 4.5), (20, 3.0)]


def test_seen_with_self(cells, movies):
    assert _neighbors(cells, "seen_with_self", 1) == [5, 1]
    got = _recs(cells, movies, "seen_with_self", 1)
    assert [(i, pytest.approx(s)) for i, s, _ in got] == [(4, 2.5), (10, 2.5), (20, 1.5)]


def test_seen(cells, movies):
    assert _neighbors(cells, "seen", 1) == [5, 2]
    got = _recs(cells, movies, "seen", 1)
    # Titles come out in catalogue order (4, 10, 20), not in score order.
    assert [(i, pytest.approx(s)) for i, s, _ in got] == [(4, 0.0), (10, 2.0), (20, 1.5)]


def test_split_hot_items_gives_same_answer(cells, movies):
    base = recommend(cells, movies, k=2, n=3, max_rows_per_split=None).collect()
    split = recommend(cells, movies, k=2, n=3, max_rows_per_split=1).collect()
    assert sorted(base) == sorted(split)
