"""Support thresholds, repeated and unusable ratings, and seen/co-rating rules."""

from __future__ import annotations

import math

from nearfolk.operators import prepare
from nearfolk.operators.similarity import user_distances
from nearfolk.plans.recommend import recommend, requested_users, unknown_users
from nearfolk.operators.catalogue import title_lists
from tests.fixtures import T0, movies_df, ratings_df


def _rows(n_users, item, start=100, rating=3.0):
    return [(start + u, item, rating) for u in range(n_users)]


def test_item_threshold_is_strict(spark):
    rows = _rows(10, 1) + _rows(11, 2)
    kept = prepare.filter_popular_items(ratings_df(spark, rows))
    assert {r.item_id for r in kept.collect()} == {2}
    assert kept.count() == 11


def test_user_counted_after_item_filter(spark):
    # User 7 has 11 rows, one of them on item 99 which has too few rows.
    rows = [(7, i, 4.0) for i in range(1, 11)] + [(7, 99, 4.0)]
    rows += [(200 + u, i, 3.0) for i in range(1, 11) for u in range(11)]
    cells = prepare.prepare_cells(ratings_df(spark, rows))
    assert 7 not in {r.user_id for r in cells.collect()}
    support = {r.user_id: (r.n, r.kept) for r in prepare.user_support_after_item_filter(ratings_df(spark, rows)).collect()}
    assert support[7] == (10, False)


def test_item_may_fall_below_threshold_after_user_filter(spark):
    # Item 5 has 11 rows, but only 10 from users who stay.
    rows = [(300 + u, 5, 4.0) for u in range(10)] + [(999, 5, 4.0)]
    rows += [(300 + u, i, 3.0) for u in range(10) for i in range(10, 21)]
    rows += [(400 + u, i, 3.0) for u in range(11) for i in range(10, 21)]
    cells = prepare.prepare_cells(ratings_df(spark, rows))
    got = {r.user_id for r in cells.where("item_id = 5").collect()}
    assert got == {300 + u for u in range(10)}


def test_repeats_nulls_and_nan(spark):
    rows = [(1, 1, 2.0), (1, 1, 5.0), (1, 2, None), (1, 3, float("nan")), (1, 3, 4.0), (1, 4, float("nan"))]
    cells = {(r.user_id, r.item_id): r.rating for r in prepare.rating_cells(ratings_df(spark, rows)).collect()}
    assert cells == {(1, 1): 3.5, (1, 3): 4.0}
    counts = {r.item_id: r.n for r in prepare.item_rating_counts(ratings_df(spark, rows)).collect()}
    assert counts == {1: 2, 2: 1, 3: 2, 4: 1}


def test_zero_and_negative_cells_are_seen_but_not_co_rated(spark):
    rows = [(1, 1, 0.0), (1, 2, -1.0), (1, 3, 4.0), (2, 1, 3.0), (2, 2, 3.0), (2, 3, 4.0)]
    cells = prepare.prepare_cells(ratings_df(spark, rows), 0, 0)
    d = {(r.user_id, r.neighbor_id): (r.n_common, r.distance) for r in user_distances(cells).collect()}
    assert d[(1, 2)] == (1, 0.0)
    assert {(r.user_id, r.item_id) for r in prepare.seen_items(cells).collect()} >= {(1, 1), (1, 2)}


def test_ties_go_to_lower_id_and_fewer_than_k(spark):
    # Users 2 and 3 are at the same distance from user 1; item 20 and 30 tie on score.
    rows = [(1, 10, 4.0), (2, 10, 4.0), (2, 20, 3.0), (3, 10, 4.0), (3, 30, 3.0)]
    cells = prepare.prepare_cells(ratings_df(spark, rows), 0, 0)
    recs = recommend(cells, movies_df(spark, [10, 20, 30]), k=1, n=1).where("user_id = 1").collect()
    assert [(r.item_id, r.score) for r in recs] == [(20, 3.0)]
    recs = recommend(cells, movies_df(spark, [10, 20, 30]), k=10, n=2).where("user_id = 1").orderBy("rank").collect()
    assert [r.item_id for r in recs] == [20, 30]


def test_unknown_targets_and_catalogue_gaps(spark):
    rows = [(1, 10, 4.0), (2, 10, 4.0), (2, 20, 3.0), (2, 30, 5.0)]
    cells = prepare.prepare_cells(ratings_df(spark, rows), 0, 0)
    # Item 30 is unlisted; item 20 is listed twice with different titles.
    movies = movies_df(spark, [10], extra=[(20, "B title", None), (20, "A title", None)])
    req = spark.createDataFrame([(1,), (1,), (77,), (None,)], "user_id bigint")
    targets = requested_users(req)
    recs = recommend(cells, movies, targets=targets).orderBy("rank").collect()
    assert [(r.user_id, r.item_id, r.title) for r in recs] == [(1, 30, None), (1, 20, "A title")]
    assert [r.user_id for r in unknown_users(targets, cells).collect()] == [77]
    lists = {r.user_id: r.titles for r in title_lists(recommend(cells, movies, targets=targets), targets).collect()}
    assert lists == {1: [None, "A title"], 77: []}
    seen = recommend(cells, movies, preset="seen").where("user_id = 2").orderBy("position").collect()
    assert [(r.item_id, r.title) for r in seen] == [(10, "Item 10"), (20, "A title"), (20, "B title")]


def test_empty_ratings_keep_schema(spark):
    empty = ratings_df(spark, [])
    cells = prepare.prepare_cells(empty)
    recs = recommend(cells, movies_df(spark, []))
    assert recs.columns == ["user_id", "rank", "item_id", "score", "title"]
    assert recs.count() == 0


def test_support_fixed_point_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.randrange(40), rnd.randrange(30), float(rnd.randrange(1, 6)), T0, T0) for _ in range(900)]
    got = sorted(tuple(r)[:3] for r in prepare.support_fixed_point(ratings_df(spark, rows), more_than=10).collect())
    keep = [r[:3] for r in rows]
    while True:
        from collections import Counter

        ic = Counter(r[1] for r in keep)
        step = [r for r in keep if ic[r[1]] > 10]
        uc = Counter(r[0] for r in step)
        step = [r for r in step if uc[r[0]] > 10]
        if len(step) == len(keep):
            break
        keep = step
    assert got == sorted(keep)
    assert not any(math.isnan(r[2]) for r in got)


def test_support_fixed_point_follows_long_chains(spark):
    """Each removed item takes a user with it and that user the next item: one link a round."""
    links = 60
    rows = [(i, i, 4.0) for i in range(links)] + [(i, i + 1, 4.0) for i in range(links)]
    assert prepare.support_fixed_point(ratings_df(spark, rows), more_than=1).count() == 0
