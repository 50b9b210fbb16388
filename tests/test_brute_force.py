"""Reports and recommendations around the neighbour search, against plain loops over every pair."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest
from nearfolk.operators.prepare import prepare_cells, prepare_cells_with_time
from nearfolk.plans.recommend import explain_recommendations, recommend, recommend_new_users, similar_items
from tests.fixtures import T0, movies_df, ratings_df


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    found = []
    for user in range(45):
        for item in rng.sample(range(30), rng.randint(2, 9) if user % 4 == 0 else rng.randint(11, 22)):
            rated = T0 + datetime.timedelta(minutes=rng.randint(0, 10**6))
            found.append((user, item, rng.choice([0.0, 1.0, 2.5, 3.0, 4.0, 5.0]), rated, rated))
    return found


def prepared(rows, user_more_than=10):
    """Cells by user; no pair is rated twice here."""
    often = Counter(row[1] for row in rows)
    kept = [row for row in rows if often[row[1]] > 10]
    active = Counter(row[0] for row in kept)
    cells = defaultdict(dict)
    for user, item, rating, *_ in kept:
        if active[user] > user_more_than:
            cells[user][item] = rating
    return cells


def common(a, b):
    return [(a[i], b[i]) for i in a if i in b and a[i] > 0 and b[i] > 0]


def euclidean(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs))


def nearest(cells, user, others, k=10, distance=euclidean):
    found = []
    for other in others:
        if other != user and (pairs := common(cells[user], cells[other])) and (d := distance(pairs)) is not None:
            found.append((round(d, 9), other))
    return [other for _, other in sorted(found)[:k]]


def best(cells, user, others):
    given = defaultdict(list)
    for other in nearest(cells, user, others):
        for item, rating in cells[other].items():
            if item not in cells[user]:
                given[item].append((other, rating))
    score = {item: sum(r for _, r in of) / len(of) for item, of in given.items()}
    return [(item, given[item]) for item in sorted(score, key=lambda i: (-round(score[i], 9), i))[:5]]


def test_explanations_add_up_to_the_scores(spark, rows):
    cells = prepare_cells(ratings_df(spark, rows))
    found = explain_recommendations(cells).collect()
    plain = prepared(rows)
    expected = {
        (user, rank, item, other): (rating, len(common(plain[user], plain[other])))
        for user in plain
        for rank, (item, given) in enumerate(best(plain, user, plain), 1)
        for other, rating in given
    }
    assert {(r.user_id, r.rank, r.item_id, r.neighbor_id): (r.rating, r.n_common) for r in found} == expected
    for rec in recommend(cells, movies_df(spark, [])).collect():
        given = [r.rating for r in found if (r.user_id, r.rank) == (rec.user_id, rec.rank)]
        assert math.isclose(sum(given) / len(given), rec.score)


def test_new_users_get_movies_of_prepared_ones(spark, rows):
    found = recommend_new_users(ratings_df(spark, rows), movies_df(spark, range(30))).collect()
    cells, old = prepared(rows, 0), prepared(rows)
    expected = [(u, rank, item) for u in cells if u not in old for rank, (item, _) in enumerate(best(cells, u, old), 1)]
    assert expected and sorted((r.user_id, r.rank, r.item_id) for r in found) == sorted(expected)
    assert all(r.title == f"Item {r.item_id}" for r in found)


def test_similar_items(spark, rows):
    found = similar_items(prepare_cells(ratings_df(spark, rows)), movies_df(spark, range(30)), k=4).collect()
    by_item = defaultdict(dict)
    for user, held in prepared(rows).items():
        for item, rating in held.items():
            if rating > 0:
                by_item[item][user] = rating
    length = {item: math.sqrt(sum(r * r for r in held.values())) for item, held in by_item.items()}
    expected = {}
    for a in by_item:
        others = [(b, common(by_item[a], by_item[b])) for b in by_item if b != a]
        alike = [(-round(sum(x * y for x, y in both) / length[a] / length[b], 9), b, len(both)) for b, both in others if both]
        expected |= {(a, rank): (b, n) for rank, (_, b, n) in enumerate(sorted(alike)[:4], 1)}
    assert {(r.item_id, r.rank): (r.similar_item_id, r.n_common) for r in found} == expected


def cosine(pairs):
    return 1 - sum(a * b for a, b in pairs) / math.sqrt(sum(a * a for a, _ in pairs) * sum(b * b for _, b in pairs))


def correlation(pairs):
    means = [sum(side) / len(pairs) for side in zip(*pairs)]
    a, b = ([x - mean for x in side] for side, mean in zip(zip(*pairs), means))
    if min(a) == max(a) or min(b) == max(b):
        return None
    return 1 - sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
