"""Predicted ratings come from unseen movies and fit what similar users gave."""

from __future__ import annotations

from nearfolk.operators import factorisation


def test_unseen_items_by_predicted_rating(spark, monkeypatch):
    """Two groups of users like opposite halves of the movies; ids go beyond 32 bits."""
    big = 1 << 40
    rows = []
    for user in range(40):
        for item in range(20):
            if (user + item) % 4:
                rows.append((big + user, big + item, 5.0 if user % 2 == (item < 10) else 1.0))
    cells = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    whole = factorisation.factorised_recommendations(cells, n=3).collect()
    rated = {(user, item) for user, item, _ in rows}
    assert len(whole) == 40 * 3
    assert not any((r.user_id, r.item_id) in rated for r in whole)
    for r in whole:
        liked = (r.user_id - big) % 2 == (r.item_id - big < 10)
        assert (r.predicted > 3) == liked or r.rank > 1
    monkeypatch.setattr(factorisation, "ITEM_BLOCK", 7)
    parts = factorisation.factorised_recommendations(cells, n=3).collect()
    best = [{(r.user_id, r.rank): r.predicted for r in found} for found in (whole, parts)]
    assert best[0].keys() == best[1].keys()
    assert all(abs(best[0][key] - best[1][key]) < 0.01 for key in best[0])
    assert factorisation.factorised_recommendations(cells.limit(0)).count() == 0
