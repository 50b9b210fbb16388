"""Movies listed under several ids, on a catalogue made up for the test."""

from __future__ import annotations

from nearfolk.operators.duplicates import caseless, movie_ids, under_one_id
from tests.fixtures import movies_df, ratings_df


def test_titles_match_without_case_encoding_and_spacing():
    assert caseless(" Die  Straße (1987)\t") == caseless("DIE STRASSE (1987)")
    assert caseless("Café") == caseless("CAFÉ") != caseless("Cafe")
    assert caseless("ᾳ") == caseless("αι")
    assert caseless(" 　") is caseless("") is caseless(None) is None


def test_ids_join_over_any_number_of_links(spark):
    chain = [(100 - i, f"Part {i + side}", None) for i in range(40) for side in (0, 1)]
    rest = [(7, " ", None), (8, "", None), (9, None, "x"), (5, "Alone", None), (5, "Alone", "x"), (None, "part 3", None)]
    ids = movie_ids(movies_df(spark, [], chain + rest)).cache()
    assert dict(map(tuple, ids.collect())) == {**{100 - i: 61 for i in range(40)}, 7: 7, 8: 8, 9: 9, 5: 5}
    rated = ratings_df(spark, [(1, 90, 3.0), (1, 61, 4.0), (2, 5, 1.0), (2, None, 2.0), (None, 999, 5.0)])
    moved = under_one_id(rated, ids)
    assert moved.columns == rated.columns
    assert sorted(((r.user_id, r.item_id, r.rating) for r in moved.collect()), key=str) == sorted(
        [(1, 61, 3.0), (1, 61, 4.0), (2, 5, 1.0), (2, None, 2.0), (None, 999, 5.0)], key=str
    )


def test_empty_catalogue(spark):
    assert movie_ids(movies_df(spark, [7]).limit(0)).count() == 0
