"""Recommendation pipelines and their presets.

``default`` answers "which N unseen movies should each user try?": the K
nearest other users sharing a co-rated movie score every movie the user has no
cell for by the mean of the neighbours who rated it, and titles are looked up
in rank order.  Three legacy presets reproduce older behaviours of the
application for comparison:

* ``unfiltered`` - the user competes as its own neighbour and seen movies stay
  candidates, except those whose score equals the id of a seen movie.
* ``seen_with_self`` - re-ranks the user's own non-zero movies by the
  zero-filled mean of the K smallest distances (self and users sharing
  nothing, at -1, included); titles in catalogue order.
* ``seen`` - the same over the user's positive movies with K other users.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.config import checkpoint
from nearfolk.functions.metrics import EUCLIDEAN, Metric
from nearfolk.operators.catalogue import titles_catalogue_order, titles_ranked
from nearfolk.operators.neighbors import DEFAULT_K, knn, knn_no_overlap_first
from nearfolk.operators.prepare import prepare_cells
from nearfolk.operators.scoring import (
    DEFAULT_N,
    exclude_score_matches,
    neighbor_ratings,
    scores_rater_mean,
    scores_zero_filled,
    top_n_items,
    unseen_scores,
)
from nearfolk.operators.similarity import positive_cells
from nearfolk.operators.skew import DEFAULT_MAX_ROWS_PER_SPLIT


@dataclass(frozen=True)
class Preset:
    include_self: bool
    no_overlap: str  # "drop" or "first"
    mean_over: str  # "raters" or "all"
    candidates: str  # "unseen", "score_matches", "nonzero" or "positive"
    title_order: str  # "rank" or "catalogue"


PRESETS = {
    "default": Preset(False, "drop", "raters", "unseen", "rank"),
    "unfiltered": Preset(True, "drop", "raters", "score_matches", "rank"),
    "seen_with_self": Preset(True, "first", "all", "nonzero", "catalogue"),
    "seen": Preset(False, "first", "all", "positive", "catalogue"),
}


def choose_neighbors(
    cells: DataFrame,
    k: int = DEFAULT_K,
    preset: str = "default",
    metric: str | Metric = EUCLIDEAN,
    targets: DataFrame | None = None,
    max_rows_per_split: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
) -> DataFrame:
    """Neighbour table ``(user_id, rank, neighbor_id, distance)`` of a preset.

    The table holds at most ``k`` rows per user and is read by several steps
    of scoring, so it is materialised in the checkpoint folder once.
    """
    p = PRESETS[preset]
    if p.no_overlap == "drop":
        nb = knn(cells, k, metric, p.include_self, targets, max_rows_per_split)
    else:
        nb = knn_no_overlap_first(cells, k, p.include_self, metric, max_rows_per_split)
        if targets is not None:
            nb = nb.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    return checkpoint(nb.select("user_id", "rank", "neighbor_id", "distance"))


def score_items(cells: DataFrame, neighbors: DataFrame, preset: str = "default", n: int | None = None) -> DataFrame:
    """Candidate scores ``(user_id, item_id, score)`` of a preset; with ``n`` those below a user's ``n`` best may be left out."""
    p = PRESETS[preset]
    if p.candidates == "unseen":
        return unseen_scores(neighbors, cells, n)
    if p.candidates == "score_matches":
        return exclude_score_matches(scores_rater_mean(neighbors, cells), cells)
    return scores_zero_filled(neighbors, cells, p.candidates, n)


def top_recommendations(
    cells: DataFrame,
    k: int = DEFAULT_K,
    n: int = DEFAULT_N,
    preset: str = "default",
    metric: str | Metric = EUCLIDEAN,
    targets: DataFrame | None = None,
    max_rows_per_split: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
) -> DataFrame:
    """``(user_id, rank, item_id, score)``: the best ``n`` candidates per user, no titles."""
    nb = choose_neighbors(cells, k, preset, metric, targets, max_rows_per_split)
    scores = score_items(cells, nb, preset, n)
    return top_n_items(scores, n).select("user_id", "rank", "item_id", "score")


def recommend(
    cells: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_K,
    n: int = DEFAULT_N,
    preset: str = "default",
    metric: str | Metric = EUCLIDEAN,
    targets: DataFrame | None = None,
    max_rows_per_split: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
) -> DataFrame:
    """Top-``n`` recommendations with titles for every user, or for ``targets``.

    Rank-order presets give ``(user_id, rank, item_id, score, title)`` with the
    smallest catalogue title (null when unlisted).  Catalogue-order presets give
    ``(user_id, position, item_id, score, title)`` with one row per catalogue
    row of each kept item.
    """
    top = top_recommendations(cells, k, n, preset, metric, targets, max_rows_per_split)
    if PRESETS[preset].title_order == "rank":
        return titles_ranked(top, movies).select("user_id", "rank", "item_id", "score", "title")
    return titles_catalogue_order(top, movies)


def recommend_new_users(ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_K, n: int = DEFAULT_N) -> DataFrame:
    """Recommendations for users with too few ratings to be prepared, from the prepared users nearest to them."""
    cells = checkpoint(prepare_cells(ratings, user_more_than=0))
    prepared = checkpoint(prepare_cells(ratings).select("user_id").distinct())
    new = checkpoint(cells.select("user_id").distinct().join(prepared, "user_id", "left_anti"))
    nearest = checkpoint(knn(cells, k, targets=new, among=prepared))
    top = top_n_items(unseen_scores(nearest, cells, n), n)
    return titles_ranked(top, movies).select("user_id", "rank", "item_id", "score", "title")


def explain_recommendations(cells: DataFrame, k: int = DEFAULT_K, n: int = DEFAULT_N) -> DataFrame:
    """The neighbours behind each recommended item: what they gave it and how near they are.

    Output ``(user_id, rank, item_id, neighbor_id, rating, distance, n_common)``;
    the mean rating per user and rank is the item's score.
    """
    nearest = checkpoint(knn(cells, k).drop("rank"))
    top = top_n_items(unseen_scores(nearest, cells, n), n).select("user_id", "rank", "item_id")
    top = checkpoint(top)
    gave = neighbor_ratings(nearest, cells, of_items=top).join(top, ["user_id", "item_id"])
    return gave.join(nearest, ["user_id", "neighbor_id"]).select(
        "user_id", "rank", "item_id", "neighbor_id", "rating", "distance", "n_common"
    )


def similar_items(cells: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items rated most alike by the same users, for each item.

    Similarity is the cosine of two items' positive ratings over all users, a
    missing one counting as 0.  Output ``(item_id, rank, similar_item_id,
    similarity, n_common, title)``.
    """
    rated = positive_cells(cells)
    length = rated.groupBy("item_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
    # Items take the place of users, with ratings scaled to length 1.
    by_item = checkpoint(
        rated.join(length, "item_id").select(
            F.col("item_id").alias("user_id"), F.col("user_id").alias("item_id"), (F.col("rating") / F.col("length")).alias("rating")
        )
    )
    best = knn(by_item, k, Metric("product", lambda a, b: -F.sum(a * b), ((np.add, lambda a, b: -a * b),))).select(
        F.col("user_id").alias("of_item"), "rank", F.col("neighbor_id").alias("item_id"), (-F.col("distance")).alias("similarity"), "n_common"
    )
    return titles_ranked(best, movies).select(
        F.col("of_item").alias("item_id"), "rank", F.col("item_id").alias("similar_item_id"), "similarity", "n_common", "title"
    )


def requested_users(requests: DataFrame) -> DataFrame:
    """Distinct non-null user ids of a request table."""
    return requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def unknown_users(targets: DataFrame, cells: DataFrame) -> DataFrame:
    """Requested users with no cell after preparation."""
    return targets.select("user_id").distinct().join(cells.select("user_id"), "user_id", "left_anti")
