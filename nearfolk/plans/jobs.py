"""Runnable jobs: each reads the stored tables of one folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds ``ratings``,
``movies``, ``rating_requests`` and ``upload_lines`` as parquet.  Jobs whose
purpose includes persisting a result write it under the session's output
root (see :mod:`nearfolk.config`) and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfolk import config
from nearfolk.functions.metrics import MANHATTAN
from nearfolk.operators import (
    approx,
    catalogue,
    duplicates,
    evaluation,
    factorisation,
    neighbors,
    prepare,
    quality,
    scoring,
    similarity,
)
from nearfolk.plans import as_of, backtest
from nearfolk.plans import recommend as rec
from nearfolk.sources import rating_files, sinks, tables, uploads

RATINGS_ALL = tables.RATING_COLUMNS


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    # Prepared cells feed every later step (both sides of the co-rating join,
    # neighbour ratings, seen markers); materialising them once keeps the raw
    # ratings from being scanned and aggregated again by each consumer.
    return config.checkpoint(prepare.prepare_cells(tables.ratings(spark, folder)))


def _targets(spark: SparkSession, folder: str) -> DataFrame:
    return rec.requested_users(tables.rating_requests(spark, folder))


# Preparation -----------------------------------------------------------------


def prepare_rating_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Support-filtered mean cells, written as the cells table."""
    cells = prepare.prepare_cells(tables.ratings(spark, folder))
    return sinks.write_table(cells, config.run_path(spark, "cells"))


def item_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Support of each movie: raw rating rows per item, the quantity the item threshold tests."""
    return prepare.item_rating_counts(tables.ratings(spark, folder, ("item_id",)))


def user_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Activity of each user: raw rating rows per user, whatever the item or rating."""
    return prepare.user_rating_counts(tables.ratings(spark, folder, ("user_id",)))


def filter_popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating rows of movies with more than ten raw rows."""
    return prepare.filter_popular_items(tables.ratings(spark, folder, RATINGS_ALL))


def filter_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows left by the item filter, of users with more than ten of them."""
    return prepare.filter_active_users(tables.ratings(spark, folder, RATINGS_ALL))


def user_support_after_item_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's row count after the item filter, with the keep decision."""
    return prepare.user_support_after_item_filter(tables.ratings(spark, folder))


def support_filter_fixed_point(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows after repeating the item and user filters until nothing changes."""
    return prepare.support_fixed_point(tables.ratings(spark, folder, RATINGS_ALL))


def rating_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cell per user and movie with no support filtering."""
    return prepare.rating_cells(tables.ratings(spark, folder))


def user_rating_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One sparse movie -> cell map per prepared user."""
    return prepare.user_rating_vectors(_cells(spark, folder))


def _matrix_items(cells: DataFrame) -> list[int]:
    # The column list of a wide export is a small driver-side list by nature:
    # one entry per item column of the result.
    return [r[0] for r in cells.select("item_id").distinct().orderBy("item_id").collect()]


def rating_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide user x movie export of the prepared cells with null gaps."""
    cells = _cells(spark, folder)
    return prepare.rating_matrix(cells, _matrix_items(cells))


def rating_matrix_zero_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Wide user x movie export of the prepared cells with gaps set to 0."""
    cells = _cells(spark, folder)
    return prepare.rating_matrix(cells, _matrix_items(cells), zero_fill=True)


def seen_items(spark: SparkSession, folder: str) -> DataFrame:
    """Movies each prepared user already rated: the set removed from default suggestions."""
    return prepare.seen_items(_cells(spark, folder))


def preparation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of how many rows, cells, users and movies each preparation step keeps."""
    return quality.preparation_summary(tables.ratings(spark, folder))


# Similarity and neighbours ---------------------------------------------------


def co_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of prepared users aligned on the movies both rated above 0."""
    return similarity.co_rated_items(_cells(spark, folder))


def overlap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of co-rated movies per ordered pair of prepared users."""
    return similarity.overlap_counts(_cells(spark, folder))


def user_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance and overlap of every ordered pair sharing a co-rated movie."""
    return similarity.user_distances(_cells(spark, folder))


def no_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of distinct prepared users sharing no co-rated movie, at distance -1."""
    return neighbors.no_overlap_pairs(_cells(spark, folder))


def knn(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared user's ten nearest other users among those sharing a co-rated movie."""
    return neighbors.knn(_cells(spark, folder))


def knn_with_self(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest co-raters per user where the user itself competes at distance 0."""
    return neighbors.knn(_cells(spark, folder), include_self=True).drop("n_common")


def knn_no_overlap_first(spark: SparkSession, folder: str) -> DataFrame:
    """Ten smallest distances per user where users sharing nothing count as -1."""
    return neighbors.knn_no_overlap_first(_cells(spark, folder))


def knn_manhattan(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest other co-raters by city-block distance (the pluggable-metric path)."""
    return neighbors.knn(_cells(spark, folder), metric=MANHATTAN).drop("n_common")


def requested_user_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of the users named in requests, searched among all users."""
    return neighbors.knn(_cells(spark, folder), targets=_targets(spark, folder)).drop("n_common")


def neighbor_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered list of nearest-neighbour ids per prepared user."""
    return neighbors.neighbor_id_lists(neighbors.knn(_cells(spark, folder)))


def mutual_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs of users who are each among the other's ten nearest."""
    return neighbors.mutual_neighbors(neighbors.knn(_cells(spark, folder)))


def approx_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour lists within the accuracy promised for approximate search.

    The exact search is returned: it ends early for users whose neighbours can't
    get nearer, and exact lists meet any recall target.
    """
    return neighbors.knn(_cells(spark, folder))


# Scoring -----------------------------------------------------------------------


def neighbor_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of each user's chosen neighbours: the input to scoring."""
    cells = _cells(spark, folder)
    return scoring.neighbor_ratings(neighbors.knn(cells), cells)


def scores_rater_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and movie a neighbour rated: the neighbours' mean cell and how many rated it."""
    cells = _cells(spark, folder)
    return scoring.scores_rater_mean(neighbors.knn(cells), cells)


def scores_zero_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's positive movies scored by the neighbours' mean with gaps counted as 0."""
    cells = _cells(spark, folder)
    nb = neighbors.knn_no_overlap_first(cells)
    return scoring.scores_zero_filled(nb, cells, "positive")


def exclude_score_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Self-inclusive scores minus those equal to the id of a movie the user rated."""
    cells = _cells(spark, folder)
    nb = neighbors.knn(cells, include_self=True)
    return scoring.exclude_score_matches(scoring.scores_rater_mean(nb, cells), cells).select(
        "user_id", "item_id", "score"
    )


def top_n_items_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's five best unseen movies, without titles."""
    return rec.top_recommendations(_cells(spark, folder))


# Recommendations ---------------------------------------------------------------


def recommend_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Default top-5 for every prepared user, written as the recommendations table."""
    recs = rec.recommend(_cells(spark, folder), tables.movies(spark, folder))
    return sinks.write_table(recs, config.run_path(spark, "recommendations"))


def recommend_requested_users(spark: SparkSession, folder: str) -> DataFrame:
    """Default top-5 for requested users; unknown requested users are written alongside."""
    cells = _cells(spark, folder)
    targets = _targets(spark, folder)
    base = config.run_path(spark, "requested")
    sinks.write_table(rec.unknown_users(targets, cells), base + "/unknown_users")
    recs = rec.recommend(cells, tables.movies(spark, folder), targets=targets)
    return sinks.write_table(recs, base + "/recommendations")


def unknown_requested_users(spark: SparkSession, folder: str) -> DataFrame:
    """Requested users with no cell left after preparation."""
    return rec.unknown_users(_targets(spark, folder), _cells(spark, folder))


def recommend_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy single-user variant for all users: self as neighbour, score-equals-id seen filter."""
    return rec.recommend(_cells(spark, folder), tables.movies(spark, folder), preset="unfiltered")


def rerank_seen_with_self(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy in-memory variant: the user's non-zero movies re-ranked by a zero-filled mean."""
    return rec.recommend(_cells(spark, folder), tables.movies(spark, folder), preset="seen_with_self")


def rerank_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy Spark variant, repaired: the user's positive movies re-ranked by a zero-filled mean."""
    return rec.recommend(_cells(spark, folder), tables.movies(spark, folder), preset="seen")


def recommend_with_manhattan(spark: SparkSession, folder: str) -> DataFrame:
    """Default suggestions with neighbours chosen by city-block distance."""
    return rec.recommend(_cells(spark, folder), tables.movies(spark, folder), metric=MANHATTAN)


def recommendation_title_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered title list per requested user; empty when nothing can be suggested."""
    cells = _cells(spark, folder)
    targets = _targets(spark, folder)
    recs = rec.recommend(cells, tables.movies(spark, folder), targets=targets)
    return catalogue.title_lists(recs, targets)


def all_user_title_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered title list per prepared user; empty when nothing can be suggested."""
    cells = _cells(spark, folder)
    recs = rec.recommend(cells, tables.movies(spark, folder))
    return catalogue.title_lists(recs, cells.select("user_id").distinct())


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many users each movie is suggested to by the default job."""
    top = rec.top_recommendations(_cells(spark, folder))
    return top.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users"))


def export_recommendations_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the default recommendations as CSV with a header and read the folder back."""
    recs = rec.recommend(_cells(spark, folder), tables.movies(spark, folder))
    path = config.run_path(spark, "recommendations_csv")
    sinks.export_csv(recs, path)
    return sinks.read_csv(spark, path, recs.schema)


def recommend_with_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Default top-5 over stored ratings and valid uploaded ones, with titles of the merged catalogue."""
    uploaded = ingest_rating_uploads(spark, folder).select("user_id", "item_id", "rating")
    cells = config.checkpoint(prepare.prepare_cells(tables.ratings(spark, folder).unionByName(uploaded)))
    recs = rec.recommend(cells, merge_catalogue_uploads(spark, folder))
    return sinks.write_table(recs, config.run_path(spark, "recommendations_with_uploads"))


def recommend_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Top-5 for users with too few ratings to be prepared, from the prepared users nearest to them."""
    return rec.recommend_new_users(tables.ratings(spark, folder), tables.movies(spark, folder))


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbours behind every default recommendation and what they gave the movie."""
    return rec.explain_recommendations(_cells(spark, folder))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten movies rated most alike by the same users, for every movie."""
    return rec.similar_items(_cells(spark, folder), tables.movies(spark, folder))


# Catalogue and quality -----------------------------------------------------------


def catalogue_title_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """One title per catalogue id: the smallest by code-point order, as stored."""
    return catalogue.catalogue_title_per_item(tables.movies(spark, folder))


def catalogue_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue ids listed more than once, with their number of distinct titles."""
    return catalogue.catalogue_duplicates(tables.movies(spark, folder))


def ratings_missing_from_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movie ids the catalogue lacks, with their raw row counts."""
    return catalogue.ratings_missing_from_catalogue(
        tables.ratings(spark, folder, ("item_id",)), tables.movies(spark, folder, ("item_id",))
    )


def unify_duplicate_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The one id of each listed movie, with ratings counted by listed id; ratings are written under these ids."""
    ids = sinks.write_table(
        duplicates.movie_ids(tables.movies(spark, folder)), config.run_path(spark, "movie_ids")
    )
    ratings = tables.ratings(spark, folder, RATINGS_ALL)
    sinks.write_table(duplicates.under_one_id(ratings, ids), config.run_path(spark, "ratings_under_one_id"))
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return ids.join(counts, "item_id", "left").select("item_id", "movie_id", F.coalesce("n", F.lit(0)).alias("n_ratings"))


def rating_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """User and movie pairs rated with different usable values, which the cell mean blends."""
    return quality.rating_conflicts(tables.ratings(spark, folder))


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unusable rating rows with a reason; passing rows go to a clean table."""
    clean, bad = quality.validate_ratings(tables.ratings(spark, folder, RATINGS_ALL))
    base = config.run_path(spark, "validated_ratings")
    sinks.write_table(clean, base + "/clean")
    return sinks.write_table(bad, base + "/quarantine")


# Uploads ----------------------------------------------------------------------------


def ingest_rating_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ratings uploads; quarantine bad lines and append good ones to the ratings store.

    The store is keyed by (file_id, line_no) and lives at a stable path for
    this input, so a rerun after a stop appends no line twice.
    """
    valid, bad = uploads.ingest_rating_lines(tables.upload_lines(spark, folder))
    sinks.append_new(bad, config.store_path(spark, "rating_upload_quarantine", folder), ["file_id", "line_no"])
    return sinks.append_new(valid, config.store_path(spark, "rating_upload_store", folder), ["file_id", "line_no"])


def ingest_movie_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse movie uploads with CSV quoting; bad lines go to a quarantine store."""
    valid, bad = uploads.ingest_movie_lines(tables.upload_lines(spark, folder))
    sinks.append_new(bad, config.store_path(spark, "movie_upload_quarantine", folder), ["file_id", "line_no"])
    return valid


def merge_catalogue_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert valid uploaded movie lines into the catalogue and write the merged table."""
    valid, _ = uploads.ingest_movie_lines(tables.upload_lines(spark, folder))
    merged = catalogue.merge_catalogue(tables.movies(spark, folder, ("item_id", "title", "genres")), valid)
    return sinks.write_table(merged, config.run_path(spark, "merged_catalogue"))


def csv_scan_projected_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Loose positional read of ratings uploads: first three fields, the rest ignored."""
    return uploads.scan_ratings_by_position(tables.upload_lines(spark, folder))


def load_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write stored and uploaded ratings as a folder of CSV files and load it, with bad lines kept apart.

    ``file_id`` is null for stored ratings.
    """
    path = config.run_path(spark, "rating_files")
    rating_files.write_rating_files(tables.ratings(spark, folder), tables.upload_lines(spark, folder), path)
    loaded = rating_files.read_rating_files(spark, path)
    file_id = F.regexp_extract("file", "/file_id=([0-9-]+)/", 1).try_cast("bigint").alias("file_id")
    return loaded.select(file_id, "user_id", "item_id", "rating", "bad_line")


def upload_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: kind, re-upload flag and header, blank, valid and invalid lines."""
    return uploads.upload_validation_report(tables.upload_lines(spark, folder))


def upload_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each line of hand-edited ratings files is the header, blank, valid or invalid."""
    return uploads.line_outcomes(tables.read_table(spark, folder, "edited_upload_lines"))


# Evaluation, approximation and factorisation ------------------------------------


def knn_rating_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest cell held out and predicted from the neighbours' cells."""
    return evaluation.prediction_error(prepare.prepare_cells_with_time(tables.ratings(spark, folder, RATINGS_ALL)))


def holdout_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of users whose held-out latest movie is among their five suggestions."""
    return evaluation.hit_rate(prepare.prepare_cells_with_time(tables.ratings(spark, folder, RATINGS_ALL)))


def backtest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Per past year, how the default recommender and plain popularity foretold what users rated next."""
    return backtest.backtest(tables.ratings(spark, folder, ("user_id", "item_id", "rating", "received_at")))


def compare_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction error of each user's latest cell by distance function and number of neighbours."""
    return evaluation.compare_distances(prepare.prepare_cells_with_time(tables.ratings(spark, folder, RATINGS_ALL)))


def approx_item_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++), a cheap popularity measure."""
    return approx.approx_item_distinct_raters(tables.ratings(spark, folder, ("user_id", "item_id")))


def approx_popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Movies holding more than 0.45% of all rating rows: the hot items to split."""
    return approx.popular_items(tables.ratings(spark, folder, ("item_id",)))


def factorised_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Low-rank factors of the prepared cells: each user's five unseen movies with the highest predicted rating."""
    return factorisation.factorised_recommendations(_cells(spark, folder))


def recommend_requested_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each request from only the ratings received by its request time."""
    return as_of.recommend_as_of(
        tables.ratings(spark, folder, RATINGS_ALL), tables.movies(spark, folder), tables.rating_requests(spark, folder)
    )


def recommend_requested_as_of_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each request from the ratings received before its day began; one search per user and day."""
    return as_of.recommend_as_of_day(
        tables.ratings(spark, folder, RATINGS_ALL), tables.movies(spark, folder), tables.rating_requests(spark, folder)
    ).select("request_id", "rank", "item_id", "score", "title")


def co_rating_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, the size of its share of the co-rating join and how it would be split."""
    return similarity.co_rating_load(_cells(spark, folder))
