"""Catalogue lookups: one title per item, and titles attached to ranked items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def catalogue_title_per_item(movies: DataFrame) -> DataFrame:
    """``(item_id, title)``: the smallest title of each id by code-point order, as stored."""
    return movies.groupBy("item_id").agg(F.min("title").alias("title"))


def titles_ranked(top: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach the smallest catalogue title to each ranked row; unlisted items get null."""
    return top.join(catalogue_title_per_item(movies), "item_id", "left")


def titles_catalogue_order(top: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per catalogue row of each kept item, positioned by (item_id, title).

    Items missing from the catalogue vanish and ids listed twice repeat, as a
    lookup that walks the catalogue would do.
    """
    rows = top.select("user_id", "item_id", "score").join(movies.select("item_id", "title"), "item_id")
    w = Window.partitionBy("user_id").orderBy("item_id", "title")
    return rows.withColumn("position", F.row_number().over(w)).select(
        "user_id", "position", "item_id", "score", "title"
    )


def title_lists(recs: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_id, titles)`` in rank order for every listed user; empty when it has none.

    Null titles stay as null elements.  Each list holds at most the top-N rows
    of one user.
    """
    lists = recs.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "title"))), lambda s: s["title"]).alias("titles")
    )
    return users.select("user_id").distinct().join(lists, "user_id", "left").select(
        "user_id", F.coalesce(F.col("titles"), F.array().cast("array<string>")).alias("titles")
    )


def catalogue_duplicates(movies: DataFrame) -> DataFrame:
    """Ids listed more than once: row count and distinct titles compared exactly."""
    return (
        movies.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("title").alias("n_titles"))
        .where(F.col("n_rows") > 1)
    )


def ratings_missing_from_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated ids absent from the catalogue, with their raw row counts."""
    counts = ratings.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(movies.select("item_id"), "item_id", "left_anti")


def merge_catalogue(movies: DataFrame, uploaded: DataFrame) -> DataFrame:
    """One current row per item id from the catalogue and valid uploaded movie rows.

    An uploaded id takes its latest upload row (highest file_id, line_no) with
    ``source='upload'``; other ids keep the catalogue row with the smallest
    title, ties by the smallest genres with null first, ``source='catalogue'``.
    """
    latest = uploaded.groupBy("item_id").agg(
        F.max_by(F.struct("title", "genres"), F.struct("file_id", "line_no")).alias("_v")
    )
    from_uploads = latest.select("item_id", "_v.title", "_v.genres", F.lit("upload").alias("source"))
    listed = movies.groupBy("item_id").agg(F.min(F.struct("title", "genres")).alias("_v"))
    from_catalogue = listed.join(latest.select("item_id"), "item_id", "left_anti").select(
        "item_id", "_v.title", "_v.genres", F.lit("catalogue").alias("source")
    )
    return from_uploads.unionByName(from_catalogue)
