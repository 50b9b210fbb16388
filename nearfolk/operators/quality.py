"""Data-quality reports over raw ratings and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.functions.columns import clean_rating
from nearfolk.operators.prepare import DEFAULT_SUPPORT

# The star scale of a usable rating.
MIN_STARS = 0.5
MAX_STARS = 5.0


def rating_problem(rating_col: str = "rating", item_col: str = "item_id") -> F.Column:
    """First failing check of a rating row, or null when it passes."""
    r = F.col(rating_col)
    return (
        F.when(F.col(item_col).isNull(), "null_item")
        .when(r.isNull(), "null_rating")
        .when(F.isnan(r), "nan_rating")
        .when((r < MIN_STARS) | (r > MAX_STARS), "out_of_range")
    )


def validate_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: passing rows unchanged, failing rows with a ``reason``."""
    tagged = ratings.withColumn("reason", rating_problem())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def rating_conflicts(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs rated with at least two different usable values."""
    r = clean_rating("rating")
    return (
        ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .select("user_id", "item_id", r.alias("rating"))
        .where(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.avg("rating").alias("mean_rating"),
        )
        .where(F.col("min_rating") < F.col("max_rating"))
    )


def preparation_summary(
    ratings: DataFrame, item_more_than: int = DEFAULT_SUPPORT, user_more_than: int = DEFAULT_SUPPORT
) -> DataFrame:
    """One row counting what the support filters and cell building keep.

    Computed in one final aggregate over the (user, item) pre-aggregate with
    keep-flags joined in, so raw rows are scanned once.
    """
    r = clean_rating("rating")
    rollup = ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(r).alias("n_ratings")
    )
    ids = rollup.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    items = (
        ids.groupBy("item_id").agg(F.sum("n_rows").alias("n")).where(F.col("n") > item_more_than)
        .select("item_id", F.lit(True).alias("_item_ok"))
    )
    after_items = ids.join(items, "item_id", "left_semi")
    users = (
        after_items.groupBy("user_id").agg(F.sum("n_rows").alias("n")).where(F.col("n") > user_more_than)
        .select("user_id", F.lit(True).alias("_user_ok"))
    )
    flagged = rollup.join(items, "item_id", "left").join(users, "user_id", "left")
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    item_ok = has_ids & F.coalesce(F.col("_item_ok"), F.lit(False))
    kept = item_ok & F.coalesce(F.col("_user_ok"), F.lit(False))
    cell = kept & (F.col("n_ratings") > 0)
    return flagged.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.when(has_ids, F.col("n_rows"))), F.lit(0)).cast("long").alias("rows_with_ids"),
        F.coalesce(F.sum(F.when(item_ok, F.col("n_rows"))), F.lit(0)).cast("long").alias("rows_after_items"),
        F.coalesce(F.sum(F.when(kept, F.col("n_rows"))), F.lit(0)).cast("long").alias("rows_after_users"),
        F.count(F.when(cell, 1)).alias("cells"),
        F.countDistinct(F.when(cell, F.col("user_id"))).alias("users"),
        F.countDistinct(F.when(cell, F.col("item_id"))).alias("items"),
    )
