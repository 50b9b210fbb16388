"""Partial aggregates of micro-batches, and how they add up.

``*_part`` aggregates the rows of one batch and ``merge_*`` sums parts up, so a
batch costs one pass over its own rows and the result does not depend on how
rows were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from nearfolk.functions.columns import clean_rating, utc_day

ITEM_SUPPORT_STATE = StructType([StructField("item_id", LongType()), StructField("n", LongType())])

DAY_USER_STATE = StructType(
    [StructField("day", DateType()), StructField("user_id", LongType()), StructField("n", LongType())]
)

ROLLUP_STATE = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("n_rows", LongType()),
        StructField("rating_sum", DoubleType()),
        StructField("n_ratings", LongType()),
    ]
)


def item_support_part(batch: DataFrame) -> DataFrame:
    """The batch's raw rows per item."""
    return batch.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def merge_item_support(parts: DataFrame) -> DataFrame:
    return parts.groupBy("item_id").agg(F.sum("n").alias("n"))


def day_user_part(batch: DataFrame) -> DataFrame:
    """The batch's rows per (rating day, user); rows without a rating time are left out."""
    rated = batch.where(F.col("rated_at").isNotNull())
    return rated.groupBy(utc_day("rated_at").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))


def merge_day_users(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "user_id").agg(F.sum("n").alias("n"))


def rollup_part(batch: DataFrame) -> DataFrame:
    """The batch's rows, sum and count of usable ratings per (user, item)."""
    r = clean_rating("rating")
    return (
        batch.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(r).alias("rating_sum"), F.count(r).alias("n_ratings"))
    )


def merge_rollup(parts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_rows", "rating_sum", "n_ratings")]
    return parts.groupBy("user_id", "item_id").agg(*sums)


def daily_counts(state: DataFrame) -> DataFrame:
    """``(day, n_rows, n_users)`` from the (day, user) state."""
    state = merge_day_users(state)
    return state.groupBy("day").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_users"))


def cells_table(state: DataFrame) -> DataFrame:
    """``(user_id, item_id, rating, n_ratings)`` from the (user, item) state."""
    return merge_rollup(state).where(F.col("n_ratings") > 0).select(
        "user_id", "item_id", (F.col("rating_sum") / F.col("n_ratings")).alias("rating"), "n_ratings"
    )
