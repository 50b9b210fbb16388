"""Cheap popularity measures for sizing the pairwise work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-rater sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_item_distinct_raters(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(item_id, n_raters)``: estimated distinct users with a row for each item."""
    return (
        ratings.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("n_raters"))
    )


def popular_items(ratings: DataFrame, share: float = 0.0045) -> DataFrame:
    """``(item_id, n_rows)`` of items holding more than ``share`` of all rows with an item.

    Counts are exact: the per-item count is one map-side combined aggregate
    whose size is the number of distinct items, which makes the hot-item list
    as cheap as an approximate sketch while never mis-classifying an item.
    These are the items whose co-rating work must be split.
    """
    counts = ratings.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    return counts.where(F.col("n_rows") > F.lit(share * total))
