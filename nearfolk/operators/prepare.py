"""Support filters and rating cells.

Raw ratings are first collapsed per (user, item) into a pre-aggregate that keeps
the raw row count next to the sum and count of usable ratings.  Support counts
are sums of those row counts, so the item and user thresholds never shuffle raw
rows by a single hot key (a kiosk account may own a large share of all rows):
the only shuffle of raw rows is keyed by the (user, item) pair and is combined
map-side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from nearfolk.functions.columns import clean_rating

DEFAULT_SUPPORT = 10
#: Values of a wide matrix that a task holds at a time.
MATRIX_VALUES = 1 << 23


def with_ids(ratings: DataFrame) -> DataFrame:
    """Rating rows whose user and item ids are both present."""
    return ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def pair_rollup(ratings: DataFrame, with_time: bool = False) -> DataFrame:
    """Per (user, item): raw rows, and sum and count of non-null, non-NaN ratings.

    With ``with_time`` the latest non-null ``rated_at`` of the pair is kept as
    ``last_rated_at``.
    """
    r = clean_rating("rating")
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.sum(r).alias("rating_sum"), F.count(r).alias("n_ratings")]
    if with_time:
        aggs.append(F.max("rated_at").alias("last_rated_at"))
    return with_ids(ratings).groupBy("user_id", "item_id").agg(*aggs)


def item_rating_counts(ratings: DataFrame) -> DataFrame:
    """Raw rows per non-null item id, whatever the rating: ``(item_id, n)``."""
    return (
        ratings.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """Raw rows per user id, null items and ratings included: ``(user_id, n)``."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def _popular_item_ids(rollup: DataFrame, more_than: int) -> DataFrame:
    return (
        rollup.groupBy("item_id")
        .agg(F.sum("n_rows").alias("n"))
        .where(F.col("n") > more_than)
        .select("item_id")
    )


def user_support_after_item_filter(
    ratings: DataFrame, item_more_than: int = DEFAULT_SUPPORT, user_more_than: int = DEFAULT_SUPPORT
) -> DataFrame:
    """Each user's row count among rows of popular items, and whether it passes.

    Output ``(user_id, n, kept)``; only users with at least one such row appear.
    """
    rollup = pair_rollup(ratings)
    kept_rows = rollup.join(_popular_item_ids(rollup, item_more_than), "item_id", "left_semi")
    return (
        kept_rows.groupBy("user_id")
        .agg(F.sum("n_rows").alias("n"))
        .withColumn("kept", F.col("n") > user_more_than)
    )


def supported_rollup(
    ratings: DataFrame, item_more_than: int = DEFAULT_SUPPORT, user_more_than: int = DEFAULT_SUPPORT
) -> DataFrame:
    """The (user, item) pre-aggregate restricted to popular items, then active users.

    One pass each, items first: an item may end with fewer rows than its
    threshold after the user filter and is still kept.
    """
    return supported_rollup_from(pair_rollup(ratings), item_more_than, user_more_than)


def supported_rollup_from(
    rollup: DataFrame, item_more_than: int = DEFAULT_SUPPORT, user_more_than: int = DEFAULT_SUPPORT
) -> DataFrame:
    """Apply the item, then user, support filters to an existing (user, item) pre-aggregate."""
    after_items = rollup.join(_popular_item_ids(rollup, item_more_than), "item_id", "left_semi")
    active = (
        after_items.groupBy("user_id")
        .agg(F.sum("n_rows").alias("n"))
        .where(F.col("n") > user_more_than)
        .select("user_id")
    )
    return after_items.join(active, "user_id", "left_semi")


def cells_from_rollup(rollup: DataFrame) -> DataFrame:
    """Mean cell per (user, item) with at least one usable rating."""
    return rollup.where(F.col("n_ratings") > 0).select(
        "user_id",
        "item_id",
        (F.col("rating_sum") / F.col("n_ratings")).alias("rating"),
    )


def prepare_cells(
    ratings: DataFrame, item_more_than: int = DEFAULT_SUPPORT, user_more_than: int = DEFAULT_SUPPORT
) -> DataFrame:
    """Ratings -> cells ``(user_id, item_id, rating)``, unique on the ids.

    Drops rows with a null id, keeps rows of items with more than
    ``item_more_than`` rows, then rows of users with more than
    ``user_more_than`` remaining rows (repeats, null and NaN ratings all count),
    and averages the usable ratings of each (user, item).  Ratings outside the
    star scale are averaged as given.
    """
    return cells_from_rollup(supported_rollup(ratings, item_more_than, user_more_than))


def prepare_cells_with_time(
    ratings: DataFrame, item_more_than: int = DEFAULT_SUPPORT, user_more_than: int = DEFAULT_SUPPORT
) -> DataFrame:
    """Prepared cells with ``last_rated_at``, the latest non-null rating time of each cell."""
    kept = supported_rollup_from(pair_rollup(ratings, with_time=True), item_more_than, user_more_than)
    return kept.where(F.col("n_ratings") > 0).select(
        "user_id", "item_id", (F.col("rating_sum") / F.col("n_ratings")).alias("rating"), "last_rated_at"
    )


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Mean cell per (user, item) with no support filtering."""
    return cells_from_rollup(pair_rollup(ratings))


def filter_popular_items(ratings: DataFrame, more_than: int = DEFAULT_SUPPORT) -> DataFrame:
    """Raw rating rows, unchanged, of items with more than ``more_than`` rows."""
    popular = item_rating_counts(ratings).where(F.col("n") > more_than).select("item_id")
    return ratings.join(popular, "item_id", "left_semi").select(*ratings.columns)


def filter_active_users(
    ratings: DataFrame, item_more_than: int = DEFAULT_SUPPORT, user_more_than: int = DEFAULT_SUPPORT
) -> DataFrame:
    """Raw rows after the item filter, of users with more than ``user_more_than`` of them."""
    active = (
        user_support_after_item_filter(ratings, item_more_than, user_more_than)
        .where("kept")
        .select("user_id")
    )
    return filter_popular_items(ratings, item_more_than).join(active, "user_id", "left_semi").select(
        *ratings.columns
    )


def seen_items(cells: DataFrame) -> DataFrame:
    """(user_id, item_id) of every cell, whatever its value."""
    return cells.select("user_id", "item_id")


def user_rating_vectors(cells: DataFrame) -> DataFrame:
    """One sparse vector per user: ``(user_id, ratings map<item_id, rating>)``.

    Map size is bounded by the catalogue, which is the natural width of a
    user's vector.
    """
    return cells.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("item_id", "rating"))).alias("ratings")
    )


def rating_matrix(cells: DataFrame, item_ids: list[int], zero_fill: bool = False) -> DataFrame:
    """Wide user x item export of the cells, one column per listed item id.

    The item list must be given explicitly: the width of the result is a
    decision of the caller, not of the data.  Gaps are null, or 0 with
    ``zero_fill``.  Users are shuffled with the items they rated only, and
    their rows are filled in a few at a time.
    """
    wanted = np.array(sorted(set(item_ids)), np.int64)
    columns = np.searchsorted(wanted, item_ids)
    user = cells.schema["user_id"]
    schema = StructType([user, *(StructField(str(item), DoubleType()) for item in item_ids)])
    names, users_at_once = schema.names, max(1, MATRIX_VALUES // max(1, len(item_ids)))

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), users_at_once):
                batch = whole.slice(at, users_at_once)
                items, ratings = (batch[name].flatten().to_numpy() for name in ("items", "ratings"))
                row = np.repeat(np.arange(len(batch)), batch["items"].value_lengths().to_numpy())
                column = np.searchsorted(wanted, items)
                listed = column < len(wanted)
                listed[listed] = wanted[column[listed]] == items[listed]
                row, column, given = row[listed], column[listed], ratings[listed]
                order = np.argsort(column, kind="stable")
                row, column, given = row[order], column[order], given[order]
                # Most items have no rating by any of a few users; they share one column.
                nothing = pa.array(np.zeros(len(batch)), mask=None if zero_fill else np.ones(len(batch), bool))
                filled = [nothing] * len(wanted)
                rated, begin = np.unique(column, return_index=True)
                for item, start, end in zip(rated, begin, [*begin[1:], len(column)]):
                    values, gap = np.zeros(len(batch)), np.ones(len(batch), bool)
                    values[row[start:end]] = np.nan_to_num(given[start:end], posinf=np.inf, neginf=-np.inf) if zero_fill else given[start:end]
                    gap[row[start:end]] = False
                    filled[item] = pa.array(values, mask=None if zero_fill else gap)
                yield pa.record_batch([batch["user_id"], *(filled[i] for i in columns)], names)

    rated = F.collect_list(F.struct("item_id", "rating")).alias("rated")
    lists = cells.groupBy("user_id").agg(rated).select(
        "user_id", F.col("rated.item_id").cast("array<long>").alias("items"), F.col("rated.rating").alias("ratings")
    )
    return lists.mapInArrow(widen, schema)


def support_fixed_point(ratings: DataFrame, more_than: int = DEFAULT_SUPPORT) -> DataFrame:
    """Raw rows of the largest set in which every item and user has > ``more_than`` rows.

    Alternately removes items, then users, at or below the threshold until a
    round removes nothing, however many rounds that takes.  Each round works on
    the small (user, item) pre-aggregate, which is checkpointed so that lineage
    stays flat; the raw rows are joined back once at the end.
    """
    from nearfolk.config import checkpoint

    rollup = checkpoint(pair_rollup(ratings).select("user_id", "item_id", "n_rows"))
    before, total = None, -1
    while total != before:
        items = (
            rollup.groupBy("item_id").agg(F.sum("n_rows").alias("n")).where(F.col("n") > more_than).select("item_id")
        )
        step = rollup.join(items, "item_id", "left_semi")
        users = (
            step.groupBy("user_id").agg(F.sum("n_rows").alias("n")).where(F.col("n") > more_than).select("user_id")
        )
        rollup = checkpoint(step.join(users, "user_id", "left_semi"))
        before, total = total, rollup.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    keys = rollup.select("user_id", "item_id")
    return with_ids(ratings).join(keys, ["user_id", "item_id"], "left_semi").select(*ratings.columns)
