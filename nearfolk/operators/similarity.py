"""Pairwise user similarity over co-rated items.

Two users co-rate an item when both of their cells for it exceed 0.  The
pairwise job is a self-join of the positive cells on ``item_id`` followed by
one aggregate per pair, so the distance, the overlap size and any custom
metric are native aggregates with map-side combining.  The join output is the
sum over items of (raters)^2 rows; hot items are split (see
:mod:`nearfolk.operators.skew`) so that no task carries one item's full square.

For all users the symmetric work is done once: the join keeps
``user_id < neighbor_id`` and the result is mirrored.  For a table of target
users, targets are restricted on the left side before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.functions.metrics import EUCLIDEAN, OVERLAP, Metric, resolve
from nearfolk.operators.blocks import pairs_by_blocks
from nearfolk.operators.skew import DEFAULT_MAX_ROWS_PER_SPLIT, split_join


def positive_cells(cells: DataFrame) -> DataFrame:
    """Cells that take part in co-rating: value above 0."""
    return cells.where(F.col("rating") > 0).select("user_id", "item_id", "rating")


def _sides(cells: DataFrame, targets: DataFrame | None, among: DataFrame | None = None):
    pos = positive_cells(cells)
    left = pos.withColumnRenamed("rating", "rating_a")
    if targets is not None:
        left = left.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    right = pos.select(
        F.col("item_id"), F.col("user_id").alias("neighbor_id"), F.col("rating").alias("rating_b")
    )
    if among is not None:
        others = among.select(F.col("user_id").alias("neighbor_id")).distinct()
        right = right.join(others, "neighbor_id", "left_semi")
    return left, right


def co_rated_items(
    cells: DataFrame,
    targets: DataFrame | None = None,
    max_raters_per_split: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
) -> DataFrame:
    """Every ordered pair (self pairs included) aligned on items both rated above 0.

    Output ``(user_id, neighbor_id, item_id, rating_a, rating_b)``.
    """
    left, right = _sides(cells, targets)
    out = split_join(
        left, right, "item_id", "user_id", "neighbor_id", max_raters_per_split, max_raters_per_split,
        same_sides=targets is None,
    )
    return out.select("user_id", "neighbor_id", "item_id", "rating_a", "rating_b")


def user_distances(
    cells: DataFrame,
    metric: str | Metric = EUCLIDEAN,
    targets: DataFrame | None = None,
    include_self: bool = True,
    max_raters_per_split: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
    among: DataFrame | None = None,
) -> DataFrame:
    """Distance and overlap of every ordered pair sharing a co-rated item.

    Output ``(user_id, neighbor_id, n_common, distance)``.  The distance is the
    metric over co-rated items and is not normalised by ``n_common``.  Self
    pairs (distance from a user's cells to themselves) are included unless
    ``include_self`` is false.  With ``targets`` only pairs whose ``user_id``
    is a target are produced; neighbours range over all users, or over those
    ``among`` lists.
    """
    m = resolve(metric)
    if m.totals and targets is None and among is None:
        return pairs_by_blocks(positive_cells(cells), m, include_self)
    left, right = _sides(cells, targets, among)
    a, b = F.col("rating_a"), F.col("rating_b")
    if targets is not None:
        cond = None if include_self else F.col("user_id") != F.col("neighbor_id")
        joined = split_join(
            left, right, "item_id", "user_id", "neighbor_id", max_raters_per_split, max_raters_per_split, cond
        )
        return joined.groupBy("user_id", "neighbor_id").agg(
            F.count(F.lit(1)).alias("n_common"), m.distance(a, b).alias("distance")
        )

    joined = split_join(
        left,
        right,
        "item_id",
        "user_id",
        "neighbor_id",
        max_raters_per_split,
        max_raters_per_split,
        F.col("user_id") < F.col("neighbor_id"),
        same_sides=True,
    )
    half = joined.groupBy("user_id", "neighbor_id").agg(
        F.count(F.lit(1)).alias("n_common"), m.distance(a, b).alias("distance")
    )
    # Mirror in one pass: a union would evaluate the pair aggregate twice.
    both = F.array(
        F.struct(F.col("user_id"), F.col("neighbor_id"), F.col("n_common"), F.col("distance")),
        F.struct(
            F.col("neighbor_id").alias("user_id"),
            F.col("user_id").alias("neighbor_id"),
            F.col("n_common"),
            F.col("distance"),
        ),
    )
    out = half.select(F.explode(both).alias("_p")).select("_p.*")
    if include_self:
        own = left.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n_common"), m.distance(a, a).alias("distance")
        )
        out = out.unionByName(own.select("user_id", F.col("user_id").alias("neighbor_id"), "n_common", "distance"))
    return out


def overlap_counts(cells: DataFrame) -> DataFrame:
    """Co-rated item count of every ordered pair sharing one, self pairs included."""
    return pairs_by_blocks(positive_cells(cells), OVERLAP).select("user_id", "neighbor_id", "n_common")


def co_rating_load(
    cells: DataFrame, max_raters_per_split: int | None = DEFAULT_MAX_ROWS_PER_SPLIT
) -> DataFrame:
    """Per item: positive raters, ordered pair rows it adds to the co-rating join, and split buckets.

    Output ``(item_id, raters, pair_rows, buckets)``; ``buckets`` is how many
    pieces each side of a hot item is cut into (1 for items that are not split).
    """
    m = max_raters_per_split or (1 << 62)
    counts = positive_cells(cells).groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    return counts.select(
        "item_id",
        "raters",
        (F.col("raters") * F.col("raters")).alias("pair_rows"),
        F.greatest(F.lit(1), F.ceil(F.col("raters") / F.lit(m))).cast("int").alias("buckets"),
    )
