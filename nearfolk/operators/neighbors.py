"""Nearest-neighbour selection.

Distances that follow from sums and maxima over items are searched by blocks of users (see
:mod:`nearfolk.operators.blocks`); any other aggregate takes a table of all
pairs that share an item.  Distances equal to ``TIE_DECIMALS`` places tie and
ties go to the lower neighbour id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.config import checkpoint
from nearfolk.functions.metrics import EUCLIDEAN, OVERLAP, Metric, resolve
from nearfolk.operators.blocks import STRANGER_DISTANCE, nearest_by_blocks, pairs_by_blocks, top_k_neighbors
from nearfolk.operators.similarity import user_distances
from nearfolk.operators.skew import DEFAULT_MAX_ROWS_PER_SPLIT

DEFAULT_K = 10


def knn(
    cells: DataFrame,
    k: int = DEFAULT_K,
    metric: str | Metric = EUCLIDEAN,
    include_self: bool = False,
    targets: DataFrame | None = None,
    max_raters_per_split: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
    among: DataFrame | None = None,
) -> DataFrame:
    """Up to ``k`` nearest users sharing a co-rated item.

    Output ``(user_id, rank, neighbor_id, distance, n_common)``.  With
    ``include_self`` the user competes as its own neighbour (at distance 0 for
    the Euclidean metric).  With ``targets`` only their neighbours are searched,
    and with ``among`` as well only among those users.  Users without any
    co-rater give no rows.
    """
    metric = resolve(metric)
    if metric.totals:
        nearest = nearest_by_blocks(cells, k, metric, include_self, targets=targets, among=among)
    else:
        nearest = top_k_neighbors(user_distances(cells, metric, targets, include_self, max_raters_per_split, among), k)
    return nearest.select("user_id", "rank", "neighbor_id", "distance", "n_common")


def knn_no_overlap_first(
    cells: DataFrame,
    k: int = DEFAULT_K,
    include_self: bool = False,
    metric: str | Metric = EUCLIDEAN,
    max_raters_per_split: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
) -> DataFrame:
    """``k`` smallest distances where users sharing nothing count as distance -1.

    Strangers therefore rank first, lowest id first, and the search for a user
    ends with the ``k``-th of them.  With ``include_self`` the user itself
    competes: at distance 0 when it has a positive cell, else as a stranger at -1.
    """
    metric = resolve(metric)
    nearest = nearest_by_blocks(cells, k, metric if metric.totals else EUCLIDEAN, include_self, strangers=True)
    if not metric.totals:
        strangers = checkpoint(nearest.where(F.col("distance") == STRANGER_DISTANCE).drop("rank"))
        settled = strangers.groupBy("user_id").count().where(F.col("count") == k)
        short = cells.select("user_id").distinct().join(settled, "user_id", "left_anti")
        pairs = user_distances(cells, metric, short, include_self, max_raters_per_split)
        nearest = top_k_neighbors(pairs.unionByName(strangers), k)
    return nearest.select("user_id", "rank", "neighbor_id", "distance")


def no_overlap_pairs(cells: DataFrame) -> DataFrame:
    """Every ordered pair of distinct users sharing no co-rated item, at distance -1."""
    pairs = pairs_by_blocks(cells, OVERLAP, include_self=False, strangers=True)
    return pairs.select("user_id", "neighbor_id", F.lit(STRANGER_DISTANCE).alias("distance"))


def neighbor_id_lists(neighbors: DataFrame) -> DataFrame:
    """``(user_id, neighbor_ids)`` nearest first; at most ``k`` ids per user."""
    return neighbors.groupBy("user_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "neighbor_id"))), lambda s: s["neighbor_id"]
        ).alias("neighbor_ids")
    )


def mutual_neighbors(neighbors: DataFrame) -> DataFrame:
    """Unordered pairs ``(user_a < user_b)`` each in the other's neighbour list."""
    a = neighbors.where(F.col("user_id") < F.col("neighbor_id")).select(
        F.col("user_id").alias("user_a"), F.col("neighbor_id").alias("user_b"), "distance"
    )
    b = neighbors.where(F.col("user_id") > F.col("neighbor_id")).select(
        F.col("neighbor_id").alias("user_a"), F.col("user_id").alias("user_b")
    )
    return a.join(b, ["user_a", "user_b"], "left_semi")
