"""Scoring candidate items from the chosen neighbours' cells, and top-N.

Users are dealt to parts, and each part gets the list of cells of every user it
needs once, however many of its users chose that neighbour.  A task then adds up
its users' scores in numpy and hands on the scored items alone, or only each
user's best ones, so that the neighbours' single ratings are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfolk.config import checkpoint
from nearfolk.functions.columns import TIE_DECIMALS, tie_key
from nearfolk.operators.skew import DEFAULT_MAX_ROWS_PER_SPLIT, split_join

DEFAULT_N = 5
SCORES = "user_id long, item_id long, score double, n_raters long"


def neighbor_ratings(
    neighbors: DataFrame,
    cells: DataFrame,
    max_rows_per_split: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
    of_items: DataFrame | None = None,
) -> DataFrame:
    """Every cell of each user's chosen neighbours: ``(user_id, neighbor_id, item_id, rating)``.

    With ``of_items``, distinct ``(user_id, item_id)``, only what they gave these items.
    """
    nb = neighbors.select("user_id", "neighbor_id")
    nc = cells.select(F.col("user_id").alias("neighbor_id"), "item_id", "rating")
    if of_items is None:
        out = split_join(nb, nc, "neighbor_id", "user_id", "item_id", max_rows_per_split, max_rows_per_split)
    else:
        out = nb.join(of_items.select("user_id", "item_id"), "user_id").join(nc, ["neighbor_id", "item_id"])
    return out.select("user_id", "neighbor_id", "item_id", "rating")


def scoring_of(rule: str, n: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function that scores the items of a part's users by a rule of :func:`scores_by_parts`."""
    # Plain values and numpy only, so that executors need not import this package.
    decimals, at_once = TIE_DECIMALS, 1 << 20
    names = ("user_id", "item_id", "score", "n_raters")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by("user_id")
        users = table["user_id"].to_numpy()

        def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
            """All entries of a column of lists, and where each row's begin."""
            lists = pa.concat_arrays(table[name].chunks)
            return lists.flatten().to_numpy(), np.append(0, lists.value_lengths().to_numpy().cumsum())

        (items, begin), (ratings, _), (chosen, begin_chosen) = map(flat, ("items", "ratings", "neighbors"))
        chosen = np.searchsorted(users, chosen)
        found, size = [], 0
        for me in np.flatnonzero(np.diff(begin_chosen)):
            theirs = [slice(begin[one], begin[one + 1]) for one in chosen[begin_chosen[me] : begin_chosen[me + 1]]]
            item, place = np.unique(np.concatenate([items[one] for one in theirs]), return_inverse=True)
            total = np.bincount(place, np.concatenate([ratings[one] for one in theirs]), len(item))
            raters = np.bincount(place, minlength=len(item))
            own, stars = items[begin[me] : begin[me + 1]], ratings[begin[me] : begin[me + 1]]
            if rule in ("raters", "unseen"):
                keep = ~np.isin(item, own) if rule == "unseen" else slice(None)
                item, raters = item[keep], raters[keep]
                mean = total[keep] / raters
            else:
                mine = np.unique(own[stars > 0 if rule == "positive" else stars != 0])
                # A last entry stands for items that no neighbour has a cell for.
                at = np.searchsorted(item, mine)
                at[np.append(item, -1)[at] != mine] = len(item)
                item, total, raters = mine, np.append(total, 0.0)[at], np.append(raters, 0)[at]
                mean = total / len(theirs)
            if n is not None:
                best = np.lexsort((item, -mean.round(decimals)))[:n]
                item, mean, raters = item[best], mean[best], raters[best]
            found.append((np.full(len(item), users[me]), item, mean, raters))
            size += len(item)
            if size > at_once:
                yield pa.record_batch(dict(zip(names, map(np.concatenate, zip(*found)))))
                found, size = [], 0
        if found:
            yield pa.record_batch(dict(zip(names, map(np.concatenate, zip(*found)))))

    return score


def scores_by_parts(
    neighbors: DataFrame,
    cells: DataFrame,
    rule: str,
    n: int | None = None,
    part_cells: int = 4_000_000,
    least_parts: int = 32,
) -> DataFrame:
    """``(user_id, item_id, score, n_raters)`` for each user with neighbours.

    ``rule`` names the items and their score: ``raters`` for all that a neighbour
    has a cell for, by the mean of these cells; ``unseen`` for those among them
    that the user has no cell for; ``positive`` and ``nonzero`` for the user's
    own cells above or other than 0, by the mean over all neighbours with gaps
    counted as 0.  With ``n`` only each user's ``n`` best are returned.  A part
    takes about ``part_cells`` cells of neighbours at most.
    """
    chosen = checkpoint(neighbors.select("user_id", "neighbor_id"))
    sizes = cells.groupBy(F.col("user_id").alias("neighbor_id")).agg(F.count(F.lit(1)).alias("n"))
    needed = chosen.join(sizes, "neighbor_id").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = max(least_parts, -(-needed // part_cells))
    part = F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")
    of_user = chosen.groupBy("user_id").agg(F.collect_list("neighbor_id").alias("neighbors"))
    places = chosen.select(F.col("neighbor_id").alias("user_id"), part.alias("part")).unionByName(
        of_user.select("user_id", part.alias("part"))
    )
    places = places.groupBy("user_id").agg(F.collect_set("part").alias("parts"))
    rated = F.array_sort(F.collect_list(F.struct("item_id", "rating")))
    lists = cells.groupBy("user_id").agg(rated.alias("rated"))
    none = F.array().cast("array<bigint>")
    copies = (
        places.join(lists, "user_id", "left")
        .join(of_user, "user_id", "left")
        .select("user_id", "rated", "neighbors", part.alias("home"), F.explode("parts").alias("part"))
        .select(
            "part",
            "user_id",
            F.coalesce("rated.item_id", none).alias("items"),
            F.coalesce("rated.rating", F.array().cast("array<double>")).alias("ratings"),
            F.when(F.col("part") == F.col("home"), F.coalesce("neighbors", none)).otherwise(none).alias("neighbors"),
        )
    )
    return copies.repartition(parts, "part").groupBy("part").applyInArrow(scoring_of(rule, n), SCORES)


def scores_rater_mean(neighbors: DataFrame, cells: DataFrame) -> DataFrame:
    """Per user and item some neighbour rated: mean over those neighbours, and their count."""
    return scores_by_parts(neighbors, cells, "raters")


def unseen_scores(neighbors: DataFrame, cells: DataFrame, n: int | None = None) -> DataFrame:
    """Rater-mean scores of items the user has no cell for, or of the ``n`` best of them.

    Output ``(user_id, item_id, score, n_raters)``.
    """
    return scores_by_parts(neighbors, cells, "unseen", n)


def scores_zero_filled(
    neighbors: DataFrame, cells: DataFrame, candidate_rule: str = "positive", n: int | None = None
) -> DataFrame:
    """Score the user's own items by the neighbours' mean with gaps counted as 0.

    Candidates are the user's cells above 0 (``candidate_rule='positive'``) or
    different from 0 (``'nonzero'``).  The divisor is the user's actual number
    of neighbours, not k; users without neighbours give no rows.
    Output ``(user_id, item_id, score)``, with ``n`` only each user's ``n`` best.
    """
    return scores_by_parts(neighbors, cells, candidate_rule, n).drop("n_raters")


def exclude_score_matches(scores: DataFrame, cells: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Drop scores equal, as numbers, to the id of any item the user has a cell for.

    This reproduces a legacy seen filter that compared scores with item ids.
    ``scores`` are means of ratings in ``cells``, so that only ids in the range of
    these ratings can match; up to ``broadcast_rows`` of them are sent to the scores.
    """
    low, high = cells.agg(F.floor(F.min("rating")), F.ceil(F.max("rating"))).first()
    seen = cells.where(F.col("item_id").between(low, high)).select(
        F.col("user_id").alias("_u"), F.col("item_id").cast("double").alias("_id")
    )
    if seen.count() <= broadcast_rows:
        seen = F.broadcast(seen)
    return scores.join(seen, (F.col("user_id") == F.col("_u")) & (F.col("score") == F.col("_id")), "left_anti")


def top_n_items(scores: DataFrame, n: int = DEFAULT_N, order_col: str = "rank") -> DataFrame:
    """Best ``n`` scores per user, ties (to ``TIE_DECIMALS``) to the lower item id."""
    w = Window.partitionBy("user_id").orderBy(tie_key("score").desc(), F.col("item_id"))
    return scores.withColumn(order_col, F.row_number().over(w)).where(F.col(order_col) <= n)
