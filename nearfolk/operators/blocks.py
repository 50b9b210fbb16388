"""Nearest users by blocks: every block of candidates meets every part of the searching users once.

A task holds the ratings of one block and one part, adds up the metric's totals
over co-rated items for all their pairs in numpy, and hands on only the ``k``
nearest candidates of each user.  Neither the co-rated rows nor the pairs are
ever shuffled.

Blocks go by ascending user id, as ties go to the lower id.  A user who has
``k`` neighbours at the metric's least distance can't get better ones from later
blocks and is left out of the rounds that follow.  Each round reads more
candidates than the one before, for fewer users, so that copies of the ratings
for its tasks stay in proportion to the ratings themselves.

Where a distance only grows with further co-rated items, a candidate is given up
as soon as some of these put it no nearer than the ``k`` found before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfolk.config import checkpoint
from nearfolk.functions.columns import TIE_DECIMALS, tie_key
from nearfolk.functions.metrics import Metric
from nearfolk.operators.indexing import dense_index

PAIRS = "user_id long, neighbor_id long, n_common long, distance double"
STRANGER_DISTANCE = -1.0


def top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` smallest distances per user, ranked 1..k."""
    w = Window.partitionBy("user_id").orderBy(tie_key("distance"), F.col("neighbor_id"))
    return pairs.where(F.col("distance").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def rated_by_user(cells: DataFrame) -> DataFrame:
    """``(user_id, items, ratings, n)``: one row per user with its ratings above 0 in order of items, maybe none."""
    rated = F.array_sort(F.collect_list(F.when(F.col("rating") > 0, F.struct("item_id", "rating"))))
    return cells.groupBy("user_id").agg(rated.alias("rated")).select(
        "user_id", F.col("rated.item_id").alias("items"), F.col("rated.rating").alias("ratings"), F.size("rated").alias("n")
    )


def flattening() -> Callable[..., tuple[np.ndarray, ...]]:
    """Function that gives a table's users by ascending id, and the user's place, item and rating of each of their ratings."""

    def flat(table: pa.Table, items: str, ratings: str, user: str) -> tuple[np.ndarray, ...]:
        table = table.sort_by(user)
        lists = [pa.concat_arrays(table[name].chunks) for name in (items, ratings)]
        owner = np.repeat(np.arange(len(table)), lists[0].value_lengths().to_numpy())
        return table[user].to_numpy(), owner, *(one.flatten().to_numpy() for one in lists)

    return flat


def comparison(metric: Metric) -> Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]]:
    """Function that compares all users of one table with all of another.

    It yields ``(users, others, n_common, distance)`` for some users at a time,
    the last two with a row per user and a column per other, both by ascending id.
    Pairs without a distance have NaN.
    """
    # Plain values and numpy only, so that executors need not import this package.
    totals, finish, at_once, flat = metric.totals, metric.finish, 1 << 17, flattening()

    def compare(searching: pa.Table, candidates: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        if not (searching.num_rows and candidates.num_rows):
            return
        users, user, item, rating = flat(searching, "items", "ratings", "user_id")
        others, other, other_item, other_rating = flat(candidates, "other_items", "other_ratings", "neighbor_id")
        order = np.argsort(other_item, kind="stable")
        other, other_rating = other[order], other_rating[order]
        # Where each item begins among the candidates' ratings, and how many of these there are.
        known, begin, raters = np.unique(other_item[order], return_index=True, return_counts=True)
        # A last entry stands for items above all of these.
        known, begin, raters = np.append(known, -1), np.append(begin, 0), np.append(raters, 0)
        at = np.searchsorted(known[:-1], item)
        begin, raters = begin[at], np.where(known[at] == item, raters[at], 0)
        step = max(1, at_once // len(others))
        for first in range(0, len(users), step):
            asking = users[first : first + step]
            size = len(asking) * len(others)
            common, found = np.zeros(size, int), [np.full(size, 0.0 if how is np.add else -np.inf) for how, _ in totals]
            start, end = np.searchsorted(user, [first, first + step])
            joined = raters[start:end].cumsum()
            cuts = np.searchsorted(joined, np.arange(at_once, raters[start:end].sum(), at_once)) + start
            for low, high in zip([start, *cuts], [*cuts, end]):
                counts = raters[low:high]
                row = np.repeat(begin[low:high] - (counts.cumsum() - counts), counts)
                row += np.arange(len(row))
                pair = np.repeat((user[low:high] - first) * len(others), counts)
                pair += other[row]
                common += np.bincount(pair, minlength=size)
                a, b = np.repeat(rating[low:high], counts), other_rating[row]
                for total, (how, term) in zip(found, totals):
                    if how is np.add:
                        total += np.bincount(pair, term(a, b), size)
                    else:
                        how.at(total, pair, term(a, b))
            with np.errstate(all="ignore"):
                distance = np.where(common > 0, finish(common, *found), np.nan)
            yield asking, others, *(one.reshape(len(asking), -1) for one in (common, distance))

    return compare


def nearest_of(metric: Metric, k: int, include_self: bool, strangers: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function that finds the ``k`` nearest candidates for each user of a table."""
    compare, decimals = comparison(metric), TIE_DECIMALS
    absent = STRANGER_DISTANCE if strangers else np.inf

    def nearest(searching: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for users, others, common, distance in compare(searching, candidates):
            distance = np.where(common > 0, np.where(np.isfinite(distance), distance, np.inf), absent)
            if not include_self:
                distance[users[:, None] == others] = np.inf
            order, every = distance.round(decimals), np.arange(len(users))
            for _ in range(min(k, len(others))):
                # The first of equal distances has the lowest id.
                best = order.argmin(axis=1)
                hit = order[every, best] < np.inf
                row, column = every[hit], best[hit]
                found.append((users[row], others[column], common[row, column], distance[row, column]))
                order[row, column] = np.inf
        names = ("user_id", "neighbor_id", "n_common", "distance")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    return nearest


def nearest_within(metric: Metric, k: int, include_self: bool, strangers: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """As :func:`nearest_of`, for a metric that ``grows``: only finds candidates nearer than each user's ``bound``.

    A user's items are taken from the most rated down, until the candidates left
    have fewer ratings than these items have raters; those are compared in full.
    """
    totals, finish, decimals, flat = metric.totals, metric.finish, TIE_DECIMALS, flattening()
    absent = STRANGER_DISTANCE if strangers else np.inf

    def spread(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """All places of the runs that start at ``begin``."""
        return np.repeat(begin - (counts.cumsum() - counts), counts) + np.arange(counts.sum())

    def add_up(found: list[np.ndarray], at: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        found[0] += np.bincount(at, minlength=len(found[0]))
        for total, (how, term) in zip(found[1:], totals):
            if how is np.add:
                total += np.bincount(at, term(a, b), len(total))
            else:
                how.at(total, at, term(a, b))

    def nothing(size: int) -> list[np.ndarray]:
        return [np.zeros(size, int), *(np.full(size, 0.0 if how is np.add else -np.inf) for how, _ in totals)]

    def distances(found: list[np.ndarray], otherwise: float) -> np.ndarray:
        with np.errstate(all="ignore"):
            distance = finish(*found)
        return np.where(found[0] > 0, np.where(np.isfinite(distance), distance, np.inf), otherwise)

    def nearest(searching: pa.Table, candidates: pa.Table) -> pa.Table:
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        names = ("user_id", "neighbor_id", "n_common", "distance")
        if not (searching.num_rows and candidates.num_rows):
            return pa.table(dict(zip(names, results[0])))
        users, user, item, rating = flat(searching, "items", "ratings", "user_id")
        bounds = searching.sort_by("user_id")["bound"].to_numpy()
        others, other, other_item, other_rating = flat(candidates, "other_items", "other_ratings", "neighbor_id")
        sizes = np.bincount(other, minlength=len(others))
        starts = sizes.cumsum() - sizes
        known, code, raters = np.unique(other_item, return_inverse=True, return_counts=True)
        by_item, begin = np.argsort(code, kind="stable"), raters.cumsum() - raters
        rater, gave = other[by_item], other_rating[by_item]
        at = np.searchsorted(known, item)
        shared = at < len(known)
        shared[shared] = known[at[shared]] == item[shared]
        user, at, rating = user[shared], at[shared], rating[shared]
        cuts = np.searchsorted(user, np.arange(len(users) + 1))
        # The ratings of the one user who is searching.
        has, own = np.zeros(len(known), bool), np.zeros(len(known))

        def in_full(which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            row, found = spread(starts[which], sizes[which]), nothing(len(which))
            both = has[code[row]]
            pair, row = np.repeat(np.arange(len(which)), sizes[which])[both], row[both]
            add_up(found, pair, own[code[row]], other_rating[row])
            return which, found[0], distances(found, absent)

        def left_over(alive: np.ndarray, mine: np.ndarray, stars: np.ndarray, bound: float) -> np.ndarray:
            order = np.argsort(-raters[mine], kind="stable")
            mine, stars = mine[order], stars[order]
            rows, found, done = np.append(0, raters[mine].cumsum()), nothing(len(others)), 0
            while done < len(mine) and sizes[alive].sum() > rows[-1] - rows[done]:
                end = min(len(mine), np.searchsorted(rows, rows[done] + len(others)))
                row = spread(begin[mine[done:end]], raters[mine[done:end]])
                add_up(found, rater[row], np.repeat(stars[done:end], raters[mine[done:end]]), gave[row])
                # Sums in another order may differ by less than what makes distances tie.
                alive = alive & (distances(found, -np.inf) < bound - 0.25 * 10.0**-decimals)
                done = end
            return np.flatnonzero(alive if strangers or done < len(mine) else alive & (found[0] > 0))

        for place, (me, bound) in enumerate(zip(users, bounds)):
            mine, stars = at[cuts[place] : cuts[place + 1]], rating[cuts[place] : cuts[place + 1]]
            has[mine], own[mine] = True, stars
            alive = np.ones(len(others), bool) if include_self else others != me
            which, common, distance = in_full(left_over(alive, mine, stars, bound))
            has[mine] = False
            order = distance.round(decimals)
            # The first of equal distances has the lowest id.
            best = np.argsort(order, kind="stable")[:k]
            best = best[order[best] < bound]
            results.append((np.full(len(best), me), others[which[best]], common[best], distance[best]))
        return pa.table(dict(zip(names, map(np.concatenate, zip(*results)))))

    return nearest


def fewest_copies(
    candidates: tuple[int, int], searching: tuple[int, int], block_users: int, block_cells: int, least_tasks: int
) -> tuple[int, int]:
    """Into how many pieces to cut the candidates and the searching users, each given as numbers of users and ratings.

    Each side is copied once per piece of the other.  Of all ways that keep pieces
    small enough and give ``least_tasks``, this one copies the fewest rows and ratings.
    """
    blocks, parts = (max(1, -(-users // block_users), -(-cells // block_cells)) for users, cells in (candidates, searching))
    ways = [(n, max(parts, -(-least_tasks // n))) for n in range(blocks, max(blocks, least_tasks) + 1)]
    return min(ways, key=lambda way: way[0] * sum(searching) + way[1] * sum(candidates))


def nearest_by_blocks(
    cells: DataFrame,
    k: int,
    metric: Metric,
    include_self: bool = False,
    strangers: bool = False,
    targets: DataFrame | None = None,
    among: DataFrame | None = None,
    first_round: int = 1024,
    growth: int = 4,
    block_users: int = 32768,
    block_cells: int = 2_000_000,
    least_parts: int = 32,
) -> DataFrame:
    """``(user_id, neighbor_id, n_common, distance, rank)``: the ``k`` nearest users of each user.

    ``metric`` must have ``totals``.  Users who share no co-rated item are
    left out, or come first, at distance -1, with ``strangers``.  ``targets``
    names the users to search for and ``among`` those to search.  The first
    round compares with the ``first_round`` lowest ids, later ones with
    ``growth`` times as many each; a metric without a least distance takes one
    round.  A task gets about ``block_users`` users or ``block_cells`` ratings
    of either side at most, and a round has ``least_parts`` tasks or more.
    """
    if not strangers:
        cells = cells.where("rating > 0")
    others = cells.select("user_id").distinct()
    if among is not None:
        others = others.join(among.select("user_id").distinct(), "user_id", "left_semi")
    places = dense_index(others, "user_id")
    n_candidates = places.count()
    users = checkpoint(rated_by_user(cells).join(places, "user_id", "left"))
    unsettled = users if targets is None else users.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    least = STRANGER_DISTANCE if strangers else metric.least
    compare = nearest_of(metric, k, include_self, strangers)
    unsettled = unsettled.withColumn("bound", F.lit(float("inf")))

    def size_of(of: DataFrame) -> tuple[int, int]:
        return tuple(of.agg(F.count("user_id"), F.coalesce(F.sum("n"), F.lit(0))).first())

    nearest, done, start, size = None, [], 0, first_round
    while True:
        end = n_candidates if least is None else min(n_candidates, start + size)
        block = users.where(F.col("pos").between(start, end - 1))
        blocks, parts = fewest_copies(size_of(block), size_of(unsettled), block_users, block_cells, least_parts)
        left = unsettled.select(
            "user_id",
            "items",
            "ratings",
            "bound",
            F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        )
        right = block.select(
            # Under names of their own, so that Spark tells both sides' columns apart.
            F.col("user_id").alias("neighbor_id"),
            F.col("items").alias("other_items"),
            F.col("ratings").alias("other_ratings"),
            F.pmod("pos", F.lit(blocks)).cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        )
        pairs = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(compare, PAIRS)
        nearest = top_k_neighbors(pairs if nearest is None else pairs.unionByName(nearest.drop("rank")), k)
        if end == n_candidates:
            return reduce(DataFrame.unionByName, done, nearest)
        nearest = checkpoint(nearest)
        settled = nearest.where((F.col("rank") == k) & (tie_key("distance") <= least)).select("user_id")
        # Later candidates have higher ids, so that they must be nearer than the last of k neighbours.
        bounds = nearest.where(F.col("rank") == k).select("user_id", tie_key("distance").alias("bound"))
        unsettled = unsettled.drop("bound").join(settled, "user_id", "left_anti").join(bounds, "user_id", "left")
        unsettled = checkpoint(unsettled.fillna(float("inf"), ["bound"]))
        done.append(nearest.join(settled, "user_id", "left_semi"))
        nearest = nearest.join(settled, "user_id", "left_anti")
        if unsettled.isEmpty():
            return reduce(DataFrame.unionByName, done)
        start, size = end, size * growth
        if metric.grows:
            compare = nearest_within(metric, k, include_self, strangers)


def pairs_by_blocks(
    cells: DataFrame, metric: Metric, include_self: bool = True, strangers: bool = False, block_users: int = 1024
) -> DataFrame:
    """``(user_id, neighbor_id, n_common, distance)`` for every ordered pair of users who share a co-rated item.

    With ``strangers`` it is every pair who share none, without a distance.
    Users are dealt to groups of about ``block_users``, any two of which meet in
    one task that hands on the pairs in both directions.
    """
    users = checkpoint(rated_by_user(cells))
    groups = max(1, -(-users.count() // block_users))
    compare = comparison(metric)

    def every_pair(key: tuple, some: pa.Table, more: pa.Table) -> pa.Table:
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for users, others, common, distance in compare(some, more):
            wanted = (common == 0) if strangers else (common > 0)
            if not include_self:
                wanted &= users[:, None] != others
            row, column = np.nonzero(wanted)
            pairs = users[row], others[column], common[row, column], distance[row, column]
            found.append(pairs)
            if key[0] != key[1]:
                found.append((pairs[1], pairs[0], *pairs[2:]))
        names, columns = ("user_id", "neighbor_id", "n_common", "distance"), map(np.concatenate, zip(*found))
        # Pairs without a distance get null.
        return pa.table({name: pa.array(of, from_pandas=True) for name, of in zip(names, columns)})

    mine = F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int")
    dealt = users.withColumn("mine", mine)
    left = dealt.select(
        "user_id", "items", "ratings", F.col("mine").alias("a"), F.explode(F.sequence("mine", F.lit(groups - 1))).alias("b")
    )
    right = dealt.select(
        F.col("user_id").alias("neighbor_id"),
        F.col("items").alias("other_items"),
        F.col("ratings").alias("other_ratings"),
        F.explode(F.sequence(F.lit(0), "mine")).alias("a"),
        F.col("mine").alias("b"),
    )
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(every_pair, PAIRS)
