"""Pairs of users who share no co-rated item, found without a cross join.

Users are numbered densely in id order.  For each user the positions it must
skip (its overlapping partners, and itself where requested) split ``[0, U)``
into gaps; every position inside a gap is a stranger.  Gaps are computed with a
window over the user's own overlap rows, so the work is proportional to the
overlap rows plus the strangers actually emitted.

When only the ``k`` lowest-id strangers are needed, positions are grouped in
fixed-size chunks.  Blocked positions are counted per (user, chunk) with
map-side combining, fully blocked chunks are skipped, and only the first
chunks that still hold strangers are expanded.  No window then sees more than
``n_users / chunk + k`` rows of one user, even for a user who overlaps almost
everybody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfolk.operators.indexing import dense_index


def _gaps(users_idx: DataFrame, blocked: DataFrame, n_users: int) -> DataFrame:
    """``(user_id, lo, hi)``: maximal runs of positions not blocked for the user."""
    sentinel = users_idx.select("user_id", F.lit(-1).cast("long").alias("pos"))
    marks = blocked.select("user_id", F.col("pos").cast("long")).unionByName(sentinel)
    w = Window.partitionBy("user_id").orderBy("pos")
    nxt = F.coalesce(F.lead("pos").over(w), F.lit(n_users).cast("long"))
    return (
        marks.select("user_id", (F.col("pos") + 1).alias("lo"), (nxt - 1).alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
    )


def _blocked_positions(users_idx: DataFrame, overlap: DataFrame, block_self: bool) -> DataFrame:
    idx = users_idx.select(F.col("user_id").alias("neighbor_id"), "pos")
    blocked = overlap.select("user_id", "neighbor_id").join(idx, "neighbor_id").select("user_id", "pos")
    if block_self:
        blocked = blocked.unionByName(users_idx.select("user_id", "pos"))
    return blocked


def _lowest_positions(targets: DataFrame, blocked: DataFrame, n_users: int, k: int, chunk: int) -> DataFrame:
    """``(user_id, pos)``: each target's ``k`` lowest positions that are not blocked."""
    c = F.floor(F.col("pos") / chunk).cast("long")
    size = F.least(F.lit(chunk), F.lit(n_users) - F.col("c") * chunk)
    per_chunk = blocked.groupBy("user_id", c.alias("c")).agg(F.countDistinct("pos").alias("_nb"))
    full = per_chunk.where(F.col("_nb") == size).select("user_id", "c")
    n_full = full.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nf"))
    n_chunks = -(-n_users // chunk)
    last = F.least(F.coalesce(F.col("_nf"), F.lit(0)) + k, F.lit(n_chunks)) - 1
    candidates = (
        targets.select("user_id")
        .join(n_full, "user_id", "left")
        .select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("c"))
        .join(full, ["user_id", "c"], "left_anti")
    )
    first = candidates.withColumn("_r", F.row_number().over(Window.partitionBy("user_id").orderBy("c")))
    first = first.where(F.col("_r") <= k).join(per_chunk, ["user_id", "c"], "left")
    free = size - F.coalesce(F.col("_nb"), F.lit(0))
    earlier = Window.partitionBy("user_id").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    first = first.withColumn("_free", free).withColumn(
        "_before", F.coalesce(F.sum("_free").over(earlier), F.lit(0))
    )
    chunks = first.where(F.col("_before") < k)
    positions = chunks.select(
        "user_id", F.explode(F.sequence(F.col("c") * chunk, F.col("c") * chunk + size - 1)).alias("pos")
    ).join(blocked, ["user_id", "pos"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("pos")
    return positions.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("user_id", "pos")


# Positions per chunk when searching for the lowest-id strangers.
DEFAULT_CHUNK = 256


def stranger_pairs(
    users: DataFrame,
    overlap: DataFrame,
    exclude_self: bool = True,
    k: int | None = None,
    chunk: int = DEFAULT_CHUNK,
    targets: DataFrame | None = None,
) -> DataFrame:
    """``(user_id, neighbor_id)`` for users who share no co-rated item.

    ``users`` lists the user ids (one column ``user_id``); ``overlap`` holds the
    ordered pairs that do share an item (self pairs where they exist).  With
    ``exclude_self`` a user is never its own stranger; otherwise a user with no
    positive cell is its own stranger.  With ``k`` only each user's ``k``
    lowest-id strangers are returned, and with ``targets`` as well only those of
    the users it lists; ``overlap`` then needs only their pairs.
    """
    users_idx = dense_index(users, "user_id")
    n_users = users_idx.count()
    blocked = _blocked_positions(users_idx, overlap, exclude_self)
    if k is None:
        gaps = _gaps(users_idx, blocked, n_users)
        picked = gaps.select("user_id", F.explode(F.sequence("lo", "hi")).alias("pos"))
    elif k <= 0 or n_users == 0:
        picked = users_idx.select("user_id", "pos").limit(0)
    else:
        picked = _lowest_positions(users_idx if targets is None else targets, blocked, n_users, k, chunk)
    idx = users_idx.select(F.col("user_id").alias("neighbor_id"), "pos")
    return picked.join(idx, "pos").select("user_id", "neighbor_id")
