"""Equi-joins that split hot keys before they reach a single task.

A join key with ``m`` rows on the left and ``n`` on the right produces ``m * n``
rows in one task.  Adaptive execution only sees input bytes, so a key with a
few thousand small rows but millions of output pairs is invisible to it.  Here
each key's left rows are split into ``ceil(m / max_left)`` buckets and its right
rows into ``ceil(n / max_right)`` buckets; every left bucket meets every right
bucket exactly once, so each (key, bucket, bucket) task emits at most
``max_left * max_right`` rows.  Rows of a hot key are replicated only as many
times as the other side has buckets.  Cold keys keep a single bucket and are
not replicated.

The bucket counts come from a per-key count, which is as small as the number
of distinct keys and is joined back without a broadcast hint; adaptive
execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per key and side above which a key is split.
DEFAULT_MAX_ROWS_PER_SPLIT = 2000


def split_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_spread: str,
    right_spread: str,
    max_left: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
    max_right: int | None = DEFAULT_MAX_ROWS_PER_SPLIT,
    condition=None,
    same_sides: bool = False,
) -> DataFrame:
    """Inner join ``left`` and ``right`` on ``key`` with hot keys split.

    Apart from ``key`` the two sides must have distinct column names;
    ``condition`` is an extra predicate written with those names.
    ``left_spread`` and ``right_spread`` name columns whose hash spreads a hot
    key's rows over buckets (for instance the user id).  ``max_left=None`` and
    ``max_right=None`` turn splitting off.  ``same_sides`` declares that both
    sides hold the same rows per key (a self-join), so keys are counted once.
    The result carries the columns of both sides, ``key`` once.
    """
    rk = "_rk"
    if max_left is None and max_right is None:
        cond = F.col(key) == F.col(rk)
        if condition is not None:
            cond = cond & condition
        return left.join(right.withColumnRenamed(key, rk), cond).drop(rk)

    ml = max_left or (1 << 62)
    mr = max_right or (1 << 62)
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"))
    rc = lc.withColumnRenamed("_nl", "_nr") if same_sides else right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr"))
    hot = (
        lc.join(rc, key)
        .where((F.col("_nl") > ml) | (F.col("_nr") > mr))
        .select(
            key,
            F.ceil(F.col("_nl") / F.lit(ml)).cast("int").alias("_sl"),
            F.ceil(F.col("_nr") / F.lit(mr)).cast("int").alias("_sr"),
        )
    )
    lh = (
        left.join(hot, key, "left")
        .fillna(1, subset=["_sl", "_sr"])
        .withColumn("_a", F.pmod(F.xxhash64(left_spread), F.col("_sl")).cast("int"))
        .withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_sr") - 1)))
        .drop("_sl", "_sr")
    )
    rh = (
        right.join(hot, key, "left")
        .fillna(1, subset=["_sl", "_sr"])
        .withColumn("_b2", F.pmod(F.xxhash64(right_spread), F.col("_sr")).cast("int"))
        .withColumn("_a2", F.explode(F.sequence(F.lit(0), F.col("_sl") - 1)))
        .drop("_sl", "_sr")
        .withColumnRenamed(key, rk)
    )
    cond = (F.col(key) == F.col(rk)) & (F.col("_a") == F.col("_a2")) & (F.col("_b") == F.col("_b2"))
    if condition is not None:
        cond = cond & condition
    return lh.join(rh, cond).drop(rk, "_a", "_b", "_a2", "_b2")
