"""Dense 0-based positions for a key column, computed without a single-task sort.

The keys are range-partitioned and sorted inside partitions, tagged with
``monotonically_increasing_id`` and checkpointed so that the layout is fixed.
Each partition's starting offset comes from a table with one row per
partition, whose size is bounded by the partition count and is therefore safe
to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfolk.config import checkpoint


def dense_index(keys: DataFrame, col: str, pos_col: str = "pos") -> DataFrame:
    """``(col, pos)`` with ``pos`` = 0-based rank of each distinct key in ascending order."""
    ordered = keys.select(col).distinct().repartitionByRange(col).sortWithinPartitions(col)
    tagged = checkpoint(
        ordered.select(col, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    )
    starts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_m0"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    return tagged.join(F.broadcast(starts), "_p").select(
        col, (F.col("_off") + F.col("_m") - F.col("_m0")).alias(pos_col)
    )
