"""Which rows an event-time watermark would drop, replayed over stored arrivals.

A stream that tracks ``max(rated_at)`` over the rows seen so far and drops
rows older than that maximum minus ``delay`` discards a row when an earlier
arrival (by ``received_at``) carried a ``rated_at`` more than ``delay`` ahead
of it.  The running maximum is computed as a distributed prefix scan over
arrival hours: the maximum of all earlier hours comes from a table with one
row per arrival hour, and the running maximum inside an hour is a window over
that hour's rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_rows(ratings: DataFrame, delay_seconds: int) -> DataFrame:
    """Rating rows flagged ``late`` when a ``delay_seconds`` watermark would drop them.

    Rows with a null ``rated_at`` carry no event time and are never late.
    Arrival ties are broken by the row's own columns so that the order is total.
    """
    rows = ratings.withColumn("_day", F.date_trunc("hour", "received_at"))
    per_day = rows.groupBy("_day").agg(F.max("rated_at").alias("_day_max"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("_day", F.max("_day_max").over(before).alias("_prior_max"))
    in_day = (
        Window.partitionBy("_day")
        .orderBy("received_at", "rated_at", "user_id", "item_id", "rating")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = rows.join(carried, "_day").withColumn("_in_day_max", F.max("rated_at").over(in_day))
    seen_max = F.greatest(F.col("_prior_max"), F.col("_in_day_max"))
    late = F.coalesce(
        F.col("rated_at") < seen_max - F.make_dt_interval(secs=F.lit(delay_seconds)), F.lit(False)
    )
    return scanned.withColumn("late", late).drop("_day", "_prior_max", "_in_day_max")


def late_drop_report(ratings: DataFrame, delay_seconds: int = 86400) -> DataFrame:
    """Per arrival day: rows received, rows a watermark of ``delay_seconds`` drops, and the delay."""
    flagged = late_rows(ratings, delay_seconds)
    return (
        flagged.groupBy(F.to_date("received_at").alias("received_day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("late"), 1)).alias("n_dropped"),
            F.max(F.when(F.col("late"), F.col("received_at").cast("long") - F.col("rated_at").cast("long"))).alias(
                "max_lag_seconds_dropped"
            ),
        )
        .withColumn("delay_seconds", F.lit(delay_seconds).cast("long"))
    )
