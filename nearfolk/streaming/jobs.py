"""Streaming jobs over stored tables, each resumable from its checkpoint.

Each job streams one table of ``folder`` with ``trigger(availableNow=True)``,
folds every micro-batch into versioned state under the session's output root
and returns the final table.  The checkpoint and state folders are stable for
a given job and input, so calling a job again after a stop resumes it: batches
already folded are skipped and new files are picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfolk import config
from nearfolk.operators import prepare
from nearfolk.plans import recommend as rec
from nearfolk.sources import tables, uploads
from nearfolk.streaming import folds
from nearfolk.streaming.snapshots import (
    SnapshotStore,
    committed_attempts,
    fold_into,
    run_fold,
    stream_table,
    table_version,
    write_attempt,
)
from nearfolk.streaming.watermark import late_drop_report


def _paths(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    base = config.store_path(spark, job, folder)
    return base + "/checkpoint", base + "/state"


def stream_item_support_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running support count per item and whether it passes the item threshold."""
    ckpt, state = _paths(spark, "stream_item_support", folder)
    store = SnapshotStore(spark, state, folds.ITEM_SUPPORT_STATE)
    add = fold_into(store, folds.item_support_part, folds.merge_item_support)
    run_fold(stream_table(spark, folder, "ratings", max_files_per_trigger), ckpt, add)
    return folds.merge_item_support(store.read()).withColumn("popular", F.col("n") > prepare.DEFAULT_SUPPORT)


def daily_rating_counts_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and distinct users per UTC day of rating time; late rows update their own day."""
    ckpt, state = _paths(spark, "stream_daily_counts", folder)
    store = SnapshotStore(spark, state, folds.DAY_USER_STATE)
    add = fold_into(store, folds.day_user_part, folds.merge_day_users)
    run_fold(stream_table(spark, folder, "ratings", max_files_per_trigger), ckpt, add)
    return folds.daily_counts(store.read())


def merge_rating_cells_incremental(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Mean cell per (user, item) maintained by adding each arriving batch's sums."""
    ckpt, state = _paths(spark, "stream_cells", folder)
    store = SnapshotStore(spark, state, folds.ROLLUP_STATE)
    add = fold_into(store, folds.rollup_part, folds.merge_rollup)
    run_fold(stream_table(spark, folder, "ratings", max_files_per_trigger), ckpt, add)
    return folds.cells_table(store.read())


def refresh_recommendations_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every user's default top-5 current as ratings arrive.

    Each batch adds its sums per (user, item).  Once no more ratings wait, the
    recommendations are recomputed from the sums, if any batch is newer than
    they are: a new row can move the support filters, and with them anybody's
    neighbours.
    """
    ckpt, state = _paths(spark, "stream_recommendations", folder)
    store = SnapshotStore(spark, state + "/rollup", folds.ROLLUP_STATE)
    add = fold_into(store, folds.rollup_part, folds.merge_rollup)
    run_fold(stream_table(spark, folder, "ratings", max_files_per_trigger), ckpt, add)
    path = f"{state}/recommendations/after={store.last_batch():012d}"
    done = committed_attempts(spark, path)
    if not done:
        rollup = folds.merge_rollup(store.read())
        cells = config.checkpoint(prepare.cells_from_rollup(prepare.supported_rollup_from(rollup)))
        done = [write_attempt(rec.recommend(cells, tables.movies(spark, folder)), path)]
    return spark.read.parquet(done[0])


def stream_rating_uploads(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest ratings upload lines as a stream with validation and quarantine.

    Each batch keeps its ratings lines as they are.  A line's fate depends on its
    file's header and on whether the file was uploaded before, both of which may
    arrive later, so lines are judged once no more of them wait; valid rows and
    quarantined lines are then written as tables of their own.
    """
    ckpt, state = _paths(spark, "stream_rating_uploads", folder)
    stream = stream_table(spark, folder, "upload_lines", max_files_per_trigger)
    store = SnapshotStore(spark, state + "/lines", stream.schema)

    def ratings_lines(batch: DataFrame) -> DataFrame:
        return uploads.distinct_lines(batch.where(F.col("file_name").startswith(uploads.RATINGS_PREFIX)))

    run_fold(stream, ckpt, fold_into(store, ratings_lines, uploads.distinct_lines))
    valid, bad = uploads.ingest_rating_lines(store.read())
    found = []
    for name, rows in (("quarantine", bad), ("ratings", valid)):
        path = f"{state}/{name}/after={store.last_batch():012d}"
        found = committed_attempts(spark, path) or [write_attempt(rows, path)]
    return spark.read.schema(uploads.VALID_RATING_SCHEMA).parquet(found[0])


def serve_requests_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer streamed requests from the precomputed default recommendations.

    The recommendations are kept by the files they were computed from and
    computed anew when those change; each request joins them on user id (a
    stream-static join) and the answers go to Spark's exactly-once file sink.
    """
    base = config.store_path(spark, "serve_requests", folder)
    path = f"{base}/recommendations/of={table_version(spark, folder, 'ratings')}-{table_version(spark, folder, 'movies')}"
    done = committed_attempts(spark, path)
    if not done:
        cells = config.checkpoint(prepare.prepare_cells(tables.ratings(spark, folder)))
        done = [write_attempt(rec.recommend(cells, tables.movies(spark, folder)), path)]
    recs = spark.read.parquet(done[0])
    requests = stream_table(spark, folder, "rating_requests", max_files_per_trigger)
    answers = (
        requests.where(F.col("user_id").isNotNull())
        .select("request_id", "user_id")
        .join(recs, "user_id")
        .select("request_id", "user_id", "rank", "item_id", "score", "title")
    )
    out = base + "/answers"
    q = (
        answers.writeStream.format("parquet")
        .option("checkpointLocation", base + "/checkpoint")
        .option("path", out)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(answers.schema).parquet(out)


def late_rating_drop_report(spark: SparkSession, folder: str, delay_seconds: int = 86400) -> DataFrame:
    """Per arrival day, rating rows an event-time watermark of ``delay_seconds`` would drop."""
    return late_drop_report(tables.ratings(spark, folder, tables.RATING_COLUMNS), delay_seconds)
