"""Readers of the stored tables, with the columns each job needs.

Only the named columns are selected, so the parquet scan reads just those
(``ReadSchema`` in the plan) and filters above are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATING_COLUMNS = ("user_id", "item_id", "rating", "rated_at", "received_at")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("user_id", "item_id", "rating")) -> DataFrame:
    """Rating events; by default only the three columns the recommender uses."""
    return read_table(spark, folder, "ratings", columns)


def movies(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("item_id", "title")) -> DataFrame:
    """The movie catalogue."""
    return read_table(spark, folder, "movies", columns)


def rating_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for personal suggestions."""
    return read_table(spark, folder, "rating_requests")


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw uploaded CSV lines, one row per physical line."""
    return read_table(spark, folder, "upload_lines")


RATINGS_CSV = "user_id long, item_id long, rating double, timestamp long"
# A timestamp counts microseconds in 64 bits.
MAX_SECONDS = (2**63 - 1) // 1_000_000
MOVIES_CSV = "item_id long, title string, genres string"


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV file or folder with headers, its columns taken by position; quotes inside fields are doubled."""
    options = {"header": True, "escape": '"', "multiLine": True, "enforceSchema": True}
    return spark.read.options(**options).schema(schema).csv(path)


def csv_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from CSV files with the columns user, movie, rating and epoch seconds.

    Seconds beyond what a timestamp can hold give null.
    """
    held = F.col("timestamp").between(-MAX_SECONDS, MAX_SECONDS)
    return read_csv_table(spark, path, RATINGS_CSV).select(
        "user_id", "item_id", "rating", F.timestamp_seconds(F.when(held, F.col("timestamp"))).alias("rated_at")
    )


def csv_movies(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue from CSV files with the columns movie, title and genres."""
    return read_csv_table(spark, path, MOVIES_CSV)
