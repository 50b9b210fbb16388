"""Folders of ratings CSV files whose headers may order the columns differently.

Lines are read as text and their fields found by the names in the header of
their own file, so files of different layouts load together and a bad line is
kept as it is instead of stopping the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfolk.config import run_path
from nearfolk.functions.columns import strip_one_cr
from nearfolk.sources.sinks import export_csv, write_table
from nearfolk.sources.uploads import INTEGER_RE, RATINGS_PREFIX, first_uploads

# Number text as Spark and most other programs write it.
NUMBER_RE = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)\z"


def write_rating_files(ratings: DataFrame, uploads: DataFrame, path: str) -> None:
    """Write stored ratings and uploaded ratings files below ``path``, as the CSV files they stand for.

    ``ratings`` becomes an export of one file per task.  Each first upload of a
    ratings file becomes one file in a folder ``file_id=N``, its lines in order.
    """
    export_csv(ratings.select(F.col("item_id").alias("movieId"), "rating", F.col("user_id").alias("userId")), f"{path}/export")
    lines = first_uploads(uploads, RATINGS_PREFIX).repartition("file_id").sortWithinPartitions("file_id", "line_no")
    lines.select("file_id", "line").write.partitionBy("file_id").text(f"{path}/uploads")


def _fields(line: str) -> Column:
    return F.transform(F.split(line, ",", -1), lambda field: F.trim(field))


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file, user_id, item_id, rating, bad_line)`` for each non-empty line below the headers, in all folders under ``path``.

    The first line of a file names its columns, of which ``userId``, ``movieId``
    and ``rating`` are read.  A line is good if it has as many fields as its
    header, 64-bit integers or nothing as ids, and a number, ``NaN`` or nothing
    as rating; nothing and ``NaN`` become null.  Any other line, and every line
    of a file without one of the three columns, is returned in ``bad_line``.  Quotes have no
    meaning.  A byte-order mark, spaces around fields and a carriage return at
    the end of a line are dropped.
    """
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        # Rows of one part of a file are numbered in order.
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        strip_one_cr("value").alias("line"),
    )
    first = lines.groupBy("file").agg(F.min_by("line", "place").alias("header"), F.min("place").alias("header_place"))
    names = first.select("file", "header_place", _fields(F.regexp_replace("header", "^\ufeff", "")).alias("names"))
    # Written so that its size is known: Spark then broadcasts it only if it is small.
    names = write_table(names, run_path(spark, "rating_file_headers"))
    rows = lines.join(names, "file").where((F.col("place") != F.col("header_place")) & (F.col("line") != ""))
    rows = rows.select("file", "line", "names", _fields("line").alias("fields"))
    # Position -1 gives null.
    user, item, rating = (F.get("fields", F.array_position("names", name).cast("int") - 1) for name in ("userId", "movieId", "rating"))
    good = (F.size("fields") == F.size("names")) & _is_id(user) & _is_id(item) & ((rating == "") | (rating == "NaN") | rating.rlike(NUMBER_RE))
    good = F.coalesce(good, F.lit(False))
    number = F.when(rating != "NaN", rating.try_cast("double"))
    return rows.select(
        "file",
        F.when(good, user.try_cast("bigint")).alias("user_id"),
        F.when(good, item.try_cast("bigint")).alias("item_id"),
        F.when(good, number).alias("rating"),
        F.when(~good, F.col("line")).alias("bad_line"),
    )


def _is_id(field: Column) -> Column:
    return (field == "") | (field.rlike(INTEGER_RE) & field.try_cast("bigint").isNotNull())
