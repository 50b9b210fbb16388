"""Small hand-built inputs for unit tests."""

from __future__ import annotations

import datetime

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)
MOVIES = StructType(
    [StructField("item_id", LongType()), StructField("title", StringType()), StructField("genres", StringType())]
)
LINES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

T0 = datetime.datetime(2020, 1, 1)

# The golden table: user -> {item: stars}.  Item 4 is also a possible score.
GOLDEN = {
    1: {4: 5, 10: 5, 20: 3},
    2: {10: 4, 20: 3, 30: 4, 40: 2},
    3: {10: 5, 20: 1, 30: 4, 50: 5},
    4: {4: 1, 10: 2, 40: 5},
    5: {60: 5},
}


def rating_rows(table: dict[int, dict[int, float]]) -> list[tuple]:
    rows = []
    for u, items in table.items():
        for i, r in items.items():
            rows.append((u, i, float(r), T0, T0))
    return rows


def ratings_df(spark, rows):
    norm = []
    for r in rows:
        r = tuple(r) + (T0, T0)[: 5 - len(r)] if len(r) < 5 else tuple(r)
        norm.append(r)
    return spark.createDataFrame(norm, RATINGS)


def movies_df(spark, ids, extra=()):
    return spark.createDataFrame([(i, f"Item {i}", None) for i in ids] + list(extra), MOVIES)
