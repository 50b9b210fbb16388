"""Movies that the catalogue lists under several ids, and their ratings brought under one."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nearfolk.operators.components import connected_components


def caseless(title: str | None) -> str | None:
    """A key that canonically caseless titles share, whatever their white space; null for a blank title."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", " ".join((title or "").split())).casefold())
    return folded or None


@F.arrow_udf(StringType())
def _caseless(titles: pa.Array) -> pa.Array:
    return pa.array([caseless(title) for title in titles.to_pylist()], pa.string())


def movie_ids(movies: DataFrame) -> DataFrame:
    """``(item_id, movie_id)`` per listed id: the lowest id reached over shared titles, its own if it shares none.

    Titles are shared if they match by Unicode's canonical caseless matching,
    runs of white space counting as one space.  Accents, punctuation and the
    year tell movies apart.  Rows without an id are left out.
    """
    listed = movies.where("item_id IS NOT NULL").select("item_id", "title").distinct()
    titled = listed.select("item_id", _caseless("title").alias("key")).where("key IS NOT NULL")
    lowest = titled.groupBy("key").agg(F.min("item_id").alias("b"))
    links = titled.join(lowest, "key").select(F.col("item_id").alias("a"), "b")
    roots = connected_components(links).select(F.col("node").alias("item_id"), "root")
    return listed.select("item_id").distinct().join(roots, "item_id", "left").select(
        "item_id", F.coalesce("root", "item_id").alias("movie_id")
    )


def under_one_id(ratings: DataFrame, ids: DataFrame) -> DataFrame:
    """``ratings`` with each ``item_id`` replaced by its ``movie_id``; null and unlisted ids stay.

    Only ids that change are joined, so a rating of any other movie meets no partner.
    """
    changed = ids.where("movie_id != item_id").select("item_id", "movie_id")
    # Ratings without an id match nothing, and would all be sent to one task.
    known = ratings.where("item_id IS NOT NULL").join(changed, "item_id", "left")
    known = known.withColumn("item_id", F.coalesce("movie_id", "item_id")).select(*ratings.columns)
    return known.unionByName(ratings.where("item_id IS NULL"))
