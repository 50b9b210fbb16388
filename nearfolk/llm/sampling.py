"""Bounded samples that are the same in every run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """At most ``limit`` of the ``rows``, those with the lowest hashes of ``column``.

    A table with many more rows is first cut down by hash to little more than
    ``limit`` of them, so that no task gathers the best of every partition.
    """
    place = F.pmod(F.xxhash64(column), F.lit(1 << 32))
    share = (limit + 5 * math.sqrt(limit)) / max(1, rows.count())
    return rows.where(place <= min(1.0, share) * (1 << 32)).orderBy(place, column).limit(limit)
