"""Column expressions used across operators.

All helpers return native Spark ``Column`` objects so that they stay inside
whole-stage code generation; none of them calls into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of decimals at which two distances or scores count as equal when ranking.
TIE_DECIMALS = 9


def clean_rating(col: str | Column = "rating") -> Column:
    """The rating with NaN turned into null, so that averages skip it.

    Spark treats ``NaN > 0`` as true and lets NaN poison an average, while the
    recommender treats a NaN rating exactly like a missing one.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def tie_key(col: str | Column) -> Column:
    """Ranking key for a floating value: equal to ``TIE_DECIMALS`` places means tied."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, TIE_DECIMALS)


def strip_one_cr(col: str | Column = "line") -> Column:
    """Drop one trailing carriage return, as left behind by CRLF line ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "\r\\z", "")


def utc_day(timestamp: str) -> Column:
    """The UTC calendar day, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
