"""Distances between two users over the movies both rated, as native aggregates.

A metric is any aggregate of the aligned ratings ``a`` and ``b`` of two users,
so the pairwise job keeps map-side partial aggregation and code generation
where the aggregate has them.  Pairs for which it gives null have no distance
and are never neighbours.

Callers may pass their own :class:`Metric`.  It must be symmetric: the
all-pairs job computes each unordered pair once and mirrors it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    """A named distance: an aggregate expression of two rating columns.

    Where it follows from sums and maxima over items, ``totals`` lists these as
    ``np.add`` or ``np.maximum`` and the item's value from two numpy arrays of
    ratings, and ``finish`` turns the number of items and the totals into
    distances, not finite for pairs without one; users are then compared by
    blocks.  ``least`` is the smallest distance there can be.  ``grows`` tells
    that further co-rated items never make the distance smaller.
    """

    name: str
    distance: Callable[[Column, Column], Column]
    totals: tuple[tuple[np.ufunc, Callable[[np.ndarray, np.ndarray], np.ndarray]], ...] = ()
    finish: Callable[..., np.ndarray] = lambda n, total: total
    least: float | None = None
    grows: bool = False


def _cosine(a: Column, b: Column) -> Column:
    return 1 - F.sum(a * b) / F.sqrt(F.sum(a * a) * F.sum(b * b))


def _correlation(a: Column, b: Column) -> Column:
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(varied, 1 - F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))


PRODUCTS = ((np.add, lambda a, b: a * b), (np.add, lambda a, b: a * a), (np.add, lambda a, b: b * b))
RANGES = (
    (np.maximum, lambda a, b: a),
    (np.maximum, lambda a, b: -a),
    (np.maximum, lambda a, b: b),
    (np.maximum, lambda a, b: -b),
)

# Not divided by the number of co-rated items.
EUCLIDEAN = Metric(
    "euclidean",
    lambda a, b: F.sqrt(F.sum((a - b) * (a - b))),
    ((np.add, lambda a, b: (a - b) ** 2),),
    lambda n, total: np.sqrt(total),
    least=0.0,
    grows=True,
)
# City-block distance.
MANHATTAN = Metric(
    "manhattan", lambda a, b: F.sum(F.abs(a - b)), ((np.add, lambda a, b: np.abs(a - b)),), least=0.0, grows=True
)
# Greatest difference on a single item.
LARGEST = Metric(
    "largest", lambda a, b: F.max(F.abs(a - b)), ((np.maximum, lambda a, b: np.abs(a - b)),), least=0.0, grows=True
)
# One less the cosine of the angle between the ratings.
COSINE = Metric(
    "cosine", _cosine, PRODUCTS, lambda n, ab, aa, bb: 1 - ab / np.sqrt(aa * bb), least=0.0
)
# One less Pearson's correlation; none where either side rates all items alike.
CORRELATION = Metric(
    "correlation",
    _correlation,
    ((np.add, lambda a, b: a), (np.add, lambda a, b: b), *PRODUCTS, *RANGES),
    lambda n, a, b, ab, aa, bb, most_a, less_a, most_b, less_b: np.where(
        (most_a > -less_a) & (most_b > -less_b),
        1 - (n * ab - a * b) / np.sqrt((n * aa - a * a) * (n * bb - b * b)),
        np.nan,
    ),
    least=0.0,
)

# Counts co-rated items only.
OVERLAP = Metric("overlap", lambda a, b: F.count(a), finish=lambda n: n)

METRICS = {m.name: m for m in (EUCLIDEAN, MANHATTAN, LARGEST, COSINE, CORRELATION)}


def resolve(metric: str | Metric) -> Metric:
    """Look a metric up by name, or pass a :class:`Metric` through."""
    if isinstance(metric, Metric):
        return metric
    try:
        return METRICS[metric]
    except KeyError:
        raise ValueError(f"unknown metric {metric!r}; known: {sorted(METRICS)}") from None
