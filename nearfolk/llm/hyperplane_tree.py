"""A multiway hyperplane tree over vectors, whose split points know how far off each branch lies.

A node sends every vector to the nearest of its split points.  For each split
point and each branch it keeps the range of distances from the point to the
vectors of the branch.  A search for vectors at a distance between ``inner``
and ``outer`` skips every branch for which some range and the distance from the
query to that split point leave no room.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Split:
    """A node; its branch ``j`` holds the leaves from ``first[j]`` up to ``first[j + 1]``."""

    points: np.ndarray
    branches: list[Split | int]
    first: list[int]
    least: np.ndarray
    most: np.ndarray


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every point."""
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * (vectors @ points.T)
    return np.sqrt(np.maximum(squares, 0))


def far_apart(sample: np.ndarray, ways: int) -> np.ndarray:
    """Up to ``ways`` different vectors of the sample, each far from those before it."""
    candidates = sample[:: max(1, len(sample) // (20 * ways))]
    chosen = [0]
    nearest = distances(candidates, candidates[:1])[:, 0]
    while len(chosen) < ways:
        farthest = int(nearest.argmax())
        if (candidates[farthest] == candidates[chosen]).all(axis=1).any():
            break
        chosen.append(farthest)
        nearest = np.minimum(nearest, distances(candidates, candidates[[farthest]])[:, 0])
    return candidates[chosen]


def fit(sample: np.ndarray, leaf: float, ways: int = 8, first: int = 0) -> tuple[Split | int, int]:
    """A tree with about ``leaf`` sampled vectors in each leaf, and the number after its last leaf's."""
    points = far_apart(sample, ways) if len(sample) > leaf else sample[:1]
    if len(points) < 2:
        return first, first + 1
    nearest = distances(sample, points).argmin(axis=1)
    branches, starts = [], [first]
    for branch in range(len(points)):
        below = sample[nearest == branch]
        tree, after = fit(below, leaf, ways, starts[-1]) if len(below) < len(sample) else (starts[-1], starts[-1] + 1)
        branches.append(tree)
        starts.append(after)
    shape = (len(points), len(points))
    return Split(points, branches, starts, np.full(shape, np.inf), np.full(shape, -np.inf)), starts[-1]


def splits(tree: Split | int) -> Iterator[Split]:
    """All nodes, each before those below it."""
    if isinstance(tree, Split):
        yield tree
        for branch in tree.branches:
            yield from splits(branch)


def leaves_of(tree: Split | int, vectors: np.ndarray) -> np.ndarray:
    """The leaf each vector belongs to."""
    if isinstance(tree, int):
        return np.full(len(vectors), tree)
    found = np.zeros(len(vectors), int)
    nearest = distances(vectors, tree.points).argmin(axis=1)
    for branch, below in enumerate(tree.branches):
        rows = nearest == branch
        if rows.any():
            found[rows] = leaves_of(below, vectors[rows])
    return found


def widen(tree: Split | int, vectors: np.ndarray, leaves: np.ndarray) -> None:
    """Widen the ranges of all nodes to take in ``vectors``, which lie in ``leaves``."""
    for node in splits(tree):
        for branch, (first, after) in enumerate(zip(node.first, node.first[1:])):
            rows = (leaves >= first) & (leaves < after)
            if rows.any():
                away = distances(vectors[rows], node.points)
                node.least[:, branch] = np.minimum(node.least[:, branch], away.min(axis=0))
                node.most[:, branch] = np.maximum(node.most[:, branch], away.max(axis=0))


def reachable(
    tree: Split | int, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves that may hold vectors between ``inner`` and ``outer`` from a query, with those queries out of ``rows``."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    away = distances(queries[rows], tree.points)
    low = np.maximum(away - outer[rows, None], inner[rows, None] - away)
    high = away + outer[rows, None]
    for branch, below in enumerate(tree.branches):
        meets = (tree.least[:, branch] <= high) & (tree.most[:, branch] >= low)
        yield from reachable(below, queries, inner, outer, rows[meets.all(axis=1)])
