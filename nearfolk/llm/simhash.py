"""SimHash fingerprints and exact search for near-equal ones with vantage-point trees.

Two 64-bit fingerprints that differ in at most ``distance`` bits differ in at
most ``distance // 2`` bits of their lower or of their upper half.  Each half
gets a vantage-point tree: a node sends every fingerprint to a side by its
Hamming distance to a vantage point over that half, and only fingerprints near
the boundary, which the triangle inequality cannot rule out, go to both sides.
The narrow radius keeps that boundary thin, so copies stay few while shards
halve.  The upper levels of a tree are fitted on a bounded sample and deal all
fingerprints to shards; each shard goes on splitting by itself and compares
exactly what is left, over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.config import checkpoint
from nearfolk.llm.sampling import sample_by_hash
from nearfolk.operators.components import connected_components

HALVES = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
BITS = 64


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of one text over its word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = ends - [len(word) for word in words]
    count = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(BITS, np.uint64)
    for at in range(0, count, 1 << 16):
        spans = zip(starts[at : min(count, at + (1 << 16))].tolist(), last[at : at + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (64 bits in a long) for every row of ``documents``.

    A-Z count as a-z and words end at ASCII white space.  A null text has no
    words, and a text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = [fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return documents.select("doc_id", of_texts("text").alias("fingerprint"))


@dataclass
class Node:
    """A boundary of a vantage-point tree; ``near`` and ``far`` are nodes or shard numbers."""

    vantage: np.uint64
    cut: int
    near: Node | int
    far: Node | int


def choose_boundary(points: np.ndarray, half: np.uint64, radius: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance to cut at, or None if no cut divides the points well."""
    for vantage in points[:: max(1, len(points) // 4)][:4]:
        counts = np.bincount(np.bitwise_count((points ^ vantage) & half), minlength=BITS + 1)
        near = np.cumsum(counts) / len(points)
        doubled = near - np.concatenate([np.zeros(radius), near[:-radius]])
        cost = np.where((near - doubled >= 0.2) & (near <= 0.8), doubled, 1.0)
        if cost.min() <= 0.4:
            return vantage, int(cost.argmin())
    return None


def sides(points: np.ndarray, vantage: np.uint64, cut: int, half: np.uint64, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points to look at inside and outside the boundary.

    A pair within ``radius`` whose members lie on either side has its inner
    member less than ``radius`` from the boundary; those go to both sides.
    """
    distance = np.bitwise_count((points ^ vantage) & half)
    return distance <= cut, distance > cut - radius


def fit_tree(sample: np.ndarray, half: np.uint64, radius: int, leaf: float, shards: list[int]) -> Node | int:
    """Tree whose shards hold about ``leaf`` sampled fingerprints each; numbers them in ``shards``."""
    boundary = choose_boundary(sample, half, radius) if len(sample) > leaf else None
    if boundary is None:
        shards.append(len(shards))
        return shards[-1]
    near, far = sides(sample, *boundary, half, radius)
    return Node(*boundary, *(fit_tree(sample[side], half, radius, leaf, shards) for side in (near, far)))


def route(tree: Node | int, points: np.ndarray, rows: np.ndarray, half: np.uint64, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shards of ``tree`` with the rows of ``points`` that belong or reach into them."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    near, far = sides(points[rows], tree.vantage, tree.cut, half, radius)
    yield from route(tree.near, points, rows[near], half, radius)
    yield from route(tree.far, points, rows[far], half, radius)


def link_points(points: np.ndarray, half: np.uint64, radius: int, distance: int, leaf: int = 1024) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups of linked points, each with one of its members; a point may be in several groups."""
    if len(points) > leaf and (boundary := choose_boundary(points, half, radius)):
        for side in sides(points, *boundary, half, radius):
            yield from link_points(points[side], half, radius, distance, leaf)
        return
    while len(points):
        first, points = points[0], points[1:]
        frontier, members = [first], []
        while frontier and len(points):
            linked = np.bitwise_count(points ^ frontier.pop()) <= distance
            if linked.any():
                members.append(points[linked])
                frontier.extend(members[-1])
                points = points[~linked]
        if members:
            yield np.concatenate(members), first


def near_links(distinct: DataFrame, distance: int, shard_rows: int, sample_rows: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` holds each fingerprint once.  The links span every group of
    reachable fingerprints without listing all its pairs.  ``sample_rows``
    bounds the sample the shard boundaries are fitted on; every fingerprint is
    dealt to the shards and searched exactly.
    """
    radius = distance // 2
    rows = distinct.count()
    sample = sample_by_hash(distinct, "fingerprint", sample_rows).toArrow()["fingerprint"]
    sample = sample.to_numpy().view(np.uint64)
    trees, first = [], 0
    for half in map(np.uint64, HALVES):
        shards: list[int] = []
        tree = fit_tree(sample, half, radius, max(32.0, shard_rows * len(sample) / max(rows, 1)), shards)
        trees.append((half, tree, first))
        first += len(shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            every = np.arange(len(points))
            dealt = [
                (offset + shard, rows)
                for half, tree, offset in trees
                for shard, rows in route(tree, points, every, half, radius)
            ]
            if dealt:
                shards = np.repeat([shard for shard, _ in dealt], [len(rows) for _, rows in dealt])
                rows = np.concatenate([rows for _, rows in dealt])
                yield pa.record_batch({"shard": shards, "fingerprint": points[rows].view(np.int64)})

    def search(key: tuple, shard: pa.Table) -> pa.Table:
        half = next(half for half, _, offset in reversed(trees) if key[0].as_py() >= offset)
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        groups = list(link_points(points, half, radius, distance))
        a = np.concatenate([np.zeros(0, np.uint64), *(members for members, _ in groups)])
        b = np.repeat(np.array([first for _, first in groups], np.uint64), [len(members) for members, _ in groups])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long").distinct()


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    shard_rows: int = 20_000,
    sample_rows: int = 100_000,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Documents whose fingerprints differ in at most ``distance`` bits (2 or
    more) are linked; ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document itself included.  Texts without words share
    fingerprint 0 and are linked like any other.  Repeated rows are kept, a
    null ``doc_id`` stays null and never names a component unless all its
    members are null; other columns are ignored.
    """
    found = checkpoint(fingerprints(documents, shingle_words))
    distinct = checkpoint(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = near_links(distinct.select("fingerprint"), distance, shard_rows, sample_rows)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = roots.join(distinct, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = roots.join(smallest, "root").select("fingerprint", "component_id")
    classes = distinct.join(components, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``documents``, all columns, with one of each group of :func:`near_duplicates`.

    The document with the smallest ``doc_id`` stays, once if its row is
    repeated.  A group without any ``doc_id`` keeps its different texts.
    """
    groups = near_duplicates(documents, shingle_words, distance)
    # One key for the join and for dropping repeated rows, so that texts are shuffled once.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key")
    stays = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(key)
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.xxhash64("text").alias("text_id"), key)
    return rows.join(stays, "key", "left_semi").dropDuplicates(["key", "text_id"]).select("document.*")
