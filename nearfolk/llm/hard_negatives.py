"""Hard negatives: for an anchor and a row of its label, rows of other labels that score nearly as high.

The score of two rows is their inner product.  With one more coordinate, which
brings all rows to the length of the longest, a score window around an anchor
becomes a ring of distances.  A multiway hyperplane tree over all rows then
rules out leaves that lie outside the ring; what is left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from nearfolk.config import checkpoint
from nearfolk.llm import hyperplane_tree as trees
from nearfolk.llm.sampling import sample_by_hash

FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, in whole numbers of ``1 / scale``, of the rows without a gap."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long"),
        "label",
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("vector"),
    )


def of_equal_length(rows: DataFrame) -> tuple[DataFrame, float]:
    """``rows`` with a coordinate added to each vector, so that all are as long as the longest; and that length."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    if size is None:
        return rows, 0.0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")), F.array(F.sqrt(longest - square)))
    return rows.withColumn("vector", filled), float(np.sqrt(longest))


def matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The ``vector`` column as one row per vector."""
    flat = pc.list_flatten(batch["vector"]).to_numpy()
    return flat.reshape(batch.num_rows, len(flat) // max(batch.num_rows, 1))


@dataclass
class Index:
    """All rows by leaf, each leaf cut into blocks of bounded size.

    ``first_block`` holds the number of each leaf's first block, and at its end
    the number of blocks.  ``rows`` has a ``block`` column.
    """

    tree: trees.Split | int
    rows: DataFrame
    first_block: np.ndarray
    longest: float


def build_index(rows: DataFrame, longest: float, block_rows: int, sample_rows: int) -> Index:
    """Fit the tree on at most ``sample_rows`` of the ``rows`` and put every row into it."""
    sample = matrix(sample_by_hash(rows, "vec_id", sample_rows).select("vector").toArrow())
    total = rows.count()
    tree, n_leaves = trees.fit(sample, max(16.0, block_rows * len(sample) / max(total, 1)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(trees.leaves_of(tree, matrix(batch)), pa.int32()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                trees.widen(tree, matrix(batch), batch["leaf"].to_numpy())
        for number, node in enumerate(trees.splits(tree)):
            cells = node.least.size
            yield pa.record_batch(
                {"node": [number] * cells, "cell": range(cells), "least": node.least.ravel(), "most": node.most.ravel()}
            )

    # Ranges are measured on the leaves as written, so that rounding can't put a row outside its branch's range.
    placed = checkpoint(rows.mapInArrow(assign, StructType([*rows.schema.fields, StructField("leaf", IntegerType())])))
    ranges = placed.mapInArrow(measure, "node long, cell long, least double, most double")
    nodes = list(trees.splits(tree))
    for node, cell, least, most in ranges.groupBy("node", "cell").agg(F.min("least"), F.max("most")).collect():
        nodes[node].least.flat[cell], nodes[node].most.flat[cell] = least, most
    blocks = np.zeros(n_leaves + 1, int)
    for leaf, count in placed.groupBy("leaf").count().collect():
        blocks[leaf + 1] = -(-count // block_rows)
    first_block = blocks.cumsum()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            leaf = batch["leaf"].to_numpy()
            # By position, as many rows may share an id; written rows keep their order.
            turn = np.arange(seen, seen + len(leaf)) % np.maximum(blocks[leaf + 1], 1)
            seen += len(leaf)
            yield batch.drop_columns(["leaf"]).append_column("block", pa.array(first_block[leaf] + turn, pa.int32()))

    dealt = placed.mapInArrow(deal, StructType([*rows.schema.fields, StructField("block", IntegerType())]))
    return Index(tree, dealt, first_block, longest)


def visits(index: Index, queries: DataFrame, home: bool) -> DataFrame:
    """``queries`` once for each block of their own leaf (``home``) or of the other leaves their windows reach."""
    tree, first_block, longest = index.tree, index.first_block, index.longest

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch)
            own = trees.leaves_of(tree, vectors)
            if home:
                met = [(leaf, np.flatnonzero(own == leaf)) for leaf in np.unique(own)]
            else:
                queries = vectors.copy()
                queries[:, -1] = 0
                squares = (queries**2).sum(axis=1) + longest**2
                rounding = 1e-6 * (longest + 1)
                inner, outer = (
                    np.sqrt(np.maximum(squares - 2 * batch[score].to_numpy(), 0)) for score in ("highest", "lowest")
                )
                every = np.arange(len(vectors))
                found = trees.reachable(tree, queries, inner - rounding, outer + rounding, every)
                met = [(leaf, rows[own[rows] != leaf]) for leaf, rows in found]
            for leaf, rows in met:
                for block in range(first_block[leaf], first_block[leaf + 1]):
                    yield batch.take(pa.array(rows)).append_column("block", pa.array([block] * len(rows), pa.int32()))

    return queries.mapInArrow(find, StructType([*queries.schema.fields, StructField("block", IntegerType())]))


def comparison(same_label: bool, keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function that finds each window's ``keep`` best rows in one block."""

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "positive_id", "vec_id", "score")})
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), np.array(rows["label"].to_pylist())
        vectors, asked = matrix(rows)[:, :-1], matrix(queries)[:, :-1]
        anchors, anchor_labels = queries["anchor_id"].to_numpy(), np.array(queries["label"].to_pylist())
        windows = pc.list_flatten(queries["windows"]).combine_chunks()
        owner = pc.list_parent_indices(queries["windows"]).to_numpy()
        positives, least, most = (windows.field(name).to_numpy() for name in ("positive_id", "least", "most"))
        found = [(np.zeros(0, int),) * 4]
        for start in range(0, len(owner), 256):
            part = slice(start, start + 256)
            query = owner[part]
            scores = asked[query] @ vectors.T
            allowed = (anchor_labels[query, None] == labels) == same_label
            allowed &= anchors[query, None] != ids
            allowed &= (scores >= least[part, None]) & (scores <= most[part, None])
            scores[~allowed] = -np.inf
            every = np.arange(len(query))
            for _ in range(min(keep, len(ids))):
                # The first of equal scores has the smallest id.
                best = scores.argmax(axis=1)
                score = scores[every, best]
                hit = score > -np.inf
                found.append((anchors[query][hit], positives[part][hit], ids[best][hit], score[hit].astype(int)))
                scores[every, best] = -np.inf
        return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return compare


def best_rows(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` highest scores of each window as ``rank`` 1 and on, equal ones by ``vec_id``."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def search(
    index: Index, anchors: DataFrame, windows: DataFrame, same_label: bool, keep: int, anchors_per_task: int
) -> DataFrame:
    """For each window (``anchor_id``, ``positive_id``, ``least``, ``most``), its best rows by :func:`best_rows`.

    The anchor's own leaf is searched first; once it has given ``keep`` rows,
    only higher scores count elsewhere.
    """
    parts = -(-anchors.count() // anchors_per_task)
    spread = index.rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))))

    def compared(asked: DataFrame, home: bool) -> DataFrame:
        queries = asked.groupBy("anchor_id").agg(
            F.collect_list(F.struct("positive_id", "least", "most")).alias("windows"),
            F.min("least").alias("lowest"),
            F.max("most").alias("highest"),
        )
        part: Column = F.pmod(F.xxhash64("anchor_id"), F.lit(max(parts, 1))).cast("int")
        met = visits(index, queries.join(anchors, "anchor_id"), home).withColumn("part", part)
        pairs = met.groupBy("block", "part").cogroup(spread.groupBy("block", "part"))
        return best_rows(pairs.applyInArrow(comparison(same_label, keep), FOUND), keep)

    near = checkpoint(compared(windows, True))
    reached = near.where(F.col("rank") == keep).select("anchor_id", "positive_id", F.col("score").cast("double").alias("reached"))
    narrowed = windows.join(reached, ["anchor_id", "positive_id"], "left").select(
        "anchor_id", "positive_id", F.greatest("least", "reached").alias("least"), "most"
    )
    return checkpoint(best_rows(near.unionByName(compared(narrowed, False)).drop("rank"), keep))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: int = 256,
    block_rows: int = 2000,
    sample_rows: int = 20_000,
    anchors_per_task: int = 10_000,
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its ``positives`` best rows of the same label.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``.  Vectors count in whole steps of ``1 / scale``
    rounded down, so scores are exact integers.  A negative has another label
    and a score between ``least_percent`` and ``most_percent`` of the
    positive's; a positive with a negative score has none.  Higher scores come
    first, ties by smaller ``vec_id``.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part; a shorter vector counts as followed by zeros.  A
    row with the anchor's id is never its partner; other repeated rows count
    each.  The tree is fitted on at most ``sample_rows`` rows and holds all.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    prepared, longest = of_equal_length(checkpoint(usable_rows(rows, scale)))
    index = build_index(prepared, longest, block_rows, sample_rows)
    # An id given to different rows is an anchor once.
    anchors = prepared.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = checkpoint(anchors.select("anchor_id", "row.*"))
    anywhere = anchors.select(
        "anchor_id", F.col("anchor_id").alias("positive_id"), F.lit(-np.inf).alias("least"), F.lit(np.inf).alias("most")
    )
    chosen = search(index, anchors, anywhere, True, positives, anchors_per_task).where("score >= 0")
    chosen = chosen.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).distinct()
    bounds = chosen.select(
        "anchor_id",
        "positive_id",
        F.ceil(F.col("positive_score") * least_percent / 100).cast("double").alias("least"),
        F.floor(F.col("positive_score") * most_percent / 100).cast("double").alias("most"),
    )
    found = search(index, anchors, bounds, False, negatives, anchors_per_task)
    return found.join(chosen, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
