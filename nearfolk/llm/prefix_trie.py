"""The tree of conversation beginnings, and what storing each shared beginning once would save.

Conversations are sorted by their turns and dealt to shards as ranges, so that
each shard holds a connected part of the tree, however many conversations begin
alike.  A shard encodes its part as balanced parentheses.  Only the nodes on its
first and its last path, its spines, can go on in other shards; these few are
merged in a tree of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfolk.config import run_path
from nearfolk.llm.parentheses import ParenthesisTree
from nearfolk.sources.sinks import write_table

COUNTS = "conv_id long, n_convs long, n_children long, n_leaves long, saved long"
#: ``spine`` is 1 on a shard's first path, 2 on its last one where that has left the first, else 0.
PARTS = f"shard int, spine int, depth long, {COUNTS}, parent_spine int, parent_conv_id long, key binary, length long, ended array<long>"
MERGED = f"shard int, spine int, depth long, {COUNTS}, parent_conv_id long, repeated boolean"


def shared_length(path: list[bytes], other: list[bytes]) -> int:
    """How many elements two paths share from their beginning."""
    for i, (a, b) in enumerate(zip(path, other)):
        if a != b:
            return i
    return min(len(path), len(other))


def least_below(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node, the least of ``values`` over it and all below."""
    found = values.tolist()
    for node, parent in zip(range(len(found) - 1, 0, -1), parents[:0:-1].tolist()):
        if found[node] < found[parent]:
            found[parent] = found[node]
    return np.array(found)


def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node of a shard's sorted paths; those of spine nodes leave out what lies on a spine."""
    last: list[bytes] = []
    shared, sizes, names = [], [], []
    keys, lengths = [b""], [0]
    for batch in batches:
        for name, path, sized in zip(*(batch[column].to_pylist() for column in ("conv_id", "path", "lengths"))):
            common = shared_length(path, last)
            shared.append(common)
            sizes.append(len(path))
            names.append(name)
            keys += path[common:]
            lengths += sized[common:]
            last = path
    if not names:
        return
    tree = ParenthesisTree(shared, sizes)
    parents, length, conversations = tree.parents(), np.array(lengths), np.array(names)
    spine = np.zeros(len(keys), np.int64)
    node = int(tree.ends[-1])
    while node >= 0:
        spine[node] = 2
        node = int(parents[node])
    spine[: sizes[0] + 1] = 1
    inside = spine == 0

    ending, first = np.unique(tree.ends, return_index=True)
    least = np.full(len(keys), np.iinfo(np.int64).max)
    # Equal paths are in the order of their conversations.
    least[ending] = conversations[first]
    least = least_below(parents, least)
    members = tree.subtree_sum(np.bincount(tree.ends, minlength=len(keys)))
    ended: list[list[int] | None] = [None] * len(keys)
    for at, some in zip(ending.tolist(), np.split(conversations, first[1:])):
        ended[at] = some.tolist()
    leaves = np.where(inside, tree.leaves(), tree.subtree_sum((tree.size == 1) & inside))
    columns = {
        "shard": np.full(len(keys), TaskContext.get().partitionId()),
        "spine": spine,
        "depth": tree.depth,
        "conv_id": least,
        "n_convs": members,
        "n_children": np.bincount(parents[inside], minlength=len(keys)),
        "n_leaves": leaves,
        "saved": tree.subtree_sum((members - 1) * length * inside),
        "parent_spine": spine[parents],
        "parent_conv_id": least[parents],
        "key": [key if on_spine else None for key, on_spine in zip(keys, spine.tolist())],
        "length": length,
        "ended": ended,
    }
    yield from _batches(columns, PARTS)


def merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same counts for whole spine nodes, on each of the rows that describe a part of them."""
    held = list(batches)
    if not any(batch.num_rows for batch in held):
        return
    rows = pa.Table.from_batches(held).sort_by([(name, "ascending") for name in ("shard", "spine", "depth")])
    depths, keys = rows["depth"].to_pylist(), rows["key"].to_pylist()
    path: list[bytes] = []
    nodes: list[int] = []
    shared, sizes, node_of = [], [], []
    spines = list(zip(rows["shard"].to_pylist(), rows["spine"].to_pylist()))
    begins = [i for i, spine in enumerate(spines) if i == 0 or spine != spines[i - 1]]
    count = 0
    for begin, end in zip(begins, [*begins[1:], len(depths)]):
        # A last path goes on from the first one of its shard; the root has an empty key.
        whole = path[: depths[begin]] + keys[begin:end]
        common = shared_length(whole, path)
        nodes = nodes[:common] + list(range(count, count + len(whole) - common))
        count += len(whole) - common
        shared.append(max(common - 1, 0))
        sizes.append(len(whole) - 1)
        node_of += nodes[depths[begin] :]
        path = whole
    tree, at = ParenthesisTree(shared, sizes), np.array(node_of)
    parents = tree.parents()

    def total(column: str) -> np.ndarray:
        sums = np.zeros(count, np.int64)
        np.add.at(sums, at, rows[column].to_numpy())
        return sums

    length, least = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    length[at] = rows["length"].to_numpy()
    np.minimum.at(least, at, rows["conv_id"].to_numpy())
    members = total("n_convs")
    children = total("n_children") + np.bincount(parents[1:], minlength=count)
    leaves = total("n_leaves") + tree.subtree_sum(children == 0)
    saved = total("saved") + tree.subtree_sum((members - 1) * length)
    repeated = np.ones(len(at), bool)
    repeated[np.unique(at, return_index=True)[1]] = False
    columns = {name: rows[name].to_numpy() for name in ("shard", "spine", "depth")} | {
        "conv_id": least[at],
        "n_convs": members[at],
        "n_children": children[at],
        "n_leaves": leaves[at],
        "saved": saved[at],
        "parent_conv_id": least[parents[at]],
        "repeated": repeated,
    }
    yield from _batches(columns, MERGED)


def _batches(columns: dict, schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    types = dict(column.split(" ") for column in schema.split(", "))
    table = pa.table([pa.array(columns[name], kinds[kind]) for name, kind in types.items()], names=list(types))
    yield from table.to_batches(max_chunksize=10_000)


def _turn_key(turn: Column) -> Column:
    """Digest of a turn's role and text; the role's length keeps it apart from the text."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of ``conversations`` as nodes of a tree, and which conversations end at each.

    ``conversations`` holds ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``, null ones counting as empty.  Rows without an id are
    left out; a conversation without turns ends at the root; rows with the same
    id count each; other columns are ignored.

    The first table has one row per node, known by its ``depth`` and its
    smallest conversation ``conv_id``: ``parent_conv_id``, null for the root,
    ``n_convs`` that begin so, ``n_children``, ``n_leaves`` below, and
    ``saved``, the characters of its last text and of those below that repeat.
    The second has ``conv_id``, ``depth`` and ``ended``, the ascending ids of
    conversations that end there; where these lie in several shards, the node
    has one row for each, with rising ids in the order of ``shard``.  The number
    of ``shards`` is left to Spark unless given.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.transform(turns, _turn_key).alias("path"),
        F.transform(turns, lambda turn: F.coalesce(F.length(turn["text"]), F.lit(0)).cast("long")).alias("lengths"),
    )
    # Finding the ranges reads the paths once more than sorting them.
    paths = write_table(paths, run_path(spark, "conversation_paths"))
    count = [] if shards is None else [shards]
    ordered = paths.repartitionByRange(*count, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = write_table(ordered.mapInArrow(encode_shard, PARTS), run_path(spark, "conversation_tree"))
    # Two paths for each shard.
    spines = parts.where("spine > 0").drop("ended").repartition(1).mapInArrow(merge_spines, MERGED)
    spines = write_table(spines, run_path(spark, "conversation_spines"))

    counts = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    above = spines.select("shard", F.col("spine").alias("parent_spine"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    inner = parts.where("spine = 0").join(above, ["shard", "parent_spine", "depth"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    on_spine = spines.where("not repeated").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    whole = spines.select("shard", "spine", "depth", F.col("conv_id").alias("whole"))
    ended = parts.where("ended is not null").join(whole, ["shard", "spine", "depth"], "left")
    ended = ended.select(F.coalesce("whole", "conv_id").alias("conv_id"), "depth", "shard", "ended")
    return inner.select(counts).unionAll(on_spine.select(counts)), ended
