"""The tree of beginnings against a plain dictionary of prefixes, over one and over many shards."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from nearfolk.llm.parentheses import ParenthesisTree
from nearfolk.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plain(conversations):
    """Counts by node and the conversations that end there, from every prefix of every conversation."""
    members, ended = defaultdict(list), defaultdict(list)
    for name, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(name)
        ended[path].append(name)
    nodes = {}
    for path, names in members.items():
        below = [other for other in members if other[: len(path)] == path]
        childless = [other for other in below if not any(len(o) == len(other) + 1 and o[:-1] == other for o in below)]
        nodes[min(names), len(path)] = (
            min(members[path[:-1]]) if path else None,
            len(names),
            sum(len(other) == len(path) + 1 for other in below),
            len(childless),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            sorted(ended.get(path, [])),
        )
    return nodes


def found(spark, conversations, shards=None):
    df = spark.createDataFrame([(name, turns, 9) for name, turns in conversations], SCHEMA)
    nodes, ended = prefix_trie(df, shards)
    ends = defaultdict(list)
    for row in ended.orderBy("shard").collect():
        ends[row.conv_id, row.depth] += row.ended
    rows = nodes.collect()
    held = {(r.conv_id, r.depth): (*r[2:], ends[r.conv_id, r.depth]) for r in rows}
    assert len(held) == len(rows)
    return held


@pytest.mark.parametrize("shards", [1, 4, 13])
def test_counts_equal_those_of_all_prefixes(spark, shards):
    # Made-up chat turns: few different ones, so that many conversations begin alike or are the same.
    rng = random.Random(shards)
    turns = [("user", "hello"), ("assistant", "hi there"), ("user", ""), (None, "hello"), ("user", None), ("userh", "ello")]
    conversations = [(i, rng.choices(turns, [9, 5, 2, 1, 1, 1], k=rng.randint(0, 6))) for i in range(150)]
    conversations += [(i, turns[:3]) for i in range(200, 260)] + [(300, turns * 40), (7, turns[:1])]
    assert found(spark, conversations, shards) == plain(conversations)


def test_odd_rows(spark):
    assert found(spark, []) == {}
    assert found(spark, [(4, None), (2, [])]) == {(2, 0): (None, 2, 0, 1, 0, [2, 4])}
    assert found(spark, [(None, [("user", "left out")]), (1, [("user", "x")])]) == plain([(1, [("user", "x")])])


def test_find_close_matches_a_stack():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.randint(0, 7) for _ in range(rng.randint(1, 40))]
        shared = [0, *(rng.randint(0, min(a, b)) for a, b in zip(sizes, sizes[1:]))]
        tree = ParenthesisTree(shared, sizes)
        steps = np.diff(np.append(0, tree.excess))
        stack, close = [], {}
        for place, step in enumerate(steps.tolist()):
            if step > 0:
                stack.append(place)
            else:
                close[stack.pop()] = place
        assert not stack and tree.find_close().tolist() == [close[place] for place in tree.opens.tolist()]
