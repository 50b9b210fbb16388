"""Fingerprints and near-duplicate groups against a pairwise search."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from nearfolk.llm import simhash
from nearfolk.operators.components import connected_components


def groups_by_pairs(points: dict, distance: int) -> dict:
    """Smallest reachable id per id, by comparing every pair."""
    smallest = {i: i for i in points}
    changed = True
    while changed:
        changed = False
        for i, x in points.items():
            for j, y in points.items():
                if (x ^ y).bit_count() <= distance and smallest[j] < smallest[i]:
                    smallest[i], changed = smallest[j], True
    return smallest


def test_fingerprint_counts_every_shingle():
    text = "A b c d a B c d a b c"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) == expected
    assert simhash.fingerprint(b"Only two", 3) == xxhash.xxh64_intdigest("only two", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \t\n", 3) == 0


def test_links_equal_pairwise_search(spark):
    random.seed(5)
    points = [random.getrandbits(64) for _ in range(900)]
    for _ in range(900):
        bits = random.sample(range(64), random.choice([1, 2, 3, 3, 4, 5]))
        points.append(random.choice(points) ^ sum(1 << bit for bit in bits))
    points = dict(enumerate(dict.fromkeys(points)))
    signed = np.array(list(points.values()), np.uint64).view(np.int64).tolist()
    distinct = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    links = simhash.near_links(distinct, 3, shard_rows=100, sample_rows=700)
    root = {r.node: r.root for r in connected_components(links).collect()}
    found = [root.get(x, x) for x in signed]
    expected = groups_by_pairs(points, 3)
    same = {}
    for i, label in enumerate(found):
        assert same.setdefault(label, expected[i]) == expected[i]
    assert len(set(found)) == len(set(expected.values()))


def test_long_chain_is_one_component(spark):
    nodes = list(range(300))
    random.seed(1)
    random.shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (1000, 1001), (7, 7), (None, 3)], "a long, b long")
    root = {r.node: r.root for r in connected_components(links).collect()}
    assert root == {**{i: 0 for i in range(300)}, 1000: 1000, 1001: 1000}


@pytest.mark.parametrize("rows", [0, 1])
def test_odd_rows(spark, rows):
    text = "the quick brown fox jumps over the lazy dog " * 400
    data = [(9, text, 1), (4, text, 2), (4, text, 2), (None, text, 3), (7, None, 4), (3, "", 5), (8, "other words here", 6)]
    df = spark.createDataFrame(data * rows, "doc_id long, text string, component_id int")
    found = sorted(((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(df).collect()))
    assert found == [(-1, 4), (3, 3), (4, 4), (4, 4), (7, 3), (8, 8), (9, 4)] * rows


def test_deals_every_point_within_reach():
    """Each pair within the radius over a half meets in at least one shard."""
    rng = np.random.default_rng(2)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    points[1500:] = points[:1500] ^ (np.uint64(1) << rng.integers(0, 32, 1500, dtype=np.uint64))
    half = np.uint64(simhash.HALVES[0])
    tree = simhash.fit_tree(points[::7], half, 1, 20, shards := [])
    assert len(shards) > 8
    shards_of = [set() for _ in points]
    for shard, rows in simhash.route(tree, points, np.arange(len(points)), half, 1):
        for row in rows:
            shards_of[row].add(shard)
    assert all(shards_of[i] & shards_of[i + 1500] for i in range(1500))


def test_one_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog " * 400
    data = [(9, text, 1), (4, text, 2), (4, text, 2), (None, text, 3), (7, None, 4), (3, "", 5), (8, "other words here", 6)]
    df = spark.createDataFrame(data, "doc_id long, text string, stays int")
    assert sorted(simhash.drop_near_duplicates(df).collect()) == [(3, "", 5), (4, text, 2), (8, "other words here", 6)]
