"""Lowest-id strangers and full stranger listings against brute force."""

from __future__ import annotations

import random

import pytest

from nearfolk.operators.strangers import stranger_pairs


def _case(seed, n_users=23, density=0.6):
    rnd = random.Random(seed)
    ids = sorted(rnd.sample(range(1000), n_users))
    overlap = set()
    for u in ids:
        for v in ids:
            if u != v and rnd.random() < density:
                overlap.add((u, v))
    # User ids[0] overlaps everybody (a kiosk-like account); ids[1] overlaps nobody, not even itself.
    overlap |= {(ids[0], v) for v in ids}
    overlap = {(u, v) for u, v in overlap if ids[1] not in (u, v)}
    overlap |= {(u, u) for u in ids if u != ids[1]}
    return ids, overlap


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("chunk", [1, 2, 5, 256])
@pytest.mark.parametrize("exclude_self", [True, False])
def test_lowest_strangers(spark, seed, chunk, exclude_self):
    ids, overlap = _case(seed)
    users = spark.createDataFrame([(u,) for u in ids], "user_id bigint")
    ov = spark.createDataFrame(sorted(overlap), "user_id bigint, neighbor_id bigint")
    k = 3
    got = sorted(tuple(r) for r in stranger_pairs(users, ov, exclude_self, k=k, chunk=chunk).collect())
    want = []
    for u in ids:
        others = [v for v in ids if (u, v) not in overlap and not (exclude_self and v == u)]
        want += [(u, v) for v in others[:k]]
    assert got == sorted(want)


def test_all_strangers(spark):
    ids, overlap = _case(3)
    users = spark.createDataFrame([(u,) for u in ids], "user_id bigint")
    ov = spark.createDataFrame(sorted(overlap), "user_id bigint, neighbor_id bigint")
    got = sorted(tuple(r) for r in stranger_pairs(users, ov, exclude_self=True).collect())
    want = sorted((u, v) for u in ids for v in ids if u != v and (u, v) not in overlap)
    assert got == want
