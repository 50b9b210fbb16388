"""Samples are bounded, repeatable and whole where the table is small."""

from __future__ import annotations

from nearfolk.llm.sampling import sample_by_hash


def test_sizes(spark):
    rows = spark.range(20_000)
    for limit in (0, 1, 500, 19_999):
        found = {r.id for r in sample_by_hash(rows, "id", limit).collect()}
        assert len(found) == limit
        assert found == {r.id for r in sample_by_hash(rows.repartition(7), "id", limit).collect()}
    assert sample_by_hash(rows, "id", 30_000).count() == 20_000
    assert sample_by_hash(rows.limit(0), "id", 5).count() == 0
