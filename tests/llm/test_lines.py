"""Dropping shared lines against a plain count of every line."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from nearfolk.llm.lines import drop_shared_lines

SPACE = " \t\n\v\f\r"


def by_counting(texts: dict, min_chars: int, min_documents: int) -> dict:
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for name, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(name)

    def stays(name, line):
        held = holders[key(line)]
        return len(key(line)) < min_chars or len(held) < min_documents or name == max(held)

    return {name: "\n".join(line for line in (text or "").split("\n") if stays(name, line)) for name, text in texts.items()}


@pytest.mark.parametrize("partitions", [1, 40])
def test_equals_plain_count(spark, partitions):
    random.seed(4)
    lines = [f"{'Überall Line number' if i % 3 else 'short'} {i}" for i in range(60)] + [""]
    weights = [300] * 2 + [1] * 59
    texts = {i: "\n".join(random.choice(["", " ", "\t"]) + random.choice([x, x.upper()]) for x in random.choices(lines, weights, k=6)) for i in range(400)}
    texts |= {1000: None, 1001: "", 1002: "\n\n"}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, keep string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = drop_shared_lines(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: r.text for r in found} == by_counting(texts, 20, 3)
    assert all(r.n_lines == (texts[r.doc_id] or "").count("\n") + 1 and r.keep == "x" for r in found)
    assert sum(r.n_dropped for r in found) > 500


def test_odd_rows(spark):
    line = "a line that many documents share"
    rows = [(5, line), (5, line), (5, f"x\n{line}"), (None, line), (None, f"{line}\ny"), (2, f"{line}\n{line}"), (1, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in drop_shared_lines(df).collect())
    assert found == [(0, "", 1), (0, "y", 1), (1, "", 0), (2, "", 2), (5, line, 0), (5, line, 0), (5, f"x\n{line}", 0)]
    assert drop_shared_lines(df.limit(0)).count() == 0
