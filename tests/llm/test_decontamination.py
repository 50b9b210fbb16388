"""Tiling against a direct search for the longest common passage, and planted passages."""

from __future__ import annotations

import random

from nearfolk.llm.decontamination import Passages, benchmark_overlaps, without_benchmark


def tiled_words(item: list, text: list, min_words: int) -> int:
    """Words covered when the longest free common passage is marked until none is left."""
    item, text, covered = list(item), list(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < min_words:
            return covered
        item[i : i + n], text[j : j + n], covered = [None] * n, [None] * n, covered + n


def test_equals_direct_search():
    random.seed(8)
    for _ in range(60):
        item = random.choices("abcd", k=random.randint(3, 30))
        text = random.choices("abcde", k=40)
        cut = random.randint(0, len(item))
        text[10:10] = item[cut:] + ["e"] + item[:cut]
        found = list(Passages([7], [" ".join(item).encode()], 3, 0.05).found_in([b"", " ".join(text).encode()]))
        covered = tiled_words(item, text, 3)
        assert [(row, name, round(share * len(item))) for row, name, share, _ in found] == [(1, 7, covered)]
        for i, j, n in found[0][3]:
            assert item[i : i + n] == text[j : j + n]


def test_one_word_repeated_a_million_times():
    item, text = b"so " * 200, b"so " * 1_000_000
    [(_, _, share, tiles)] = Passages([7], [item], 5, 0.8).found_in([text])
    assert (share, tiles) == (1, [(0, 0, 200)])


def test_often_repeated_runs_are_tiled_alike(monkeypatch):
    random.seed(9)
    for _ in range(40):
        item = random.choices("ab", k=random.randint(4, 14))
        text = random.choices("ab", k=150)
        monkeypatch.setattr("nearfolk.llm.decontamination.PAIRS", random.choice([7, 1 << 20]))
        [(_, _, share, _)] = Passages([7], [" ".join(item).encode()], 2, 0.0).found_in([" ".join(text).encode()])
        assert round(share * len(item)) == tiled_words(item, text, 2)


def test_finds_reordered_items_in_any_block(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(3000)]
    items = {i: random.sample(words, 40) for i in range(30)}
    rows = []
    for i, item in items.items():
        filler = random.sample(words, 300)
        rows.append((i, " ".join(filler[:150] + item[20:] + ["Und"] + item[:20] + filler[150:]).upper(), "x"))
        rows.append((100 + i, " ".join(filler[:150] + item[:25] + filler[150:]), "x"))
    rows += [(None, " ".join(items[3]), "x"), (None, None, "x"), (200, "", "x"), (201, "short one", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = [(i, ", ".join(item)) for i, item in items.items()]
    benchmark = spark.createDataFrame([*items, items[0], (90, None), (91, "Short one!"), (92, "..."), (93, "one short")], "item_id long, text string")
    for size in (1 << 20, 3000):
        found = benchmark_overlaps(documents, benchmark, block_bytes=size).collect()
        expected = [(i, i) for i in range(30)] + [(None, 3), (201, 91)]
        assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted(expected, key=str)
        assert all(r.coverage == 1 for r in found)
        left = without_benchmark(documents, benchmark, block_bytes=size)
        assert left.columns == documents.columns
        assert sorted((r.doc_id or 0) for r in left.collect()) == [0, *range(100, 130), 200]
    assert without_benchmark(documents, benchmark.limit(0)).count() == len(rows)
    assert benchmark_overlaps(documents.limit(0), benchmark).count() == 0
