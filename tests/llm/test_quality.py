"""Quality measures against plain counting, and the likelihood ratio's verdicts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from nearfolk.llm.quality import judge_documents


def measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + n for i, window in enumerate(windows) if often[window] > 1 for n in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures_equal_plain_counts(spark):
    random.seed(6)
    texts = [None, "", " \n\t", "é", "a b", "a b c", "\x1fa b  c\x0b\n\nc\r\n", "x y z x y z x", "a a a a a"]
    for _ in range(300):
        letters = random.choices(["a", "b", "ß", "#&", "word", "<|>"], k=random.randint(1, 5))
        texts.append("".join(random.choice(letters) + random.choice([" ", " ", "\n", "\t", "  "]) for _ in range(random.randint(1, 70))))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hashes string")
    found = judge_documents(df, df.select("doc_id").limit(0)).collect()
    for row in found:
        expected = measures(row.document.text or "")
        assert tuple(row[1:6]) == expected, repr(row.document.text)
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert row.kept is not row.base_failed and row.document.hashes == "x"
    assert len(found) == len(texts)
    assert judge_documents(df.limit(0), df.select("doc_id")).count() == 0


def test_score_is_the_mean_log_ratio(spark):
    """Few words in many buckets: none collide, so the ratio can be counted by hand."""
    rows = [(1, "good text"), (2, "good text"), (3, "bad"), (None, "bad")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,)], "doc_id long")
    judged = judge_documents(df, trusted, buckets=100_000, prior=2.0)
    found = {r.document.doc_id: r.score for r in judged.collect()}
    # 6 of 8 words and pairs are trusted: two texts of "good", "text" and their pair; "bad" twice.
    assert abs(found[1] - math.log((2 + 2) / (2 * 6 / 8 + 2))) < 1e-9
    assert abs(found[3] - math.log((0 + 2) / (2 * 6 / 8 + 2))) < 1e-9


def test_tells_junk_from_trusted_text(spark):
    random.seed(1)
    common = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(900):
        words = random.choices(common, k=80)
        rows.append((i, " ".join(word + "###" for word in words) if i % 10 == 0 else " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(900) if i % 10 and i % 3], "doc_id long")
    kept = {r.document.doc_id for r in judge_documents(df, trusted).where("kept").collect()}
    assert kept == {i for i in range(900) if i % 10}
