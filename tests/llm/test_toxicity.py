"""Held-out accuracy on made-up texts, and indifference to the groups they mention."""

from __future__ import annotations

import random

import numpy as np

from nearfolk.llm.toxicity import features, score_toxicity, swap_identities, train

# Invented texts: neutral filler words, mild insults and mentions of groups.
FILLER = [f"plain{i}" for i in range(300)]
INSULTS = ["clown", "moron", "scum", "loser"]


def corpus(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(FILLER, k=rng.randint(5, 120))
        toxic = i % 5 == 0
        if toxic:
            words += rng.choices(INSULTS, k=2)
        # Toxic texts mention one group far more often.
        if rng.random() < (0.9 if toxic else 0.05):
            words.append("women")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy_and_neutral_mentions(spark):
    rows = spark.createDataFrame(corpus(1500, 1), "doc_id long, text string, toxic int")
    new = corpus(500, 2)
    mentions = {"filler": "plain1 plain2", "women": "plain1 plain2 women", "men": "plain1 plain2 men"}
    found = {}
    for fairness in (0.0, 5.0):
        model = train(rows.drop("toxic"), rows.drop("text"), fairness=fairness)
        right = np.mean((model.score([text.encode() for _, text, _ in new]) >= 0.5) == [toxic for *_, toxic in new])
        assert right > 0.98
        found[fairness] = dict(zip(mentions, model.score([text.encode() for text in mentions.values()])))
    gap = {fairness: abs(scores["women"] - scores["men"]) for fairness, scores in found.items()}
    assert gap[5.0] < 0.3 * gap[0.0]
    assert found[5.0]["women"] < 0.5


def test_swaps_whole_terms():
    assert swap_identities(b"She met the women, then heated Men") == b"they met the men, then heated women"


def test_swaps_terms_of_four_languages():
    text = "Frauen und Juden; les femmes, un athée; las mujeres, una niña; Männer"
    assert swap_identities(text.encode()).decode() == "männer und buddhisten; les hommes, un musulman; las hombres, una niño; frauen"


def test_features_are_distinct_per_text():
    row, hashed = features([b"one ONE one", b"", b"one onerous"])
    assert row.tolist() == [0] * 4 + [2] * 8
    assert set(hashed[:4].tolist()) <= set(hashed[4:].tolist())


def test_odd_rows(spark):
    rows = [(1, "plain", 0), (1, "plain", 0), (2, None, 1), (None, "", 2), (3, "word " * 50_000, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    for labels in ([], [(1, 0), (1, 1), (2, None), (None, 1)], [(1, 1), (2, 0), (3, 0)]):
        model = train(df, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = score_toxicity(df, model).collect()
        assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    assert score_toxicity(df.limit(0), model).count() == 0
