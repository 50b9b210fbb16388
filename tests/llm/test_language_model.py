"""Word counts, exact sequence chances and Baum-Welch against plain recursions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from nearfolk.llm.language_model import END, SYMBOLS, Chain, score_texts, train


def small_chain(states: int = 3) -> Chain:
    rng = np.random.default_rng(4)
    moves, emits = rng.random((states, states)), rng.random((states, SYMBOLS))
    start = rng.random(states)
    return Chain(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))


def test_chance_is_the_sum_over_all_state_sequences():
    chain = small_chain()
    texts = [[5, 9, END], [END], [7, 7, 5, 9, 1, END]]
    found = chain.log_chances(np.concatenate(texts), np.array([0, 3, 4, 10]))
    for text, log in zip(texts, found):
        paths = np.array(np.meshgrid(*[range(3)] * len(text))).reshape(len(text), -1)
        chance = chain.start[paths[0]] * chain.emits[paths[0], text[0]]
        for before, after, symbol in zip(paths, paths[1:], text[1:]):
            chance = chance * chain.moves[before, after] * chain.emits[after, symbol]
        assert math.isclose(log, math.log(chance.sum()), rel_tol=1e-9)


def test_training_rounds_raise_the_chance():
    rng = np.random.default_rng(2)
    texts = [[*rng.integers(50 * (i % 2), 50 * (i % 2) + 50, rng.integers(1, 200)), END] for i in range(80)]
    symbols, first = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    shares = np.bincount(symbols, minlength=SYMBOLS) / len(symbols) + 1e-6
    chain, chances = Chain.initial(shares / shares.sum(), 2), []
    for _ in range(6):
        counts = chain.count(symbols, first)
        assert math.isclose(counts[:, -SYMBOLS:].sum(), len(symbols), rel_tol=1e-9)
        chances.append(chain.log_chances(symbols, first).sum())
        chain = Chain.from_counts(counts, shares / shares.sum())
    assert chances == sorted(chances) and chances[-1] > chances[0] + 0.5 * len(symbols)


def test_base_score_and_held_out_chance(spark):
    random.seed(3)
    vocabularies = [[f"{letter}{i}" for i in range(300)] for letter in "abc"]
    texts = [" ".join(random.choices(vocabularies[i % 3], k=random.randint(0, 90))).title() for i in range(600)]
    texts += [None, "new words\nonly", "a1", "a1", "b2 " * 30_000]
    df = spark.createDataFrame([(i if i != 602 else None, text, 1.5) for i, text in enumerate(texts)], "doc_id long, text string, score double")
    known = texts[:500]
    tokens = Counter(word for text in known for word in [*text.lower().split(), None])
    every = sum(tokens.values()) + 0.1 * (len(tokens) + 1)
    for frequent in (50, 5000):
        model = train(df.where("doc_id < 500"), states=4, rounds=2, frequent_words=frequent)
        assert (model.tokens, model.words) == (sum(tokens.values()), len(tokens))
        rows = score_texts(df, model).collect()
        assert len(rows) == len(texts)
        for row in rows:
            read = [*(texts[602 if row.doc_id is None else row.doc_id] or "").lower().split(), None]
            base = sum(math.log10((tokens[word] + 0.1) / every) for word in read)
            assert math.isclose(row.base_score, base, rel_tol=1e-9)
            assert (row.n_tokens, row.n_known) == (len(read), sum(tokens[word] > 0 for word in read))
        new = [row for row in rows if row.doc_id and 500 <= row.doc_id < 600]
        assert sum(row.score for row in new) > 0.9 * sum(row.base_score for row in new)
    assert score_texts(df.limit(0), model).count() == 0
    empty = train(df.limit(0))
    assert score_texts(df.limit(3), empty).count() == 3


def test_states_differ_when_tasks_read_few_texts(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"{'ab'[i % 2]}{n}" for n in range(40)], k=200)) for i in range(24)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(24)
    model = train(df, states=2)
    assert np.ptp(model.chain.emits, axis=0).max() > 0.01
    rows = score_texts(df, model).collect()
    assert sum(row.score for row in rows) > 0.95 * sum(row.base_score for row in rows)
