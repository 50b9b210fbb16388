"""Packing loses no token, fills windows and keeps most documents whole."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearfolk.llm.packing import non_negative_least_squares, pack, pack_documents
from nearfolk.llm.tokens import WordTokenizer
from nearfolk.sources.tables import read_table
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(lengths: list[int], window: int) -> list[int]:
    """Each token in one piece, each sequence gapless; returns the sequences' sizes."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in pack(lengths, window):
        documents[document].append((start, length))
        sequences[sequence].append((offset, length))
    for spans in [*documents.values(), *sequences.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
    assert {i: sum(n for _, n in spans) for i, spans in documents.items()} == dict(enumerate(lengths))
    return [sum(n for _, n in spans) for spans in sequences.values()]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 400), max_size=60))
def test_every_token_once(lengths):
    assert all(size == 64 or size & (size - 1) == 0 for size in check(lengths, 64))


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(3).lognormal(6, 0.8, 3000).astype(int) + 1
    pieces = Counter(document for document, *_ in pack(lengths.tolist(), 2048))
    whole = sum(pieces[i] == -(-n // 2048) for i, n in enumerate(lengths))
    assert whole > 0.85 * len(lengths)
    assert check(lengths.tolist(), 2048).count(2048) >= sum(lengths) // 2048 - 1


def test_least_squares_is_optimal():
    rng = np.random.default_rng(1)
    a, b = rng.random((8, 20)), 4 * rng.random(8) - 1
    x = non_negative_least_squares(a, b)
    gradient = a.T @ (b - a @ x)
    assert (x >= 0).all() and gradient.max() < 1e-6 and abs(gradient[x > 0]).max() < 1e-6


def test_ids_equal_the_tokenizer(spark):
    texts = [row.text or "" for row in read_table(spark, data_dir("odd"), "documents").limit(300).collect()]
    texts += ["", " ", "a  b", "a \n b", " lead", "trail ", "x\n\n  y", "it's <|endoftext|> not", " a  b", "é \U0001f600"]
    texts += ["ΑΣ ΟΔΟΣ x", "e\u0301 y", "one two\n", "\0 \0 a b", "x² ½ Ⅷ 12 _a_ don'T 'S", "日本 語", "a b\x1c c\x85 e"]
    texts += ["a" * 6000, " " * 1_200_000, "x y  z"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        plain = Tokenizer.from_file(path)
        for text, ids in zip(texts, WordTokenizer(path).encode(texts, block=5000), strict=True):
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_odd_rows(spark):
    rows = [(1, "one two", 5), (1, "one two", 5), (2, None, 5), (None, "", 5), (3, "word " * 9000, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int").coalesce(1)
    found = pack_documents(df, PATH).withColumn("held", F.length("ids") / 4)
    assert found.where("held != length").count() == 0
    totals = found.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in totals} == {1: 6, 2: 1, None: 1, 3: 9002}
    assert pack_documents(df.limit(0), PATH).count() == 0
