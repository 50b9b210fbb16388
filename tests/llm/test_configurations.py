"""Every piece has a place of its own, and hardly more sequences are used than tokens need."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearfolk.llm import jobs
from nearfolk.llm.configurations import Layout, best_configuration, pack_whole_documents, place
from nearfolk.sources.tables import read_table
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequences(lengths: list[int], window: int) -> int:
    """The number of sequences, after checking that pieces fill each from 0 on without gaps."""
    layout = Layout(dict(Counter(lengths)), window, rounds=200)
    rules = np.array(sorted(layout.rules), np.int64).reshape(-1, 5)
    held, seen = defaultdict(list), Counter()
    for length in lengths:
        sequence, offset = place(rules, np.array([length]), np.array([seen[length]]))
        seen[length] += 1
        held[int(sequence[0])].append((int(offset[0]), length))
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= window
    return len(held)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_every_piece_has_a_place(lengths):
    used = sequences(lengths, 64)
    # First fit never needs more than twice the space.
    assert used <= 2 * sum(lengths) / 64 + 1


def test_few_more_sequences_than_tokens_need():
    lengths = np.minimum(np.random.default_rng(3).lognormal(6, 0.8, 5000).astype(int) + 1, 4096).tolist()
    assert sequences(lengths, 4096) <= 1.005 * sum(lengths) / 4096 + 1


def test_exact_pairs_are_found():
    assert sequences([40, 24] * 50 + [33, 31] * 30, 64) == 80


def test_best_configuration_is_the_dearest():
    rng = np.random.default_rng(5)
    for _ in range(20):
        sizes, prices = np.array([2, 3, 5, 7]), rng.random(4)
        plain = max(
            a * prices[0] + b * prices[1] + c * prices[2] + d * prices[3]
            for a in range(9) for b in range(6) for c in range(4) for d in range(3)
            if 2 * a + 3 * b + 5 * c + 7 * d <= 16
        )
        uses = best_configuration(sizes, prices, 16)
        assert uses @ sizes <= 16 and np.isclose(uses @ prices, plain)


def test_odd_rows(spark):
    rows = [(1, "one two", 5), (1, "one two", 5), (2, None, 5), (None, "", 5), (3, "word " * 9000, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(3)
    found = pack_whole_documents(df, PATH).collect()
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length) for r in found) == [
        (0, 0, 0, 1), (1, 0, 0, 3), (1, 0, 0, 3), (2, 0, 0, 1), (3, 0, 0, 4096), (3, 1, 4096, 4096), (3, 2, 8192, 809)
    ]
    assert all(len(r.ids) == 4 * r.length for r in found) and len({r.sequence_id for r in found}) == 3
    assert pack_whole_documents(df.limit(0), PATH).count() == 0


def test_job_gives_checksums_of_the_tokenizer_s_ids(spark):
    texts = {r.doc_id: r.text for r in read_table(spark, data_dir("sf0.001"), "documents").collect()}
    plain, found = Tokenizer.from_file(PATH), defaultdict(list)
    for row in jobs.whole_document_sequences(spark, data_dir("sf0.001")).collect():
        found[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
    for name, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected = [(i // 4096, i, len(ids[i : i + 4096]), crc32(ids[i : i + 4096].tobytes())) for i in range(0, len(ids), 4096)]
        assert sorted(found[name]) == expected
