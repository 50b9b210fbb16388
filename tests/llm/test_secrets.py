"""Pattern findings in awkward places, and the network on made-up credentials."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from nearfolk.llm.secrets import Network, candidates, find_secrets, labelled_by_patterns, pattern_spans, surroundings, touching, train

# All credentials here are random characters made up for the test.


def made_up(rng: random.Random, alphabet: str = string.ascii_letters + string.digits, k: int = 32) -> str:
    return "7" + "".join(rng.choices(alphabet, k=k))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('Token = "abc123"', [("assign", 0, 15)]),
        ("password = token = abcdef", []),
        ("secret:short", []),
        ("API_KEY:'a/b+c=' apikey=.......", [("assign", 0, 15), ("assign", 17, 31)]),
        ("paſſword=abcdef toKen=abcdef", []),
        ("é AKIA" + "A" * 16 + " AKIA" + "B" * 15, [("access", 2, 22)]),
        ("x" + "0af" * 8 + "g" + "a" * 23, [("hex", 1, 25)]),
        ("token=" + "a1" * 12, [("assign", 0, 30), ("hex", 6, 30)]),
    ],
)
def test_patterns(text, spans):
    assert pattern_spans(text) == spans


def test_candidates_are_long_tokens_with_digits():
    assert candidates("averyveryverylongword 12345678901234567 x=a-b_c/d+e0123456==.") == [(22, 39), (42, 60)]


def test_touching_equals_comparing_all():
    rng = random.Random(4)
    for _ in range(200):
        cuts = [sorted(rng.sample(range(60), 2 * rng.randint(0, 9))) for _ in range(4)]
        places, *kinds = ([*zip(one[::2], one[1::2])] for one in cuts)
        spans = [(kind, *span) for kind, found in zip("abc", kinds) for span in found]
        expected = [(s, e, sorted(a for _, a, b in spans if a < e and s < b)) for s, e in places]
        assert list(touching(spans, places)) == expected


def test_long_list_of_hashes(spark):
    rng = random.Random(5)
    text = "\n".join(made_up(rng, "0123456789abcdef", 39) for _ in range(100_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert labelled_by_patterns(df).where("secret").count() == 200_000
    [row] = find_secrets(df, Network.initial()).selectExpr("size(spans) AS n").collect()
    assert row.n == 100_000


def test_network_finds_unannounced_secrets(spark):
    rng = random.Random(1)
    words = ["plain", "words", "and", "more"]

    def other():
        return rng.choice([f"https-example-page-{rng.randint(1, 99)}-{rng.choice(words)}", f"{rng.randint(10**16, 10**17)}", f"report_2024_final_{rng.choice(words)}"])

    rows = []
    for i in range(900):
        text = " ".join(rng.choices(words, k=20))
        rows.append((i, f"{text} token={made_up(rng)} {text}" if i % 2 else f"{text} {other()} {text}"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    network = train(labelled_by_patterns(df))
    new = [(i, f"we keep {made_up(rng) if i % 2 else other()} here") for i in range(400)]
    found = find_secrets(spark.createDataFrame(new, "doc_id long, text string"), network).collect()
    right = np.mean([(len(row.spans) == 1) == (row.doc_id % 2 == 1) for row in found])
    assert right > 0.9
    assert {span.kind for row in found for span in row.spans} == {"model"}


def test_network_reads_candidates_to_their_end(spark):
    rng = random.Random(2)
    folders = ["com", "services", "archive", "reports", "public", "images"]

    def path(parts: int) -> str:
        return "/".join([*rng.choices(folders, k=parts), f"T{rng.randint(10**7, 10**8)}", ""])

    rows = []
    for i in range(1200):
        last = made_up(rng, "0123456789abcdef", 31) if i % 2 else rng.choice(folders)
        rows.append((i, f"see {path(rng.randint(0, 12))}{last} for more"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    network = train(labelled_by_patterns(df))
    # Random letters of both cases are no finding of any pattern.
    new = [(i, f"see {path(12)}{made_up(rng, '0123456789abcdefABCDEF', 31) if i % 2 else rng.choice(folders)} for more") for i in range(200)]
    found = find_secrets(spark.createDataFrame(new, "doc_id long, text string"), network).collect()
    right = np.mean([(len(row.spans) == 1) == (row.doc_id % 2 == 1) for row in found])
    assert right > 0.9


def test_rare_doubtful_secrets_are_recalled(spark):
    rng = random.Random(3)
    # Nothing tells these secrets from the others, so that the chance of each is low.
    texts = [f"we keep {made_up(rng)} here, with all that belongs to it" for _ in range(1500)]
    found = [(surroundings(text, *candidates(text)[0]), i % 10 == 0) for i, text in enumerate(texts)]
    network = train(spark.createDataFrame(found, "read binary, secret boolean"))
    scores = network.score([read for read, secret in found if secret])
    assert np.mean(scores >= network.threshold) > 0.9


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "token=abcdef", "x"), (2, "é token=abcdef " * 3000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    network = train(labelled_by_patterns(df))
    found = find_secrets(df, network).collect()
    assert sorted(len(row.spans) for row in found) == [0, 0, 1, 3000]
    assert find_secrets(df.limit(0), network).count() == 0
