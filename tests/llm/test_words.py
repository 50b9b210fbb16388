"""Word hashes tell words apart and depend on nothing else."""

from __future__ import annotations

import random

from nearfolk.llm.words import BLOCK, PUNCTUATION, SPACES, batches, hash_grams, hash_words


def test_equal_words_equal_hashes():
    random.seed(3)
    words = [bytes(random.choices(b"abcXYZ\xc3\xa9.-", k=random.randint(1, 9))) for _ in range(90_000)]
    words += [b"x" * (BLOCK + 10), b"tail", b"y" * BLOCK]
    texts = [b"", b"  ", b" ".join(words[:50_000]), b"\n".join(words[50_000:]) + b"\t", b"", b"one"]
    hashes, first = hash_words(texts, SPACES)
    assert first.tolist() == [0, 0, 0, 50_000, 90_003, 90_003, 90_004]
    pairs = set(zip([word.lower() for word in [*words, b"one"]], hashes.tolist()))
    assert len(pairs) == len({word for word, _ in pairs}) == len({value for _, value in pairs})


def test_only_white_space_ends_words():
    hashes, first = hash_words([b"a\0b c\x1fd", b"\0", b"ab"], SPACES)
    assert first.tolist() == [0, 2, 3, 4] and len(set(hashes.tolist())) == 4


def test_punctuation_and_grams():
    hashes, first = hash_words([b"The cat, the (CAT)", b"the cat"], PUNCTUATION)
    assert first.tolist() == [0, 4, 6] and len(set(hashes.tolist())) == 2
    grams = hash_grams(hashes, 2)
    assert grams[0] == grams[2] == grams[4] != grams[1]
    assert hash_words([], SPACES)[1].tolist() == [0] and len(hash_grams(hashes, 9)) == 0


def test_batches_hold_every_text():
    texts = [b"x" * n for n in (5, 0, 50, 3, 3)]
    assert [texts[part] for part in batches(texts, 10)] == [texts[:3], texts[3:]]
    assert list(batches([])) == []
