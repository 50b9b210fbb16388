"""Words of many texts as 64-bit Karp-Rabin hashes, computed with array operations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 18


def byte_classes(separators: bytes) -> np.ndarray:
    """Maps each byte to itself with A-Z in lower case, or to 0 where it separates words; a space must."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    # No text in UTF-8 holds this byte.
    table[0] = 255
    table[list(separators)] = 0
    return table


SPACES = byte_classes(b" \t\n\v\f\r")
#: ASCII other than letters and digits separates words; all other characters belong to them.
PUNCTUATION = byte_classes(bytes(c for c in range(128) if not chr(c).isalnum()))

_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.cumprod(np.full(BLOCK + 1, BASE, np.uint64))


def batches(texts: Sequence[bytes], size: int = 1 << 21) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``size`` bytes, so that working arrays stay small."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield slice(first, i + 1)
            first, held = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def hash_words(texts: Sequence[bytes], classes: np.ndarray, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (one more at the end).

    With ``stem``, words longer than that many bytes are hashed by their beginning.
    """
    folded = classes[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    inside = np.concatenate([[False], folded != 0])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        begin = starts[word]
        until = max(word + 1, np.searchsorted(ends, begin + BLOCK, "right"))
        last = ends[word:until] if stem is None else np.minimum(ends[word:until], starts[word:until] + stem)
        hashes[word:until] = _hash_block(folded[begin : ends[until - 1]], starts[word:until] - begin, last - begin)
        word = until
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)])


def _hash_block(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers = _powers if len(folded) <= BLOCK else np.cumprod(np.full(len(folded) + 1, BASE, np.uint64))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_values[folded] * powers[: len(folded)])])
    # Shifted as if each word began at the same place.
    return mix((prefix[ends] - prefix[starts]) * _powers[BLOCK - starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_grams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, by a rolling polynomial over their hashes."""
    count = max(0, len(words) - length + 1)
    grams = np.zeros(count, np.uint64)
    for i in range(length):
        grams = grams * BASE + words[i : i + count]
    return mix(grams)
