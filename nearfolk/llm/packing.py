"""Packing of tokenised documents into training windows by non-negative least squares.

The remainders of documents after their full windows are counted by length.
All combinations of a few lengths that fill a window are enumerated, and the
number of times to use each is the non-negative least-squares solution against
that histogram, rounded down.  What is left over is cut to fill the gaps, so
most documents stay in one piece and windows hold almost no padding.

Every task packs the documents it reads, block by block, with the histogram of
the block: no text or token is shuffled and memory stays bounded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from nearfolk.llm.tokens import WordTokenizer

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Length bins of a window and the most remainders that share one.
BINS, DEPTH = 32, 4
#: Sequence numbers of a task follow its partition number times this.
SEQUENCES_PER_TASK = 1 << 33


@cache
def combinations() -> np.ndarray:
    """One row for each way to fill a window with up to ``DEPTH`` binned lengths: uses of each bin."""
    rows = []
    for depth in range(2, DEPTH + 1):
        for few in combinations_with_replacement(range(1, BINS), depth - 1):
            last = BINS - sum(few)
            if last >= few[-1]:
                rows.append(np.bincount([*few, last], minlength=BINS + 1))
    return np.array(rows)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises ``|a @ x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(a.T @ b).max())
    for _ in range(3 * a.shape[1]):
        gradient = np.where(free, 0, a.T @ (b - a @ x))
        if gradient.max() <= tolerance:
            break
        free[gradient.argmax()] = True
        while True:
            solved = np.zeros_like(x)
            solved[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (solved <= tolerance)
            if not below.any():
                break
            step = (x[below] / np.maximum(x[below] - solved[below], 1e-300)).min()
            x += step * (solved - x)
            free &= x > tolerance
            x[~free] = 0
        x = solved
    return x


def pack(lengths: list[int], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents with the given token counts.

    Every token lies in one piece.  Sequences hold ``window`` tokens, or a
    smaller power of two for the last few tokens; only where the leftovers are
    too few to fill all gaps is a sequence shorter.
    """
    sequence = 0
    bins: list[list[int]] = [[] for _ in range(BINS + 1)]
    for document, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            yield document, start, window, sequence, 0
            sequence += 1
        if rest := length % window:
            bins[-(-rest * BINS // window)].append(document)
    ways = combinations()
    counts = np.array([len(held) for held in bins])
    uses = np.floor(non_negative_least_squares(ways.T.astype(float), counts.astype(float)) + 1e-6).astype(int)
    left = sum(lengths[document] % window for held in bins for document in held)
    gaps: list[tuple[int, int]] = []
    gap = 0
    for way in np.argsort(-uses, kind="stable"):
        for _ in range(uses[way]):
            if any(len(bins[size]) < n for size, n in enumerate(ways[way])):
                break
            chosen = [document for size, n in enumerate(ways[way]) for document in bins[size][len(bins[size]) - n :]]
            filled = sum(lengths[document] % window for document in chosen)
            if gap + window - filled > left - filled:
                break
            offset = 0
            for size, n in enumerate(ways[way]):
                del bins[size][len(bins[size]) - n :]
            for document in chosen:
                rest = lengths[document] % window
                yield document, lengths[document] - rest, rest, sequence, offset
                offset += rest
            gaps.append((sequence, offset))
            gap, left, sequence = gap + window - filled, left - filled, sequence + 1
    room = _room(gaps, left - gap, sequence, window)
    free = 0
    for document in (document for held in reversed(bins) for document in held):
        start, length = lengths[document] - lengths[document] % window, lengths[document]
        while start < length:
            if not free:
                at, offset, free = next(room)
            taken = min(free, length - start)
            yield document, start, taken, at, offset
            start, offset, free = start + taken, offset + taken, free - taken


def _room(gaps: list[tuple[int, int]], left: int, sequence: int, window: int) -> Iterator[tuple[int, int, int]]:
    """Places for leftovers: gaps first, then full windows, then powers of two; ``(sequence, offset, tokens)``."""
    yield from ((at, offset, window - offset) for at, offset in gaps if offset < window)
    while left > 0:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        yield sequence, 0, size
        sequence, left = sequence + 1, left - size


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """Pieces of all ``documents`` (``doc_id``, ``text``), dealt to sequences of ``window`` tokens.

    ``ids`` holds a piece's token ids as little-endian 32-bit integers, ``start``
    its place in the document of ``doc_tokens`` tokens (``end_id`` closes each),
    ``offset`` its place in sequence ``sequence_id``.  ``tokenizer`` is the path
    of a byte-level BPE tokenizer file, by default ``byte_bpe_50k.json`` in the
    folder ``TOKENIZER_DIR`` names.  A null or empty text gives the end id
    alone; repeated rows are packed each; other columns are ignored.  Documents
    are packed in blocks of at least ``block_tokens`` tokens, or a task's rest.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        words = _tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        names, ids, size = [], [], 0
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for name, found in zip(batch["doc_id"].to_pylist(), words.encode(texts)):
                names.append(name)
                ids.append(np.append(found, np.uint32(end_id)).astype("<u4").tobytes())
                size += len(found) + 1
                if size >= block_tokens:
                    yield names, ids
                    names, ids, size = [], [], 0
        if names:
            yield names, ids

    def tokenise_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        for names, ids in blocks(batches):
            lengths = [len(one) // 4 for one in ids]
            document, start, length, sequence, offset = np.array(list(pack(lengths, window)), np.int64).T
            spans = zip(document.tolist(), start.tolist(), (start + length).tolist())
            yield pa.record_batch(
                {
                    "doc_id": pa.array([names[i] for i in document], pa.int64()),
                    "start": start,
                    "length": length,
                    "ids": pa.array([ids[i][4 * a : 4 * b] for i, a, b in spans], pa.binary()),
                    "doc_tokens": np.array(lengths)[document],
                    "sequence_id": first + sequence,
                    "offset": offset,
                }
            )
            first += int(sequence.max()) + 1

    return documents.select("doc_id", "text").mapInArrow(tokenise_and_pack, SCHEMA)
