"""Finds benchmark passages in training documents by greedy string tiling.

Runs of ``min_words`` words that a benchmark item shares with a document, found
by their Karp-Rabin hashes, are the seeds.  From them the longest common passage
is marked again and again, each word at most once on either side, until no free
passage of that length is left.  The share of the item's words so covered tells
whether the document holds it, in whatever order its passages stand.

The benchmark is read in blocks of bounded size and every block is compared with
all documents, so neither side has to fit in memory and no text is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearfolk.config import checkpoint
from nearfolk.llm.words import PUNCTUATION, batches, hash_grams, hash_words

OVERLAPS = "doc_id long, item_id long, coverage double, tiles array<struct<item_start: int, text_start: int, words: int>>"
TILES = pa.list_(pa.struct([(name, pa.int32()) for name in ("item_start", "text_start", "words")]))
Tile = tuple[int, int, int]
#: Pairs of equal places in items and a text that are looked at together.
PAIRS = 1 << 20


def tile(runs: np.ndarray, item_words: int, text_words: int, min_words: int) -> list[Tile]:
    """Longest common passages ``(item_start, text_start, words)``, none overlapping, longest first.

    ``runs`` lists the common runs of words in the same form, each as long as it goes.
    """
    heap = [(-n, i, j) for i, j, n in runs.tolist()]
    heapq.heapify(heap)
    item_free, text_free = np.ones(item_words, bool), np.ones(text_words, bool)
    tiles, left = [], item_words
    while heap and left >= min_words:
        length, i, j = heapq.heappop(heap)
        free = item_free[i : i - length] & text_free[j : j - length]
        if free.all():
            item_free[i : i - length] = text_free[j : j - length] = False
            tiles.append((i, j, -length))
            left += length
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a >= min_words:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return tiles


class Passages:
    """A block of benchmark items, looked up by the hashes of their word runs."""

    def __init__(self, names: list[int], texts: list[bytes], min_words: int, coverage: float):
        self.names, self.min_words, self.coverage = names, min_words, coverage
        self.words, self.first = hash_words(texts, PUNCTUATION)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        grams = hash_grams(self.words, min_words)
        places = np.flatnonzero(self.owner[: len(grams)] == self.owner[min_words - 1 :])
        self.places = places[np.argsort(grams[places], kind="stable")]
        self.grams, self.count = np.unique(grams[places], return_counts=True)
        self.at = np.cumsum(self.count) - self.count
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.grams >> np.uint64(44)] = True

    def found_in(self, texts: list[bytes]) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Each text (by its index) with the id of each item it covers, how far, and the tiles."""
        words, first = hash_words(texts, PUNCTUATION)
        grams = hash_grams(words, self.min_words)
        near = np.flatnonzero(self.maybe[grams >> np.uint64(44)])
        if not len(near) or not len(self.grams):
            return
        gram = np.minimum(np.searchsorted(self.grams, grams[near]), len(self.grams) - 1)
        text = np.searchsorted(first, near, "right") - 1
        real = (self.grams[gram] == grams[near]) & (near + self.min_words <= first[text + 1])
        near, gram, text = near[real], gram[real], text[real]
        for one in np.unique(text):
            a, b = np.searchsorted(text, [one, one + 1])
            yield from self._cover(int(one), words[first[one] : first[one + 1]], near[a:b] - first[one], gram[a:b])

    def _cover(self, one: int, text: np.ndarray, near: np.ndarray, gram: np.ndarray) -> Iterator[tuple]:
        # An item can't be covered further than by all runs it shares with the text.
        places, _ = self._places(np.unique(gram))
        reached = np.unique(places[:, None] + np.arange(self.min_words))
        items, covered = np.unique(self.owner[reached], return_counts=True)
        sizes = np.diff(self.first)[items]
        items = items[covered >= self.coverage * sizes]
        if not len(items):
            return
        runs = self._runs(text, near, gram, items)
        for item in items.tolist():
            a, b = self.first[item : item + 2]
            own = runs[(runs[:, 0] >= a) & (runs[:, 0] < b)] - [a, 0, 0]
            tiles = tile(own, b - a, len(text), self.min_words)
            covered = sum(length for _, _, length in tiles) / (b - a)
            if covered >= self.coverage:
                yield one, self.names[item], float(covered), tiles

    def _runs(self, text: np.ndarray, near: np.ndarray, gram: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Where the text and the given items have runs in common: place in the block, place in the text, words.

        Pairs of equal places are made ``PAIRS`` at a time, and only those that begin a run are kept.
        """
        wanted = np.zeros(len(self.names), bool)
        wanted[items] = True
        runs = np.empty((0, 3), np.int64)
        block = np.cumsum(self.count[gram]) // PAIRS
        for part in np.split(np.arange(len(gram)), np.flatnonzero(np.diff(block)) + 1):
            places, row = self._places(gram[part])
            at, owner = near[part][row], self.owner[places]
            begins = (places == self.first[owner]) | (at == 0) | (self.words[places - 1] != text[at - 1])
            begins &= wanted[owner]
            places, at = places[begins], at[begins]
            found = np.stack([places, at, self._lengths(text, places, at)], axis=1)
            runs = self._needed(np.concatenate([runs, found]))
        return runs

    def _lengths(self, text: np.ndarray, places: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many words the items and the text have in common from these places on."""
        words = np.full(len(places), self.min_words)
        item_end = self.first[self.owner[places] + 1]
        going = np.arange(len(places))
        while len(going):
            i, j = places[going] + words[going], at[going] + words[going]
            inside = (i < item_end[going]) & (j < len(text))
            going = going[inside][self.words[i[inside]] == text[j[inside]]]
            words[going] += 1
        return words

    def _needed(self, runs: np.ndarray) -> np.ndarray:
        """``runs`` without those that can't become tiles, as the text has enough equal ones before them.

        All tiles of an item together take no more words than it has, so they
        overlap a bounded number of the places where the text repeats a run.
        """
        if not len(runs):
            return runs
        runs = runs[np.lexsort((runs[:, 1], runs[:, 2], runs[:, 0]))]
        new = np.concatenate([[True], (np.diff(runs[:, ::2], axis=0) != 0).any(axis=1)])
        before = np.arange(len(runs)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        item_words = np.diff(self.first)[self.owner[runs[:, 0]]]
        return runs[before <= item_words + item_words // self.min_words * runs[:, 2]]

    def _places(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of the given runs in the items, and which of the runs each belongs to."""
        count = self.count[gram]
        row = np.repeat(np.arange(len(gram)), count)
        return self.places[self.at[gram][row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]], row


def index_items(names: list[int], texts: list[bytes], min_words: int, coverage: float) -> list[Passages]:
    """The items by the shortest run that counts for them: ``min_words``, or all words of a shorter item."""
    shortest = np.minimum(np.diff(hash_words(texts, PUNCTUATION)[1]), min_words)
    groups = [(int(words), np.flatnonzero(shortest == words)) for words in np.unique(shortest) if words]
    return [Passages([names[i] for i in rows], [texts[i] for i in rows], words, coverage) for words, rows in groups]


def benchmark_blocks(benchmark: DataFrame, min_words: int, coverage: float, block_bytes: int) -> Iterator[list[Passages]]:
    """The benchmark's items, ``block_bytes`` of text (or one longer item) at a time."""
    names, texts, held = [], [], 0
    for name, text in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        if texts and held + len(text.encode()) > block_bytes:
            yield index_items(names, texts, min_words, coverage)
            names, texts, held = [], [], 0
        names.append(name)
        texts.append(text.encode())
        held += len(texts[-1])
    yield index_items(names, texts, min_words, coverage)


def _search(block: list[Passages], texts: pa.Array) -> Iterator[tuple]:
    texts = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    for part in batches(texts):
        for passages in block:
            for row, *found in passages.found_in(texts[part]):
                yield part.start + row, *found


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 5, coverage: float = 0.8, block_bytes: int = 8 << 20
) -> DataFrame:
    """One row for each document and benchmark item of which it holds a share of ``coverage`` or more.

    ``tiles`` are the common passages, longest first, placed by words.  Words are
    runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  An item
    of fewer than ``min_words`` words is found wherever all of them stand in a row,
    so a benchmark of single common words matches most documents.  Null texts and
    those without words match nothing.  Repeated documents are reported each,
    repeated benchmark rows once.
    """

    def search_with(block: list[Passages]) -> DataFrame:
        def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in parts:
                names = batch["doc_id"].to_pylist()
                found = [(names[row], *rest) for row, *rest in _search(block, batch["text"])]
                columns = list(zip(*found)) or [[], [], [], []]
                kinds = [pa.int64(), pa.int64(), pa.float64(), TILES]
                tiles = [[dict(zip(("item_start", "text_start", "words"), one)) for one in row] for row in columns[3]]
                arrays = [pa.array(column, kind) for column, kind in zip([*columns[:3], tiles], kinds)]
                yield pa.record_batch(arrays, ["doc_id", "item_id", "coverage", "tiles"])

        return documents.select("doc_id", "text").mapInArrow(search, OVERLAPS)

    blocks = benchmark_blocks(benchmark, min_words, coverage, block_bytes)
    # Written block by block, so that one at a time is held in memory.
    return reduce(DataFrame.unionAll, (checkpoint(search_with(block)) for block in blocks))


def without_benchmark(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 5, coverage: float = 0.8, block_bytes: int = 8 << 20
) -> DataFrame:
    """``documents``, all columns, without the rows that :func:`benchmark_overlaps` would report."""
    for number, block in enumerate(benchmark_blocks(benchmark, min_words, coverage, block_bytes)):

        def clean(parts: Iterator[pa.RecordBatch], block: list[Passages] = block) -> Iterator[pa.RecordBatch]:
            for batch in parts:
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in _search(block, batch["text"])]] = False
                yield batch.filter(pa.array(keep))

        # One block in memory at a time.
        documents = (checkpoint(documents) if number else documents).mapInArrow(clean, documents.schema)
    return documents
