"""Packing of pieces into as few sequences as possible by a linear program over configurations.

A configuration is a set of piece lengths that fit one sequence together.  The
linear program asks how often to use each configuration so that all pieces of
the corpus are placed in as few sequences as possible.  It is solved by
multiplicative weights: every length has a price that falls as it gets covered,
and a knapsack filled by dynamic programming finds the dearest configuration.
The solution is rounded down, and the pieces it leaves go where they fit best.

All of this needs only the histogram of lengths, whose size is bounded by the
window.  It yields rules that map the n-th piece of a length to its place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfolk.config import run_path
from nearfolk.llm.tokens import WordTokenizer
from nearfolk.sources.sinks import write_table

PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"


def best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size is used in the dearest set of sizes that fits ``capacity`` together."""
    worth = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fitting = np.searchsorted(sizes, room, "right")
        with_each = worth[room - sizes[:fitting]] + prices[:fitting]
        best = int(with_each.argmax())
        if with_each[best] > worth[room - 1]:
            worth[room], chosen[room] = with_each[best], best
        else:
            worth[room] = worth[room - 1]
    uses, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            uses[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return uses


def solve(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations and how often to use each, so that ``counts`` pieces of ``sizes`` are nearly covered."""
    covered = np.zeros(len(sizes))
    uses: dict[bytes, float] = {}
    for _ in range(rounds):
        # A size is the dearer the less of it is covered.
        prices = np.exp(-2 * np.log(rounds) * (covered - covered.min())) / counts
        configuration = best_configuration(sizes, prices, capacity)
        used = configuration > 0
        step = (counts[used] / configuration[used]).min() * 4 / rounds**0.5
        covered += step * configuration / counts
        uses[configuration.tobytes()] = uses.get(configuration.tobytes(), 0.0) + step
    found = np.array([np.frombuffer(key, np.int64) for key in uses])
    return found, np.array(list(uses.values())) / covered.mean()


class Layout:
    """Rules that say where the n-th piece of each length goes, made from the numbers of pieces by length.

    A rule ``(length, first, sequence, each, offset)`` holds for pieces from
    the ``first`` of that length on: ``each`` of them go to ``sequence`` side
    by side from ``offset`` on, the next ``each`` to the sequence after it, and
    so on.  Sequences are kept as ranges by their free space, so the work depends
    on the window and not on the number of pieces.
    """

    def __init__(self, counts: dict[int, int], window: int, bins: int = 128, rounds: int = 1000):
        self.window, self.sequences = window, 0
        self.rules: list[tuple[int, int, int, int, int]] = []
        self.used, self.left = np.zeros((2, window + 1), np.int64)
        self.left[list(counts)] = list(counts.values())
        #: Ranges ``(sequence, count)`` of sequences by the space left in them.
        self.free: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]
        self._use_configurations(max(1, window // bins), rounds)
        for length in np.flatnonzero(self.left)[::-1].tolist():
            self._fit(length)

    def _use_configurations(self, unit: int, rounds: int) -> None:
        """Fills sequences by the linear program over lengths rounded up to multiples of ``unit``."""
        lengths = np.flatnonzero(self.left[: self.window])
        if not len(lengths):
            return
        sizes, size = np.unique(-(-lengths // unit), return_inverse=True)
        counts = np.bincount(size, self.left[lengths])
        configurations, uses = solve(sizes, counts, self.window // unit, rounds)
        for i in np.argsort(-uses, kind="stable"):
            self._repeat(np.repeat(sizes, configurations[i])[::-1].tolist(), unit, int(uses[i]))

    def _repeat(self, sizes: list[int], unit: int, times: int) -> None:
        """Fills up to ``times`` new sequences with one piece of each size.

        The smallest is the longest piece that still fits, which takes up what rounding left.
        """
        while times > 0:
            chosen, space = [], self.window
            for size in sizes:
                last = len(chosen) == len(sizes) - 1
                length = self._longest(0 if last else (size - 1) * unit, space if last else size * unit)
                if not length:
                    break
                chosen.append(length)
                space -= length
                self.left[length] -= 1
            np.add.at(self.left, chosen, 1)
            if len(chosen) < len(sizes):
                return
            many = min(times, *(int(self.left[length]) // chosen.count(length) for length in chosen))
            offset = 0
            for length in chosen:
                self._take(length, self.sequences, many, 1, offset)
                offset += length
            self.free[space].append((self.sequences, many))
            self.sequences += many
            times -= many

    def _longest(self, over: int, most: int) -> int:
        """The greatest length from ``over`` + 1 to ``most`` that has pieces left, or 0."""
        found = np.flatnonzero(self.left[over + 1 : most + 1])
        return int(found[-1]) + over + 1 if len(found) else 0

    def _take(self, length: int, sequence: int, pieces: int, each: int, offset: int) -> None:
        self.rules.append((length, int(self.used[length]), sequence, each, offset))
        self.used[length] += pieces
        self.left[length] -= pieces

    def _fit(self, length: int) -> None:
        """Puts all pieces left of a length where they leave the least space, else in new sequences."""
        space = length
        while left := int(self.left[length]):
            while space < self.window and not self.free[space]:
                space += 1
            each = min(left, space // length)
            if self.free[space]:
                sequence, many = self.free[space].pop()
            else:
                sequence, many = self.sequences, -(-left // each)
                self.sequences += many
            filled = min(many, left // each)
            self._take(length, sequence, filled * each, each, self.window - space)
            self.free[space - each * length].append((sequence, filled))
            if filled < many:
                self.free[space].append((sequence + filled, many - filled))
            # What these sequences still hold may suit the next piece.
            space = length


def place(rules: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of pieces by sorted ``rules``, given lengths and numbers among those of the same length."""
    length, first, sequence, each, offset = rules.T
    rule = np.searchsorted(length * (1 << 48) + first, lengths * (1 << 48) + numbers, "right") - 1
    later = numbers - first[rule]
    return sequence[rule] + later // each[rule], offset[rule] + later % each[rule] * lengths


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut_documents(documents: DataFrame, tokenizer: str | None, window: int, end_id: int) -> DataFrame:
    """Token ids of all texts in pieces of at most ``window``; ``nth`` counts a task's pieces of the same length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        task, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in batches:
            rows = []
            texts = [text or "" for text in batch["text"].to_pylist()]
            for name, found in zip(batch["doc_id"].to_pylist(), words.encode(texts)):
                ids = np.append(found, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), window)):
                    held = ids[start : start + window]
                    rows.append((name, piece, start, len(held), held.tobytes(), task, seen[len(held)]))
                    seen[len(held)] += 1
                if len(rows) >= 5000:
                    yield _to_batch(rows)
                    rows = []
            if rows:
                yield _to_batch(rows)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"piece": pa.int32(), "ids": pa.binary(), "task": pa.int32()}
    names = [column.split()[0] for column in PIECES.split(", ")]
    return pa.record_batch([pa.array(values, kinds.get(name, pa.int64())) for name, values in zip(names, zip(*rows))], names)


def pack_whole_documents(
    documents: DataFrame, tokenizer: str | None = None, window: int = 4096, end_id: int = 1
) -> DataFrame:
    """All ``documents`` (``doc_id``, ``text``) in as few sequences of at most ``window`` tokens as can be found.

    Output ``(doc_id, piece, start, length, ids, sequence_id, offset)``.  Only
    documents longer than ``window`` are cut, into full pieces and a last one.
    ``ids`` holds token ids as little-endian 32-bit integers, closed by
    ``end_id``; ``offset`` is the piece's place in its sequence.  ``tokenizer``
    is the path of a BPE tokenizer file, by default ``word_bpe_49k.json`` in the
    folder ``TOKENIZER_DIR`` names.  A null or empty text gives the end id
    alone; repeated rows are packed each; other columns are ignored.

    Tokens are written once to the shared folder; only the number of pieces by
    length, at most ``window`` rows, reaches Spark's driver.
    """
    spark = documents.sparkSession
    pieces = write_table(cut_documents(documents, tokenizer, window, end_id), run_path(spark, "token_pieces"))
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    lengths = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rules = np.array(sorted(Layout(lengths, window).rules), np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = place(rules, length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    found = pieces.join(before, ["task", "length"]).withColumn("place", placed("length", F.col("before") + F.col("nth")))
    return found.select("doc_id", "piece", "start", "length", "ids", "place.*")
