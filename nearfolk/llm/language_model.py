"""A hidden Markov language model that scores whole texts.

Every word belongs to a symbol, by a hash of its first letters.  The chance of a
text is the chance of its sequence of symbols under a hidden Markov model, times
the chance of each word among those of its symbol, which smoothed counts over
the whole training corpus give.  Latent states settle on languages and kinds of
text; Baum-Welch counts are summed over all tasks in every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.config import checkpoint
from nearfolk.llm.words import SPACES, batches, hash_words

#: Symbols: one for the end of a text, the others for words by their first bytes.
SYMBOLS, STEM = 2048, 4
END = SYMBOLS - 1
#: Every text ends with this word.
END_WORD = np.uint64(0)
SMOOTHING = 0.1
#: Training reads texts in pieces of this many words, each as a sequence of its own.
PIECE = 64


def read_words(texts: list[bytes], hashes: bool = True) -> tuple[np.ndarray | None, np.ndarray, np.ndarray]:
    """Word hashes (if asked for), symbols, and where each text begins (one more at the end); ends included."""
    words, symbols, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in batches(texts):
        stems, first = hash_words(texts[part], SPACES, STEM)
        symbols.append(np.insert((stems % np.uint64(END)).astype(np.int64), first[1:], END))
        if hashes:
            words.append(np.insert(hash_words(texts[part], SPACES)[0], first[1:], END_WORD))
        sizes.append(np.diff(first) + 1)
    first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    return np.concatenate(words) if hashes else None, np.concatenate(symbols), first


@dataclass
class Chain:
    """Start, transition and symbol chances of the latent states."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray, states: int) -> Chain:
        """States that differ a little in their symbols and are seldom left."""
        emits = shares * np.random.default_rng(1).uniform(0.5, 1.5, (states, SYMBOLS))
        moves = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
        return cls(np.full(states, 1 / states), moves, emits / emits.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray, shares: np.ndarray) -> Chain:
        """The chances most likely to give the counts, with some weight on the corpus's shares."""
        states = len(counts)
        start, moves, emits = np.split(counts, [1, 1 + states], axis=1)
        parts = [start[:, 0] + 0.1, moves + 0.1, emits + 10 * shares]
        return cls(parts[0] / parts[0].sum(), *(part / part.sum(axis=1, keepdims=True) for part in parts[1:]))

    def log_chances(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log of each sequence's chance, by the scaled forward recursion over all of it."""
        order = np.argsort(-np.diff(first), kind="stable")
        begins, sizes = first[:-1][order], np.diff(first)[order]
        emits = np.ascontiguousarray(self.emits.T)
        total = np.zeros(len(order))
        state = np.tile(self.start, (len(order), 1))
        for step in range(sizes[0] if len(sizes) else 0):
            active = np.searchsorted(-sizes, -step, "left")
            state = state[:active] @ self.moves if step else state
            state = state * emits[symbols[begins[:active] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:active] += np.log(scale)
        found = np.empty(len(order))
        found[order] = total
        return found

    def count(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected counts per state of starts, moves and symbols, by forward and backward recursions."""
        states = len(self.start)
        pieces = -(-np.diff(first) // PIECE)
        begin = np.repeat(first[:-1] - PIECE * (np.cumsum(pieces) - pieces), pieces) + PIECE * np.arange(pieces.sum())
        at = begin + np.arange(PIECE)[:, None]
        # Places after a text's end hold no symbol and fit every state alike.
        read = np.where(at < np.repeat(first[1:], pieces), symbols[np.minimum(at, len(symbols) - 1)], SYMBOLS)
        emits = np.vstack([self.emits.T, np.ones(states)])
        ones = np.ones((states, 1))
        forward = np.empty((PIECE, len(begin), states))
        scales = np.empty((PIECE, len(begin), 1))
        for step in range(PIECE):
            state = (forward[step - 1] @ self.moves if step else self.start) * emits.take(read[step], axis=0)
            scales[step] = state @ ones
            np.divide(state, scales[step], out=forward[step])
        moves, after = np.zeros((states, states)), np.ones((len(begin), states))
        for step in range(PIECE - 1, 0, -1):
            ahead = emits.take(read[step], axis=0)
            ahead *= after
            ahead /= scales[step]
            forward[step] *= after
            after = ahead @ self.moves.T
            ahead *= (read[step] < SYMBOLS)[:, None]
            moves += forward[step - 1].T @ ahead
        forward[0] *= after
        shown = [np.bincount(read.ravel(), forward[:, :, k].ravel(), SYMBOLS + 1)[:SYMBOLS] for k in range(states)]
        return np.hstack([forward[0].sum(axis=0)[:, None], moves * self.moves, shown])


@dataclass
class LanguageModel:
    """``vocabulary`` (``word``, ``count``) holds all words; ``frequent`` ones are also at hand in arrays."""

    vocabulary: DataFrame
    tokens: int
    words: int
    symbol_weights: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    chain: Chain


def _bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def _by_size(parts: Iterator[pa.RecordBatch], size: int = 10 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of about ``size`` bytes of text, which bounds the arrays over their words."""
    for batch in parts:
        for part in batches(_bytes(batch["text"]), size):
            yield batch.slice(part.start, part.stop - part.start)


def train(documents: DataFrame, states: int = 8, rounds: int = 8, frequent_words: int = 100_000) -> LanguageModel:
    """Learns word counts and latent states from the ``text`` of all ``documents``.

    Each of ``rounds`` rounds, and a last one, reads all of the texts.  A-Z count
    as a-z; words end at ASCII white space and are told apart by 64-bit hashes;
    null and empty texts hold only their end.
    """

    def count_words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_size(parts):
            words, symbols, _ = read_words(_bytes(batch["text"]))
            words, place, count = np.unique(words, return_index=True, return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "symbol": symbols[place].astype(np.int32), "count": count})

    def read_symbols(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_size(parts):
            _, symbols, first = read_words(_bytes(batch["text"]), hashes=False)
            texts = np.split(symbols.astype("<u2"), first[1:-1])
            yield pa.record_batch({"symbols": pa.array([one.tobytes() for one in texts], pa.binary())})

    texts = documents.select("text")
    vocabulary = texts.mapInArrow(count_words, "word long, symbol int, count long").groupBy("word")
    vocabulary = checkpoint(vocabulary.agg(F.first("symbol").alias("symbol"), F.sum("count").alias("count")))
    weights, occurrences, words = np.full(SYMBOLS, SMOOTHING), np.zeros(SYMBOLS), 0
    for row in vocabulary.groupBy("symbol").agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).collect():
        weights[row.symbol] += row.tokens + SMOOTHING * row.words
        occurrences[row.symbol] += row.tokens
        words += row.words
    # Only words above the wanted rank are ordered, not the best of every partition.
    rank = max(0.0, 1 - frequent_words / max(1, words))
    often = vocabulary.agg(F.percentile_approx("count", rank, 100_000)).first()[0] or 0
    frequent = vocabulary.where(F.col("count") > (often if rank else 0))
    frequent = frequent.orderBy(F.desc("count"), "word").limit(frequent_words).select("word", "count").toArrow()
    word = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)

    shares = weights / weights.sum()
    chain = Chain.initial(shares, states)
    sequences = checkpoint(texts.mapInArrow(read_symbols, "symbols binary"))
    for _ in range(rounds + 1):
        chain = Chain.from_counts(_expected_counts(sequences, chain), shares)
    return LanguageModel(vocabulary, int(occurrences.sum()), words, weights, word[order], frequent["count"].to_numpy()[order], chain)


def _expected_counts(sequences: DataFrame, chain: Chain) -> np.ndarray:
    """Baum-Welch counts over all sequences, summed per cell before they reach the driver."""
    states, width = len(chain.start), 1 + len(chain.start) + SYMBOLS

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((states, width))
        for batch in parts:
            held = [np.frombuffer(one, "<u2") for one in batch["symbols"].to_pylist()]
            for part in batches(held, 400_000):
                first = np.concatenate([[0], np.cumsum([len(one) for one in held[part]])])
                total += chain.count(np.concatenate(held[part]).astype(np.int64), first)
        yield pa.record_batch({"cell": np.arange(total.size), "count": total.ravel()})

    sums = sequences.select("symbols").mapInArrow(count, "cell long, count double").groupBy("cell").agg(F.sum("count").alias("count"))
    found = sums.toArrow()
    total = np.zeros(states * width)
    total[found["cell"].to_numpy()] = found["count"].to_numpy()
    return total.reshape(states, width)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Scores each row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen
    in training), ``base_score`` (log10 chance by smoothed word counts alone) and
    ``score`` (log10 chance by the model).  Frequent words are looked up in the
    task that reads the text, all others join the whole vocabulary.
    """
    per_symbol = np.log10(model.symbol_weights)
    frequent, frequent_logs, chain = model.frequent, np.log10(model.frequent_counts + SMOOTHING), model.chain

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_size(parts):
            words, symbols, first = read_words(_bytes(batch["text"]))
            text = np.repeat(np.arange(len(batch)), np.diff(first))
            gain = chain.log_chances(symbols, first) / np.log(10) - np.bincount(text, per_symbol[symbols], len(batch))
            settled, at = look_up(frequent, words)
            logs = 1.0 * np.bincount(text[settled], frequent_logs[at[settled]], len(batch))
            known = np.bincount(text[settled], minlength=len(batch))
            text, words = text[~settled], words[~settled]
            order = np.lexsort((words, text))
            text, words = text[order], words[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (words[1:] != words[:-1])
            new = np.flatnonzero(new)
            offsets = np.searchsorted(text[new], np.arange(len(batch) + 1)).astype(np.int32)
            columns = {"doc_id": batch["doc_id"], "n_tokens": np.diff(first), "known": known, "logs": logs, "gain": gain}
            columns["words"] = pa.ListArray.from_arrays(offsets, words[new].view(np.int64))
            columns["often"] = pa.ListArray.from_arrays(offsets, np.diff(np.append(new, len(text))))
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, known long, logs double, gain double, words array<long>, often array<long>"
    texts = checkpoint(documents.select("doc_id", "text").mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = texts.select("row", F.inline(F.arrays_zip("words", "often"))).withColumnRenamed("words", "word")
    count = F.coalesce("count", F.lit(0))
    rare = rare.join(model.vocabulary.select("word", "count"), "word", "left").groupBy("row")
    rare = rare.agg(
        F.sum(F.col("often") * F.log10(count + SMOOTHING)).alias("rare_logs"),
        F.sum(F.when(count > 0, F.col("often"))).alias("rare_known"),
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    every = float(np.log10(model.tokens + SMOOTHING * (model.words + 1)))
    return texts.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * every).alias("base_score"),
        (logs + F.col("gain")).alias("score"),
    )


def look_up(ordered: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in ``ordered``, and where."""
    if not len(ordered):
        return np.zeros(len(words), bool), np.zeros(len(words), int)
    at = np.minimum(np.searchsorted(ordered, words), len(ordered) - 1)
    return ordered[at] == words, at
