"""Finds credentials in whole texts: by fixed patterns, and by a character network.

Patterns name three kinds of finding.  Every other long token with digits is a
candidate that a small convolutional network judges by its characters and those
around it: a window slides over all of them, and the highest score counts, so a
secret shows however long the path that it ends.  The network learns from labelled findings; its scores are calibrated
and the threshold is the highest that still recalls a stated share of held-back
findings.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.config import checkpoint
from nearfolk.llm.sampling import sample_by_hash

#: In the order in which spans of one place are listed.
PATTERNS = {
    "assign": re.compile(
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
#: A quick look for these tells which texts can hold findings or candidates at all.
HINTS = "(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|[0-9][A-Za-z0-9+/_-]{8}|[A-Za-z0-9+/_-]{8}[0-9]"
KINDS = [*PATTERNS, "model"]
#: Characters read on either side of a candidate, those in a window, and those from one window to the next.
AROUND, LENGTH, STEP = 24, 64, 16
#: Characters around a candidate are told apart from its own, so that it is not taken for a secret beside it.
OUTSIDE = bytes(character | 128 for character in range(256))
Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Findings ``(kind, start, end)`` of the fixed patterns, each kind leftmost and without overlaps."""
    spans = [("assign", *m.span()) for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in PATTERNS["access"].finditer(text) if m.end() - m.start() >= 20]
    return spans + [("hex", *m.span()) for m in PATTERNS["hex"].finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def touching(spans: list[Span], places: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[int]]]:
    """Each of the ascending ``places`` with the starts of all ``spans`` that overlap it."""
    waiting = deque(sorted((start, end) for _, start, end in spans))
    near: list[tuple[int, int]] = []
    for start, end in places:
        while waiting and waiting[0][0] < end:
            near.append(waiting.popleft())
        near = [span for span in near if span[1] > start]
        yield start, end, [a for a, _ in near]


def surroundings(text: str, start: int, end: int, context_end: int | None = None) -> bytes:
    """The whole candidate between ``AROUND`` characters on either side, padded where the text ends.

    Those before it end at ``context_end`` if given, else where the candidate starts.
    """
    last = start if context_end is None else context_end
    before = text[max(0, last - AROUND) : last].rjust(AROUND, "\0").encode("latin-1", "replace")
    after = text[end : end + AROUND].ljust(AROUND, "\0").encode("latin-1", "replace")
    return before.translate(OUTSIDE) + text[start:end].encode("ascii") + after.translate(OUTSIDE)


@dataclass
class Network:
    """Character classes -> convolution -> highest response of each filter -> logistic unit."""

    embed: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: float
    threshold: float = 2.0
    #: Shares of the held-back secrets and of the other held-back candidates that reach the threshold.
    recall: float = 0.0
    false_alarms: float = 0.0

    WIDTH = 5

    @classmethod
    def initial(cls, channels: int = 8, filters: int = 24) -> Network:
        rng = np.random.default_rng(5)
        scale = (cls.WIDTH * channels) ** -0.5
        return cls(rng.normal(0, 1, (256, channels)), rng.normal(0, scale, (cls.WIDTH * channels, filters)), np.zeros(filters), rng.normal(0, 0.1, filters), 0.0)

    def _forward(self, read: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.embed[read]
        patches = np.lib.stride_tricks.sliding_window_view(embedded, self.WIDTH, axis=1)
        patches = patches.transpose(0, 1, 3, 2).reshape(len(read), -1, self.filters.shape[0])
        response = patches @ self.filters + self.shift
        place = response.argmax(axis=1)
        highest = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0], 0)
        return patches, place, highest, highest @ self.out + self.bias

    def judge(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The highest output over all windows of each candidate with its surroundings, and that window."""
        if not found:
            return np.zeros(0), np.zeros((0, LENGTH), np.uint8)
        sizes = np.array([len(one) for one in found])
        windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(found), np.uint8), LENGTH)
        counts = 1 - (LENGTH - sizes) // STEP
        first = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(found)), counts)
        # The last window ends where the text does.
        at = np.minimum(STEP * (np.arange(len(owner)) - first[owner]), sizes[owner] - LENGTH)
        at += (np.cumsum(sizes) - sizes)[owner]
        totals = np.concatenate([self._forward(windows[at[i : i + 512]])[-1] for i in range(0, len(at), 512)])
        best = np.lexsort((totals, owner))[first + counts - 1]
        return totals[best], windows[at[best]]

    def score(self, found: list[bytes]) -> np.ndarray:
        """Chance of being a secret, for each candidate with its surroundings."""
        return chance(self.judge(found)[0])

    def fit(self, read: np.ndarray, secret: np.ndarray, epochs: int = 4, rate: float = 0.01) -> None:
        """Stochastic gradient descent with Adam on the log loss, both classes weighing the same."""
        rng = np.random.default_rng(6)
        weight = np.where(secret, 0.5 / max(secret.mean(), 1e-9), 0.5 / max(1 - secret.mean(), 1e-9))
        names = ("embed", "filters", "shift", "out", "bias")
        moments = {name: [0.0, 0.0] for name in names}
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(read)), -(-len(read) // 64)):
                patches, place, highest, total = self._forward(read[rows])
                error = weight[rows] * (1 / (1 + np.exp(-total)) - secret[rows]) / len(rows)
                back = error[:, None] * self.out * (highest > 0)
                chosen = np.take_along_axis(patches, place[:, :, None], 1)
                gradients = {
                    "filters": np.einsum("nfp,nf->pf", chosen, back),
                    "shift": back.sum(axis=0),
                    "out": highest.T @ error,
                    "bias": error.sum(),
                    "embed": np.zeros_like(self.embed),
                }
                spread = np.einsum("nf,pf->nfp", back, self.filters).reshape(*place.shape, self.WIDTH, -1)
                for offset in range(self.WIDTH):
                    characters = np.take_along_axis(read[rows], place + offset, 1)
                    np.add.at(gradients["embed"], characters, spread[:, :, offset])
                step += 1
                for name in names:
                    mean, square = moments[name]
                    mean, square = 0.9 * mean + 0.1 * gradients[name], 0.999 * square + 0.001 * gradients[name] ** 2
                    moments[name] = [mean, square]
                    change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                    setattr(self, name, getattr(self, name) - change)


def chance(totals: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(totals, -500, 500)))


def train(findings: DataFrame, recall: float = 0.95, max_findings: int = 6_000, rounds: int = 4) -> Network:
    """A network for ``findings`` (``read`` binary, ``secret`` boolean).

    Learns from at most ``max_findings`` different rows of either class, chosen by
    hash.  In each of ``rounds`` rounds every candidate is read whole and shows the
    window that the network so far finds most like a secret.  A fifth of the rows
    is held back: on it, scores are calibrated by a logistic fit, and the threshold
    is the highest that recalls the share ``recall`` of its secrets, however low;
    the network's ``false_alarms`` tell what that costs.  Without findings of both
    classes, held back and not, the network accepts nothing.
    """
    findings = checkpoint(findings.distinct())
    secrets, others = (sample_by_hash(findings.where(F.col("secret") == one), "read", max_findings) for one in (True, False))
    chosen = checkpoint(secrets.union(others).withColumn("held", F.crc32("read") % 5 == 0))
    network = Network.initial()
    for _ in range(rounds):
        _, read, secret, held = judged(chosen, network)
        if min(secret.sum(), (~secret).sum()) < 10:
            return network
        network.fit(read[~held], secret[~held])
    totals, _, secret, held = judged(chosen, network)
    totals, secret = totals[held], secret[held]
    if secret.any() and not secret.all():
        scores = calibrate(network, totals, secret)
        network.threshold = float(np.quantile(scores[secret], 1 - recall, method="lower"))
        accepted = scores >= network.threshold
        network.recall, network.false_alarms = float(accepted[secret].mean()), float(accepted[~secret].mean())
    return network


def judged(findings: DataFrame, network: Network) -> tuple[np.ndarray, ...]:
    """Highest output and its window for all ``findings``, with ``secret`` and ``held``; no more of them leaves the tasks."""

    def judge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            totals, windows = network.judge(batch["read"].to_pylist())
            shown = pa.array([window.tobytes() for window in windows], pa.binary())
            yield pa.record_batch({"total": totals, "shown": shown, "secret": batch["secret"], "held": batch["held"]})

    found = findings.mapInArrow(judge, "total double, shown binary, secret boolean, held boolean").orderBy("shown", "secret", "held", "total").toArrow()
    shown = np.frombuffer(b"".join(found["shown"].to_pylist()), np.uint8).reshape(-1, LENGTH)
    secret, held = (np.array(found[name].to_pylist(), bool) for name in ("secret", "held"))
    return found["total"].to_numpy(), shown, secret, held


def calibrate(network: Network, totals: np.ndarray, secret: np.ndarray) -> np.ndarray:
    """Rescales the network's output so that its chances fit the held-back findings (Platt's method).

    Returns these chances.
    """
    slope, shift = 1.0, 0.0
    target = np.where(secret, (secret.sum() + 1) / (secret.sum() + 2), 1 / ((~secret).sum() + 2))
    for _ in range(2_000):
        error = 1 / (1 + np.exp(-np.clip(slope * totals + shift, -500, 500))) - target
        slope, shift = max(1e-3, slope - 0.05 * (error * totals).mean()), shift - 0.05 * error.mean()
    network.out, network.bias = slope * network.out, slope * network.bias + shift
    return chance(slope * totals + shift)


def hinted(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Texts that may hold findings, with their index."""
    maybe = pc.fill_null(pc.match_substring_regex(texts, HINTS), False)
    rows = np.flatnonzero(maybe.to_numpy(zero_copy_only=False))
    yield from zip(rows.tolist(), texts.take(pa.array(rows)).to_pylist())


def labelled_by_patterns(documents: DataFrame) -> DataFrame:
    """All candidates with their surroundings as ``read``, and ``secret``: whether a fixed pattern finds them too.

    Those that one finds are given again without the words that announce them,
    so that the network also learns secrets that nothing announces.
    """

    def label(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            read, secret = [], []
            for _, text in hinted(batch["text"]):
                for start, end, found in touching(pattern_spans(text), candidates(text)):
                    read.append(surroundings(text, start, end))
                    if found:
                        read.append(surroundings(text, start, end, min(start, *found)))
                    secret += [bool(found)] * (2 if found else 1)
            yield pa.record_batch({"read": pa.array(read, pa.binary()), "secret": pa.array(secret, pa.bool_())})

    return documents.select("text").mapInArrow(label, "read binary, secret boolean")


def find_secrets(documents: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in characters) for every row of ``documents``.

    Spans are ordered by start, then kind.  ``assign``, ``access`` and ``hex``
    come from the patterns; ``model`` marks candidates beside them that the
    network accepts.  Null and empty texts hold none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        found: list[list[Span]] = [[] for _ in texts]
        places, read = [], []
        for row, text in hinted(texts):
            found[row] = pattern_spans(text)
            for start, end, beside in touching(found[row], candidates(text)):
                if not beside:
                    places.append((row, start, end))
                    read.append(surroundings(text, start, end))
        for (row, start, end), score in zip(places, network.score(read)):
            if score >= network.threshold:
                found[row].append(("model", start, end))
        ordered = [sorted(row, key=lambda span: (span[1], KINDS.index(span[0]))) for row in found]
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in row] for row in ordered], kind)

    return documents.select("doc_id", spans("text").alias("spans"))
