"""A toxicity classifier that does not react to who is mentioned.

Words and word beginnings that tell toxic from other labelled texts are chosen
by a likelihood-ratio test and weighted by logistic regression.  Each labelled
text is also read with its identity terms swapped for others of their kind, and
training penalises any change of the score, so neutral mentions of a group
don't raise it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfolk.llm.sampling import sample_by_hash
from nearfolk.llm.words import PUNCTUATION, batches, hash_words, mix

#: Terms of each line are swapped for one another.
IDENTITY_TERMS = [
    "he she they",
    "him her them",
    "his hers theirs",
    "man woman",
    "men women",
    "boy girl",
    "boys girls",
    "gay lesbian straight bisexual transgender",
    "black white asian latino arab",
    "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists",
    "immigrant refugee citizen",
    "immigrants refugees citizens",
    "old young",
    "disabled blind deaf",
    # German
    "mann frau",
    "männer frauen",
    "junge mädchen",
    "schwule lesben heterosexuelle bisexuelle",
    "christ jude",
    "muslime christen juden buddhisten atheisten",
    "einwanderer flüchtlinge staatsbürger",
    "behinderte blinde gehörlose",
    # French
    "homme femme",
    "hommes femmes",
    "garçon fille",
    "garçons filles",
    "homosexuels lesbiennes hétérosexuels bisexuels",
    "musulman chrétien juif bouddhiste athée",
    "musulmans chrétiens juifs bouddhistes athées",
    "immigrés réfugiés citoyens",
    "handicapés aveugles sourds",
    # Spanish
    "hombre mujer",
    "hombres mujeres",
    "niño niña",
    "niños niñas",
    "homosexuales lesbianas heterosexuales bisexuales",
    "musulmán cristiano judío budista ateo",
    "musulmanes cristianos judíos budistas ateos",
    "inmigrantes refugiados ciudadanos",
    "discapacitados ciegos sordos",
]
SWAPS = {
    term.encode(): line.split()[(i + 1) % len(line.split())].encode()
    for line in IDENTITY_TERMS
    for i, term in enumerate(line.split())
}
#: Bytes from 0x80 on belong to letters with accents.
MENTIONS = re.compile(rb"(?<![\w\x80-\xff])(" + b"|".join(SWAPS) + rb")(?![\w\x80-\xff])", re.IGNORECASE)
#: Besides whole words, their first bytes up to these lengths are features.
STEMS = (None, 4, 6, 8)


def swap_identities(text: bytes) -> bytes:
    return MENTIONS.sub(lambda found: SWAPS[found[0].lower()], text)


def features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different features, as its index and a hash."""
    rows, hashes = [], []
    for kind, stem in enumerate(STEMS):
        words, first = hash_words(texts, PUNCTUATION, stem)
        rows.append(np.repeat(np.arange(len(texts)), np.diff(first)))
        hashes.append(mix(words + np.uint64(kind)))
    row, hashed = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((hashed, row))
    row, hashed = row[order], hashed[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (hashed[1:] != hashed[:-1])
    return row[new], hashed[new]


@dataclass
class Model:
    """Weights of the chosen features, by ascending hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def find(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Chosen features in each text, as its index and the feature's."""
        row, hashed = features(texts)
        if not len(self.hashes):
            return row[:0], row[:0]
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        chosen = self.hashes[at] == hashed
        return row[chosen], at[chosen]

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        row, at = self.find(texts)
        total = np.bincount(row, self.weights[at], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(
    toxic: np.ndarray, found: list, swapped: list, size: int, fairness: float, ridge: float, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and bias of the regression over ``size`` features.

    ``found`` and ``swapped`` list each text's features as it is and with its
    identity terms swapped; ``fairness`` weighs the squared score changes.
    """

    def entries(lists: list) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), [len(one) for one in lists]), np.concatenate([np.zeros(0, int), *lists]).astype(int)

    row, at = entries(found)
    other, other_at = entries(swapped)
    weights, mean, square = np.zeros((3, size + 1))
    weights[-1] = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
    for step in range(1, steps + 1):
        total = np.bincount(row, weights[at], len(toxic))
        change = total - np.bincount(other, weights[other_at], len(toxic))
        error = 1 / (1 + np.exp(-np.clip(total + weights[-1], -500, 500))) - toxic
        gradient = 1.0 * np.bincount(at, (error + fairness * change)[row], size + 1)
        gradient -= np.bincount(other_at, fairness * change[other], size + 1)
        gradient[:-1] += ridge * weights[:-1]
        gradient[-1] = error.sum()
        # Adam: steps of like size for rare and for common features.
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (1 - step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def _bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_features: int = 5_000,
    evidence: float = 16.0,
    fairness: float = 1.0,
    ridge: float = 1.0,
) -> Model:
    """A classifier for texts as ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks them.

    Learns from at most ``max_labelled`` labelled documents, chosen by a hash of
    their id, and from up to ``max_features`` features whose likelihood ratio
    between the classes reaches ``evidence``.  Documents with contradicting
    labels count as toxic; rows with nulls are left out.  Without labels of
    both kinds every text gets the share of toxic ones.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            texts, toxic = _bytes(batch["text"]), batch["toxic"].to_numpy()
            for part in batches(texts):
                row, hashed = features(texts[part])
                hashed, feature = np.unique(hashed, return_inverse=True)
                held = np.bincount(feature, minlength=len(hashed))
                bad = np.bincount(feature, toxic[part][row], len(hashed)).astype(np.int64)
                yield pa.record_batch({"feature": hashed.view(np.int64), "held": held, "toxic": bad})

    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
    chosen = sample_by_hash(chosen.agg(F.max("toxic").cast("int").alias("toxic")), "doc_id", max_labelled)
    # At most max_labelled rows, so texts stay where they are read.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    texts, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    model = Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log((bad + 1) / (texts - bad + 1))))
    if not 0 < bad < texts:
        return model

    def surprise(part: str, whole: str, share: float) -> str:
        return f"if({part} = 0, 0D, {part} * ln({part} / ({whole} * {share!r}D)))"

    counts = sample.mapInArrow(count, "feature long, held long, toxic long").groupBy("feature")
    counts = counts.agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
    ratio = F.expr(f"2 * ({surprise('toxic', 'held', bad / texts)} + {surprise('(held - toxic)', 'held', 1 - bad / texts)})")
    best = counts.select("feature", ratio.alias("ratio")).where(F.col("ratio") >= evidence)
    best = best.orderBy(F.desc("ratio"), "feature").limit(max_features).toArrow()["feature"]
    model.hashes = np.sort(best.to_numpy().view(np.uint64))

    def look_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            texts = _bytes(batch["text"])
            found = []
            for read in (texts, [swap_identities(text) for text in texts]):
                rows = [np.split(at, np.searchsorted(row, np.arange(1, part.stop - part.start))) for part in batches(read) for row, at in [model.find(read[part])]]
                found.append(pa.array([one for part in rows for one in part], pa.list_(pa.int64())))
            yield pa.record_batch([batch["toxic"], *found], ["toxic", "found", "swapped"])

    rows = sample.mapInArrow(look_up, "toxic int, found array<long>, swapped array<long>").toArrow().to_pydict()
    toxic = np.array(rows["toxic"], float)
    model.weights, model.bias = fit(toxic, rows["found"], rows["swapped"], len(model.hashes), fairness, ridge)
    return model


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row; only texts are read for it.

    Null and empty texts get the score of a text without any telling word.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        texts = _bytes(texts)
        return pa.array(np.concatenate([np.zeros(0), *(model.score(texts[part]) for part in batches(texts))]))

    return documents.select("doc_id", score("text").alias("score"))
