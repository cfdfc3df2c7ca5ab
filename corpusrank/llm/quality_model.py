"""A learned text quality score.

Word vectors come from random indexing: every word has a fixed sparse random vector, and a word's learned vector is
the sum of its neighbours' over the whole corpus. A document is the mean of its words' vectors. A small network with
one hidden layer turns that into the probability of good quality, calibrated by a temperature on rows it was not
fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusrank.llm.text_arrays import row_slices, token_runs, utf8_bytes

WORD_SLOTS, DIMENSIONS = 1 << 13, 32
PARTS = 16
NEIGHBOURS = 2
SLICE_BYTES = 1 << 22
#: White space separates; letters (with all bytes beyond ASCII), digits and symbols are words of their own.
KINDS = np.full(256, 3, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KINDS[48:58] = 2


def _words(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """For slices of the texts: word slots, the text of each word in the slice, and the slice."""
    data, offsets = utf8_bytes(texts)
    for a, b in row_slices(offsets, SLICE_BYTES):
        part = offsets[a:b + 1]
        hashes, text, _ = token_runs(data[part[0]:part[-1]], part - part[0], KINDS)
        yield (hashes >> np.uint64(64 - 13)).astype(np.int64), text, a, b


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One unit vector per hashed word, learned from every text. Each task sums its own part of the corpus first."""
    slot = np.random.default_rng(5)
    place = slot.integers(0, DIMENSIONS, (2, WORD_SLOTS))
    sign = slot.choice([-1.0, 1.0], (2, WORD_SLOTS))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_SLOTS * DIMENSIONS)
        for batch in batches:
            for word, text_of, _, _ in _words(batch.column(0)):
                for k in range(1, NEIGHBOURS + 1):
                    near = text_of[k:] == text_of[:-k]
                    left, right = word[:-k][near], word[k:][near]
                    for p, s in zip(place, sign):
                        total += np.bincount(left * DIMENSIONS + p[right], s[right], len(total))
                        total += np.bincount(right * DIMENSIONS + p[left], s[left], len(total))
        parts = np.split(total.astype(np.float32), PARTS)
        yield pa.record_batch({"part": pa.array(range(PARTS), pa.int32()), "sums": pa.array([p.tobytes() for p in parts], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in table["sums"])
        return pa.table({"part": table["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    sums = docs.select(text).mapInArrow(learn, "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary")
    rows = {r.part: np.frombuffer(r.sums) for r in sums.collect()}
    vectors = np.concatenate([rows.get(i, np.zeros(WORD_SLOTS * DIMENSIONS // PARTS)) for i in range(PARTS)]).reshape(WORD_SLOTS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    for word, text, a, _ in _words(texts):
        if len(word):
            start = np.flatnonzero(np.diff(text, prepend=-1))
            sums = np.concatenate([np.add.reduceat(vectors[:, i:i + 8][word], start) for i in range(0, DIMENSIONS, 8)], axis=1)
            found[a + text[start]] = sums / np.diff(np.append(start, len(word)))[:, None]
    return found


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(features) / self.temperature))

    def logits(self, features: np.ndarray) -> np.ndarray:
        ones = np.ones((len(features), 1))
        inner = np.tanh(np.hstack([(features - self.centre) / self.spread, ones]) @ self.hidden)
        return np.clip(np.hstack([inner, ones]) @ self.output, -30, 30)

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that the text is good; a text without words gets the score of a zero vector."""
        model = self

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(model.probability(pooled(texts, model.vectors)), pa.float64())

        return quality(text)


def fit_network(vectors: np.ndarray, features: np.ndarray, good: np.ndarray, units: int = 24, steps: int = 400) -> QualityModel:
    """Fit the network by Adam on four fifths of the rows, and the temperature on the rest."""
    random = np.random.default_rng(7)
    if not len(good):
        features, good = np.zeros((1, vectors.shape[1])), np.array([0.5])
    held = np.arange(len(good)) % 5 == 4
    centre, spread = features.mean(0), features.std(0) + 1e-6
    weights = [random.normal(0, 0.2, (features.shape[1] + 1, units)), np.zeros(units + 1)]
    x, y = np.hstack([(features - centre) / spread, np.ones((len(good), 1))])[~held], good[~held]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner = np.hstack([np.tanh(x @ weights[0]), np.ones((len(x), 1))])
        error = (1 / (1 + np.exp(-np.clip(inner @ weights[1], -30, 30))) - y) / len(y)
        back = np.outer(error, weights[1][:-1]) * (1 - inner[:, :-1] ** 2)
        for i, gradient in enumerate((x.T @ back + 1e-4 * weights[0], inner.T @ error + 1e-4 * weights[1])):
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            square[i] = 0.99 * square[i] + 0.01 * gradient ** 2
            weights[i] -= 0.03 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    model = QualityModel(vectors, centre, spread, *weights, 1.0)
    if not held.any():
        return model
    logits, truth = model.logits(features[held]), good[held]
    loss = lambda t: np.mean(np.logaddexp(0, logits / t) - truth * logits / t)
    return QualityModel(vectors, centre, spread, *weights, float(min(np.geomspace(0.5, 8, 40), key=loss)))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
        most_rows: int = 20_000) -> QualityModel:
    """Learn word vectors from all of ``docs`` and the network from those that ``labels`` gives a 0 or 1.

    The network is fitted on at most ``most_rows`` labels, picked by the hash of their id before any text is read; only
    short feature vectors come to the driver. Null labels and labels of unknown documents are left out, and a repeated
    id counts each time. Without labels every score is about 0.5.
    """
    vectors = word_vectors(docs, text)

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in pooled(texts, vectors)], pa.binary())

    picked = (labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(most_rows))
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(picked), "_id")
    rows = sorted(texts.select("_id", "_label", features("_text").alias("features")).collect())
    x = np.array([np.frombuffer(r.features, np.float32) for r in rows]).reshape(len(rows), DIMENSIONS)
    return fit_network(vectors, x.astype(np.float64), np.array([r["_label"] for r in rows]))
