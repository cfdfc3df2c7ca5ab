"""Score texts with a maximum-entropy language model over hashed features.

A word's probability is that of its class given the words before it, times that of the word within its class. The
class comes from a softmax over hashed features: the previous word, the previous two, and the one before the
previous. The most frequent words are a class each; other words share a class by their ending. Every task runs
gradient steps over its part of the corpus, and the weights are averaged.

Word counts never pass through one place: blocks of documents ask buckets of words for the counts of the words they
hold, and each word is asked for once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusrank.llm.text_arrays import lower_ascii, row_slices, token_runs, utf8_bytes
from corpusrank.session import materialize

ENDINGS, FREQUENT = 32, 16
CLASSES = ENDINGS + FREQUENT
SLOTS = 1 << 11
FEATURES = 3
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 19
END_OF_TEXT = np.uint64(0x5851F42D4C957F2D) & ~np.uint64(ENDINGS - 1)
KINDS = np.ones(256, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = 0


def text_tokens(texts: pa.Array | pa.ChunkedArray, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """For slices of the texts: the tokens, where each text begins and ends among them, and the slice.

    A token is a 64-bit word hash whose lowest bits are the class of the word's ending. Each text ends with one
    end token.
    """
    data, offsets = utf8_bytes(texts)
    for a, b in row_slices(offsets, most_bytes):
        part = offsets[a:b + 1]
        letters = lower_ascii(data[part[0]:part[-1]])
        words, text, last = token_runs(letters, part - part[0], KINDS)
        before = np.maximum(last - 1, 0)
        longer = (last > (part - part[0])[text]) & (KINDS[letters[before]] > 0)
        ending = (letters[last].astype(np.int64) * 31 + letters[before] * longer) * 2654435761 >> 11
        words = words & ~np.uint64(ENDINGS - 1) | (ending % (ENDINGS - 1) + 1).astype(np.uint64)
        ends = np.searchsorted(text, np.arange(b - a), side="right") + np.arange(b - a)
        tokens = np.full(len(words) + b - a, END_OF_TEXT)
        tokens[np.delete(np.arange(len(tokens)), ends)] = words
        yield tokens, np.concatenate([[0], ends + 1]), a, b


def context_slots(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of the weight table for the features of each token's context; a text begins after two end tokens."""
    one, two = np.roll(tokens, 1), np.roll(tokens, 2)
    one[bounds[:-1]] = two[bounds[:-1]] = END_OF_TEXT
    second = bounds[:-1] + 1
    two[second[second < bounds[1:]]] = END_OF_TEXT
    mix = lambda x: ((x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 11)).astype(np.int64)
    return np.stack([mix(one), SLOTS + mix(one * np.uint64(3) + two), 2 * SLOTS + mix(two)])


@dataclass(frozen=True)
class ClassModel:
    """Class probabilities; ``frequent`` holds the sorted tokens that are a class each."""

    frequent: np.ndarray
    prior: np.ndarray
    weights: np.ndarray

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        found = (tokens & np.uint64(ENDINGS - 1)).astype(np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == tokens, ENDINGS + at, found)
        return found

    def probabilities(self, slots: np.ndarray) -> np.ndarray:
        logits = self.weights.take(slots[0], 0) + self.prior
        logits += self.weights.take(slots[1], 0)
        logits += self.weights.take(slots[2], 0)
        np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
        logits /= (logits @ np.ones(CLASSES, np.float32))[:, None]
        return logits


def gradient_steps(model: ClassModel, texts: pa.Array, squares: np.ndarray, rate: float = 0.25) -> int:
    """Adagrad steps over the texts, in place; returns the number of tokens."""
    total = 0
    for tokens, bounds, _, _ in text_tokens(texts):
        slots, classes = context_slots(tokens, bounds), model.classes(tokens)
        total += len(tokens)
        for i in range(0, len(tokens), 1 << 14):
            part = slots[:, i:i + (1 << 14)]
            error = model.probabilities(part)
            error[np.arange(len(error)), classes[i:i + (1 << 14)]] -= 1
            for rows in part:
                order = np.argsort(rows.astype(np.int16), kind="stable")
                start = np.flatnonzero(np.diff(rows[order], prepend=-1))
                gradient, row = np.add.reduceat(np.ascontiguousarray(error.take(order, 0).T), start, axis=1).T, rows[order[start]]
                squares[row] += gradient ** 2
                model.weights[row] -= rate * gradient / np.sqrt(squares[row] + 1e-3)
    return total


def train_classes(docs: DataFrame, text: str, frequent: np.ndarray, prior: np.ndarray, rounds: int = 1) -> ClassModel:
    """Gradient rounds over all ``docs``; after each, the tasks' weights are averaged by their numbers of tokens."""
    weights = np.zeros((FEATURES * SLOTS, CLASSES), np.float32)
    for _ in range(rounds):
        start = weights

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, squares, tokens = ClassModel(frequent, prior, start.copy()), np.zeros_like(start), 0
            for batch in batches:
                tokens += gradient_steps(model, batch.column(0), squares)
            parts = np.split(model.weights, FEATURES)
            yield pa.record_batch({"part": pa.array(range(FEATURES), pa.int32()), "tokens": pa.array([tokens] * FEATURES, pa.int64()),
                                   "weights": pa.array([p.tobytes() for p in parts], pa.binary())})

        def average(table: pa.Table) -> pa.Table:
            tokens = table["tokens"].to_numpy()
            total = sum(n * np.frombuffer(w.as_buffer(), np.float32).astype(np.float64) for n, w in zip(tokens, table["weights"]))
            mean = (total / max(tokens.sum(), 1)).astype(np.float32)
            return pa.table({"part": table["part"][:1], "tokens": [int(tokens.sum())], "weights": pa.array([mean.tobytes()], pa.binary())})

        kind = "part int, tokens long, weights binary"
        rows = docs.select(text).mapInArrow(learn, kind).groupBy("part").applyInArrow(average, kind).collect()
        if rows:
            weights = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(rows, key=lambda r: r.part)]).reshape(weights.shape)
    return ClassModel(frequent, prior, weights)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score every row.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; each text ends with one end
    token. One row per input row: the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and ``score`` (log10 probability by the model).
    Null counts as empty. Other columns of ``docs`` play no part.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = buckets = max(1, round(size / BLOCK_BYTES))
    id_type = docs.schema[doc_id].dataType.simpleString()
    dealt = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), training.alias("learn"),
                        F.pmod(F.xxhash64(doc_id), F.lit(blocks)).alias("block")).groupBy("block")
    bucket_of = lambda words: (words >> np.uint64(40)) % np.uint64(buckets)

    def by_bucket(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((words, bucket_of(words)))
        return order, np.searchsorted(bucket_of(words)[order], np.arange(buckets + 1, dtype=np.uint64))

    def ask(table: pa.Table) -> pa.Table:
        slices = list(text_tokens(table["text"]))
        tokens = np.concatenate([s[0] for s in slices])
        learn = np.repeat(table["learn"].to_numpy(), np.concatenate([np.diff(s[1]) for s in slices]))
        words, at = np.unique(tokens, return_inverse=True)
        counts = np.bincount(at, learn, len(words)).astype("u4")
        order, edges = by_bucket(words)
        cut = [order[a:b] for a, b in zip(edges, edges[1:])]
        return pa.table({"bucket": pa.array(range(buckets), pa.int64()), "block": pa.array([table["block"][0].as_py()] * buckets, pa.int64()),
                         "words": pa.array([words[c].tobytes() for c in cut], pa.binary()),
                         "counts": pa.array([counts[c].tobytes() for c in cut], pa.binary())}).filter(pa.array([len(c) > 0 for c in cut]))

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), "u8") for x in table["words"]]
        words, at = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(at, np.concatenate([np.frombuffer(x.as_buffer(), "u4") for x in table["counts"]]), len(words)).astype(np.int64)
        ending, none = (words & np.uint64(ENDINGS - 1)).astype(np.int64), [None] * (len(parts) - 1)
        top = np.lexsort((words, -counts))[:FREQUENT]
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "counts": pa.array([c.tobytes() for c in np.split(counts[at], np.cumsum([len(p) for p in parts])[:-1])], pa.binary()),
            "tokens": pa.array([np.bincount(ending, counts, ENDINGS).astype(np.int64).tolist(), *none], pa.list_(pa.int64())),
            "types": pa.array([np.bincount(ending, counts > 0, ENDINGS).astype(np.int64).tolist(), *none], pa.list_(pa.int64())),
            "top": pa.array([[{"n": int(counts[i]), "word": int(words[i].astype(np.int64))} for i in top], *none],
                            pa.list_(pa.struct([("n", pa.int64()), ("word", pa.int64())])))})

    asked = dealt.applyInArrow(ask, "bucket long, block long, words binary, counts binary")
    answers = materialize(asked.groupBy("bucket").applyInArrow(
        answer, "block long, bucket long, counts binary, tokens array<long>, types array<long>, top array<struct<n:long,word:long>>"), "word_counts")
    sums = answers.where("tokens is not null").agg(*[F.sum(F.col(c)[i]) for c in ("tokens", "types") for i in range(ENDINGS)]).first()
    class_tokens, class_types = np.array([x or 0 for x in sums], np.int64).reshape(2, ENDINGS)
    top = answers.select(F.explode("top").alias("t")).select("t.*").where("n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    top.sort(key=lambda r: r.word % (1 << 64))
    frequent = np.array([r.word for r in top], np.int64).view(np.uint64)
    train_tokens, train_types = int(class_tokens.sum()), int(class_types.sum())
    for r in top:
        class_tokens[r.word % ENDINGS] -= r.n
        class_types[r.word % ENDINGS] -= 1
    own = np.zeros(FREQUENT, np.int64)
    own[:len(top)] = [r.n for r in top]
    class_tokens, class_types = np.concatenate([class_tokens, own]), np.concatenate([class_types, own > 0])
    class_totals = class_tokens + class_types + 1
    prior = np.log((class_tokens + 1) / (train_tokens + CLASSES)).astype(np.float32)
    model = train_classes(docs.where(training), text, frequent, prior)

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        slices = list(text_tokens(table["text"]))
        words = np.unique(np.concatenate([s[0] for s in slices]))
        order, edges = by_bucket(words)
        known = np.zeros(len(words), np.int64)
        for bucket, found in zip(counts["bucket"].to_pylist(), counts["counts"]):
            known[order[edges[bucket]:edges[bucket + 1]]] = np.frombuffer(found.as_buffer(), np.int64)
        out = np.zeros((4, len(table)))
        for tokens, bounds, a, b in slices:
            count = known[np.searchsorted(words, tokens)]
            kind, slots = model.classes(tokens), context_slots(tokens, bounds)
            chance = np.concatenate([model.probabilities(slots[:, i:i + (1 << 14)])[np.arange(len(k)), k]
                                     for i in range(0, len(tokens), 1 << 14) for k in [kind[i:i + (1 << 14)]]])
            base = np.log10(count + 1.0)
            own = np.where(kind >= ENDINGS, 0, base - np.log10(class_totals[kind]))
            for row, values in zip(out, (np.ones(len(tokens)), count > 0, base, own + np.log10(chance))):
                row[a:b] = np.add.reduceat(values, bounds[:-1], dtype=np.float64)
        base = out[2] - out[0] * np.log10(train_tokens + train_types + 1)
        return pa.table({"id": table["id"], "n_tokens": out[0].astype(np.int64), "n_known": out[1].astype(np.int64),
                         "train_tokens": np.full(len(table), train_tokens), "base_score": base, "score": out[3]})

    result = dealt.cogroup(answers.select("block", "bucket", "counts").groupBy("block")).applyInArrow(
        score, f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return result.withColumnRenamed("id", doc_id)
