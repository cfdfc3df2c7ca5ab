"""Language identification with string kernels.

Two texts are compared by the byte n-grams (lengths 1 to 4) that both contain, whatever their counts: the
blended-spectrum presence kernel. Nyström landmarks turn the kernel into a short feature vector, on which one
ridge regression per language is solved. Texts are scored in batches, as two matrix products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.llm.text_arrays import cut_long_rows, lower_ascii, row_slices, sums_by_row, utf8_bytes

UNDETERMINED = "und"
PIECE_BYTES = 1000
DIMENSIONS = 4096
LONGEST_NGRAM = 4
#: Texts are scored in parts of this size at most, a whole number of pieces.
SLICE_BYTES = 256 * PIECE_BYTES


def _presence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-gram presence of each piece, the text each piece is from, and the piece lengths in bytes."""
    lengths = np.diff(offsets)
    pieces = -(-lengths // PIECE_BYTES)
    first_piece = np.cumsum(pieces) - pieces
    text_of_byte = np.repeat(np.arange(len(lengths)), lengths)
    piece = first_piece[text_of_byte] + (np.arange(len(data)) - offsets[text_of_byte]) // PIECE_BYTES
    present = np.zeros((int(pieces.sum()), DIMENSIONS), np.uint8)
    cells, row = present.reshape(-1), piece * DIMENSIONS
    gram = np.zeros(len(data), np.uint32)
    letters = lower_ascii(data).astype(np.uint32)
    for n in range(1, LONGEST_NGRAM + 1):
        gram = gram[:len(data) - n + 1] * np.uint32(257) + letters[n - 1:] + np.uint32(1)
        here = text_of_byte[:len(gram)] == text_of_byte[n - 1:]
        slot = ((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(20)
        cells[(row[:len(gram)] + slot)[here]] = 1
    return present, np.repeat(np.arange(len(lengths)), pieces), np.bincount(piece, minlength=len(present))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier; ``predict`` makes a column of ``struct<lang: string, score: double>``."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        kernel = present.astype(np.float32) @ self.landmarks.T
        kernel /= np.sqrt(np.maximum(present.sum(1, dtype=np.int64), 1))[:, None]
        return kernel @ self.weights

    def predict_batch(self, texts: pa.Array) -> pa.Array:
        """Language and score of each text: its pieces' scores, weighted by length.

        A null or empty text, or one without any letter, is ``und`` with score 0.
        """
        data, offsets = utf8_bytes(texts)
        n = len(offsets) - 1
        total, letters = np.zeros((n, len(self.languages) + 1)), np.zeros(n, np.int64)
        cuts, row = cut_long_rows(offsets, SLICE_BYTES)
        for a, b in row_slices(cuts, SLICE_BYTES) if self.languages else ():
            part, own = cuts[a:b + 1] - cuts[a], row[a:b]
            if part[-1]:
                here = data[cuts[a]:cuts[b]]
                np.add.at(letters, own, sums_by_row(lower_ascii(here) - 97 < 26, part))
                present, text, size = _presence(here, part)
                np.add.at(total[:, :-1], own[text], self.scores(present) * size[:, None])
        for i in np.flatnonzero((letters == 0) & (np.diff(offsets) > 0)):
            letters[i] = any(c.isalpha() for c in texts[int(i)].as_py())
        total[:, -1], total[letters == 0] = -np.inf, [*[-1.0] * len(self.languages), 0.0]
        best, score = total.argmax(1), np.clip(total.max(1) / np.maximum(np.diff(offsets), 1), 0, 1)
        names = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    def predict(self, text: Column) -> Column:
        model = self

        @F.arrow_udf("lang string, score double")
        def language(texts: pa.Array) -> pa.Array:
            return model.predict_batch(texts)

        # Not given as deterministic, so that a filter on the language does not score every text once more.
        return language.asNondeterministic()(text)


def fit_pieces(pieces: Sequence[str], languages: Sequence[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Solve the kernel ridge regressions on labelled pieces of text of at most ``PIECE_BYTES`` bytes or so."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((0, DIMENSIONS), np.float32), np.zeros((0, 0), np.float32))
    data, offsets = utf8_bytes(pa.array(pieces, pa.large_string()))
    present, text, _ = _presence(data, offsets)
    label = np.array([names.index(x) for x in languages])[text]
    chosen = present[np.random.default_rng(0).permutation(len(present))[:landmarks]].astype(np.float32)
    chosen /= np.sqrt(np.maximum(chosen.sum(1), 1))[:, None]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    kernel = (present.astype(np.float32) @ chosen.T) / np.sqrt(np.maximum(present.sum(1, dtype=np.int64), 1))[:, None]
    features = kernel @ whiten
    target = (label[:, None] == np.arange(len(names))).astype(np.float64)
    solved = np.linalg.solve(features.T @ features + ridge * len(features) * np.eye(features.shape[1]) / 100, features.T @ target)
    return LanguageModel(names, chosen, (whiten @ solved).astype(np.float32))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 800) -> LanguageModel:
    """Fit a classifier on rows with a language label.

    The fit uses at most ``per_language`` texts of each language, picked by the hash of the text, and one piece
    of about ``PIECE_BYTES`` characters from a hashed position of each. Rows without a label, a text or a letter
    are left out; without any usable row the model calls every text ``und``.
    """
    order = F.xxhash64(text)
    room = F.greatest(F.length(text) - PIECE_BYTES, F.lit(0)) + 1
    pieces = (labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
              .select(F.col(lang).alias("lang"), order.alias("pick"),
                      F.substring(text, F.pmod(order, room).cast("int") + 1, F.lit(PIECE_BYTES)).alias("piece")))
    ranked = pieces.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("pick", "piece")))
    rows = ranked.where(F.col("place") <= per_language).select("piece", "lang").orderBy("lang", "piece").collect()
    return fit_pieces([r.piece for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``. Other columns of ``docs`` play no part."""
    found = docs.select(F.col(id_col), model.predict(F.col(text)).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
