"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
1-, 2- and 3-grams.  It is trained example by example with the
follow-the-regularised-leader rule, whose L1 part keeps unhelpful weights at
zero and whose L2 part keeps the others small; a temperature fitted on texts
set aside makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.sampling import sample_per_class, spread
from logweave.sources.tables import read_table

FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
# Labelled texts used per language; more labels than these are sampled by id.
TRAINING_ROWS_PER_LANGUAGE = 1500
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
# Characters counted at a time, so that memory doesn't follow the longest text.
_PIECE = 1 << 20


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams of the lower-cased text: features in order, and their counts."""
    counts = np.zeros(FEATURES, np.int64)
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(chars), _PIECE):
        piece = chars[at : at + _PIECE + 2]
        h = np.zeros(len(piece), np.uint32)
        for n in range(min(3, len(piece))):
            h = (h[: len(piece) - n] ^ piece[n:]) * np.uint32(2654435761)
            starts = h[:_PIECE] >> np.uint32(32 - FEATURE_BITS)
            counts += np.bincount(starts, minlength=FEATURES)
    features = counts.nonzero()[0]
    return features, counts[features]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # language by feature
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        features, counts = count_ngrams(text)
        x = tf_idf(features, counts, self.idf)
        p = softmax((self.weights[:, features] @ x + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(min(1.0, p[best]))


def tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = (1 + np.log(counts)) * idf[features]
    return x / (np.sqrt(x @ x) or 1.0)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias after ``EPOCHS`` passes; a row is (features, values) with its class first."""
    z = np.zeros((classes, FEATURES + 1))  # the last feature is the bias
    n = np.zeros_like(z)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        small = np.abs(z) <= L1
        return np.where(small, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for target, features, x in rows:
            at, x = np.append(features, FEATURES), np.append(x, 1.0)
            zs, ns = z[:, at], n[:, at]
            w = weights(zs, ns)
            error = softmax(w @ x)
            error[target] -= 1
            g = error[:, None] * x
            grown = ns + g * g
            z[:, at] = zs + g - (np.sqrt(grown) - np.sqrt(ns)) / ALPHA * w
            n[:, at] = grown
    w = weights(z, n)
    return w[:, :-1], w[:, -1]


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The temperature under which the true classes are likeliest."""
    choices = np.geomspace(0.02, 10, 200)
    own = np.arange(len(targets))
    losses = [-np.log(softmax(logits / t)[own, targets] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """Number of texts that hold each feature, over all rows, and the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[count_ngrams(text.as_py() or "")[0]] += 1
            texts += batch.num_rows
        held = seen.nonzero()[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, -1)), pa.array(np.append(seen[held], texts))], ["feature", "n"])

    counted = docs.select(text_col).mapInArrow(run, "feature long, n long")
    # One row per feature at most comes back, whatever the number of texts.
    sums = {r[0]: r[1] for r in counted.groupBy("feature").agg(F.sum("n")).collect()}
    texts = sums.pop(-1, 0)
    frequencies = np.zeros(FEATURES)
    frequencies[list(sums)] = list(sums.values())
    return frequencies, texts


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on the rows of ``docs`` with a language and a text.

    Document frequencies cover all of these rows; weights are fitted on about
    ``per_language`` rows of each language at most, chosen by id, of which
    every fourth fits the temperature instead.  Without such rows the model
    knows no language and answers ``und``.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    frequencies, texts = document_frequencies(known)
    idf = np.log((1 + texts) / (1 + frequencies)) + 1
    chosen, counts = sample_per_class(known, "id", "lang", per_language)
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], idf, np.zeros((0, FEATURES)), np.zeros(0), 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_ngrams(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([
                batch.column(1), batch.column(2),
                pa.array([f.astype("<u2").tobytes() for f, _ in rows], pa.binary()),
                pa.array([c.astype("<u4").tobytes() for _, c in rows], pa.binary()),
            ], ["lang", "place", "features", "counts"])

    rows = []
    found = chosen.select("text", "lang", spread(F.col("id")).alias("place")).mapInArrow(
        run, "lang string, place double, features binary, counts binary")
    for r in sorted(found.collect(), key=lambda r: (r.place, r.lang, bytes(r.features))):
        features = np.frombuffer(r.features, "<u2").astype(np.int64)
        counts_of = np.frombuffer(r.counts, "<u4")
        rows.append((languages.index(r.lang), features, tf_idf(features, counts_of, idf)))
    # Rows come ordered by their hash, which mixes the languages.
    aside = rows[::4] if len(rows) >= 8 else rows
    weights, bias = train([r for i, r in enumerate(rows) if i % 4 or len(rows) < 8], len(languages))
    temperature = 1.0
    if aside:
        logits = np.array([weights[:, f] @ x + bias for _, f, x in aside])
        temperature = fit_temperature(logits, np.array([t for t, _, _ in aside]))
    # Languages are sampled unevenly; the bias restores their shares.
    used = np.bincount([t for t, _, _ in rows], minlength=len(languages))
    shares = np.array([counts[k] for k in languages]) / np.maximum(1, used)
    bias = bias + temperature * np.log(shares)
    return LanguageModel(languages, idf.astype(np.float32), weights.astype(np.float32),
                         bias, temperature)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id, lang, score)`` for every row, from its whole text alone.

    The score is the probability of the language.  Null texts and texts
    without a letter give ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
            ], ["id", "lang", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        run, f"id {rows.schema['id'].dataType.simpleString()}, lang string, score double")


def held_out(id_col: str = "doc_id"):
    """Every third document by a checksum of its id is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = predict_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"),
                        F.col("lang").alias("lang_pred"), "score")
