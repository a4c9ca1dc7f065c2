"""Text quality from compressed sizes under two dictionaries.

One zstandard dictionary is built from good texts and one from bad texts.  A
text that the good dictionary compresses better resembles good text; the
difference of the two compressed sizes, divided by the length, becomes a
probability through a logistic curve fitted on labelled texts that built
neither dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.sampling import sample_per_class, spread
from logweave.session import checkpoint_dir
from logweave.sources.tables import read_table

# Labelled texts used per class; more labels than these are sampled by id.
TRAINING_ROWS_PER_CLASS = 2500
DICTIONARY_BYTES = 112_640
# Pieces of text per class that train a dictionary, spread evenly over longer samples.
TRAINING_PIECES = 16_384
# Texts are compressed in pieces, so that the dictionary matters to all of a long text.
PIECE_BYTES = 1024
LEVEL = 3
THRESHOLD = 0.3


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or pieces from all over the text as one where there is too little to train on."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstd.ZstdError:
        return b"".join(pieces[:: 1 + len(pieces) * PIECE_BYTES // DICTIONARY_BYTES])


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def difference(self) -> Callable[[bytes], float]:
        """The function from a text to its size difference per byte."""
        good, bad = (
            zstd.ZstdCompressor(LEVEL, dict_data=zstd.ZstdCompressionDict(d)) if d
            else zstd.ZstdCompressor(LEVEL)
            for d in (self.good, self.bad)
        )

        def of(text: bytes) -> float:
            saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in _pieces(text))
            return saved / max(1, len(text))

        return of

    def scorer(self) -> Callable[[bytes], float]:
        """The function from a text to its probability of being good."""
        difference = self.difference()
        return lambda text: float(_logistic(self.slope * difference(text) + self.intercept))


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton's method."""
    scale = float(x.std()) or 1.0
    rows = np.stack([x / scale, np.ones_like(x)], axis=1)
    w, ridge = np.zeros(2), np.eye(2) * 1e-2
    for _ in range(50):
        p = _logistic(rows @ w)
        gradient = rows.T @ (weight * (y - p)) - ridge @ w
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge, gradient)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def _training_pieces(rows: DataFrame) -> list[bytes]:
    """About ``TRAINING_PIECES`` pieces of the texts at most, chosen by id and place."""
    pieces = F.ceil(F.octet_length("text") / PIECE_BYTES)
    total = rows.agg(F.sum(pieces)).first()[0] or 0
    place = F.explode(F.sequence(F.lit(0), pieces.cast("int") - 1)).alias("place")
    chosen = spread(F.concat_ws(" ", "id", "place")) < min(1.0, TRAINING_PIECES / max(1, total))
    found = rows.where(pieces > 0).select("id", "text", place).where(chosen).select(
        "id", "place", F.substring("text", F.col("place") * PIECE_BYTES + 1, F.lit(PIECE_BYTES)).alias("piece"))
    return [bytes(r.piece) for r in found.orderBy(spread(F.col("id")), "id", "place", "piece").collect()]


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", per_class: int = TRAINING_ROWS_PER_CLASS) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    At most about ``per_class`` texts of each class are used, chosen by id.
    Of an id with several labels the lowest counts.  Half of the texts build
    the dictionaries, the others fit the curve; without texts of both classes
    the score is a constant.  The driver gets a bounded number of pieces for the
    dictionaries, and of the other texts only their size differences.
    """
    checkpoint_dir(docs.sparkSession)
    marked = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
    )
    chosen, counts = sample_per_class(marked, "id", "label", per_class)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # The chosen ids are bounded by per_class; the texts are read in one pass.
    rows = texts.join(F.broadcast(chosen), "id").select(
        "id", "text", "label", (F.pmod(F.xxhash64("id", F.lit("part")), F.lit(2)) == 0).alias("first")).checkpoint()
    first = {k: _training_pieces(rows.where(F.col("first") & (F.col("label") == k))) for k in (0, 1)}
    model = QualityModel(_dictionary(first[1]), _dictionary(first[0]), 0.0, 0.0)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = model.difference()
        for batch in batches:
            found = [difference(t.as_py() or b"") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["label", "difference"])

    rest = rows.where(~F.col("first")).select("label", "text").mapInArrow(
        differences, f"label {rows.schema['label'].dataType.simpleString()}, difference double"
    ).orderBy("label", "difference").collect()
    if not rest:
        return model
    y = np.array([r.label for r in rest], float)
    # Classes are sampled unevenly; weights restore their shares.
    weight = np.array([counts[r.label] for r in rest], float)
    for k in (0, 1):
        weight[y == k] /= max(1, (y == k).sum())
    weight *= len(rest) / weight.sum()
    x = np.array([r.difference for r in rest])
    return QualityModel(model.good, model.bad, *_fit_curve(x, y, weight))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row, the score of the whole text from 0 to 1.

    Null and empty texts have no size difference and get the curve's value at zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = [score(t.as_py() or b"") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text",
              threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, all columns unchanged."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            texts = batch.column(at).cast(pa.large_binary())
            yield batch.filter(pa.array([score(t.as_py() or b"") >= threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id"):
    """Every fifth document by a checksum of its id is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
