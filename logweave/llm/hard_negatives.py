"""Hard negatives for training embeddings, by exact integer scores.

For an anchor and one of its best rows of the same label (a positive), hard
negatives are the best rows of other labels that score close below the positive.
Vectors hold whole numbers, and scores are their exact inner products: the
component matrices are multiplied modulo several small primes in float32, where
every sum stays exact, and the signed score is rebuilt from the remainders by the
Chinese remainder theorem.

Anchors are taken a bounded number at a time; each time every task scores its own
rows against them in blocks and keeps the best few per anchor only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import checkpoint_dir, scratch_path

# With remainders around zero, a sum over COLUMNS products of them stays below 2**24,
# up to which float32 holds every whole number.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
COLUMNS = 1024

# Components of the anchors sent to all tasks at a time, 8 bytes each.
COMPONENTS_AT_ONCE = 1 << 20
# Anchors scored at a time within a task.
_BLOCK = 256

_NONE = np.iinfo(np.int64).min


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers modulo ``prime``, from -prime/2 to prime/2."""
    return x - prime * np.rint(x / prime)


def remainders(vectors: np.ndarray, primes: int) -> list[np.ndarray]:
    return [_centred(np.fmod(vectors, p), p).astype(np.float32) for p in PRIMES[:primes]]


def primes_needed(most: float) -> int:
    """How many primes tell apart all whole numbers from -most to most."""
    return next(n for n in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:n]) > 2.001 * most + 1)


def exact_scores(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, given as remainders, as 64-bit numbers."""
    digits: list[np.ndarray] = []
    for n, (x, y, prime) in enumerate(zip(a, b, PRIMES, strict=False)):
        rest = np.zeros((len(x), len(y)))
        for at in range(0, x.shape[1], COLUMNS):
            rest += x[:, at : at + COLUMNS] @ y[:, at : at + COLUMNS].T
        # The score is digit 0 + prime 0 * (digit 1 + prime 1 * (digit 2 + ...)).
        for digit, earlier in zip(digits, PRIMES[:n], strict=True):
            rest = _centred((rest - digit) * pow(earlier, -1, prime), prime)
        digits.append(_centred(rest, prime))
    scores = np.zeros(digits[0].shape, np.int64)
    for digit, prime in zip(reversed(digits), reversed(PRIMES[: len(digits)]), strict=True):
        scores = scores * prime + digit.astype(np.int64)
    return scores


def first_of_each(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The best ``n`` columns of each row, the first of equal ones first; changes ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        best = scores.argmax(axis=1)
        found = scores[rows, best] > _NONE
        if not found.any():
            return
        yield rows[found], best[found]
        scores[rows, best] = _NONE


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    rows = np.zeros((len(lists), max(width, int(sizes.max(initial=0)))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


class Anchors:
    """A bounded number of anchors, as the tasks need them."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"].combine_chunks(), 0)
        self.norm = math.sqrt(max(rows["norm"].to_pylist()))

    def best(self, rows: DataFrame, n: int, targets: int,
             allowed: Callable[[np.ndarray, np.ndarray, slice], Iterator[np.ndarray]]) -> DataFrame:
        """The best ``n`` rows for each target of each anchor: ``(anchor, target, id, score)``.

        ``allowed`` gives for the scores, the labels and a block of anchors one mask per target.
        """
        anchors = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kept = {k: np.zeros((0, 4), np.int64) for k in range(0, len(anchors.ids), _BLOCK)}
            for batch in batches:
                if not len(batch):
                    continue
                batch = batch.sort_by("id")
                ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
                vectors = _matrix(batch.column("vector"), anchors.vectors.shape[1])
                primes = primes_needed(anchors.norm * math.sqrt(max(batch.column("norm").to_pylist())))
                own = remainders(vectors[:, : anchors.vectors.shape[1]], primes)
                for k in kept:
                    block = slice(k, k + _BLOCK)
                    scores = exact_scores(remainders(anchors.vectors[block], primes), own)
                    scores[anchors.ids[block, None] == ids] = _NONE
                    found = [kept[k]]
                    for target, mask in enumerate(allowed(scores, labels, block)):
                        for a, b in first_of_each(np.where(mask, scores, _NONE), n):
                            found.append(np.stack([a, np.full(len(a), target), ids[b], scores[a, b]], axis=1))
                    kept[k] = first_per_group(np.concatenate(found), n)
            for k, found in kept.items():
                anchor, target, row, score = found.T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (anchors.ids[anchor + k], target, row, score)], ["anchor", "target", "id", "score"])

        order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
        found = rows.mapInArrow(run, "anchor long, target long, id long, score long")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def first_per_group(found: np.ndarray, n: int) -> np.ndarray:
    """Of rows (anchor, target, id, score) the first ``n`` per anchor and target: best scores, then smallest ids."""
    # Scores are never the smallest 64-bit number, so they can be negated.
    found = found[np.lexsort((found[:, 2], -found[:, 3], found[:, 1], found[:, 0]))]
    starts = np.ones(len(found), bool)
    starts[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    first = np.flatnonzero(starts)
    return found[np.arange(len(found)) - np.repeat(first, np.diff([*first, len(found)])) < n]


def _window(score: int, low_percent: int, high_percent: int) -> tuple[int, int]:
    """Smallest and largest score within the given shares of ``score``, in whole numbers."""
    return -(-score * low_percent // 100), score * high_percent // 100


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100,
    components_at_once: int = COMPONENTS_AT_ONCE,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products of vectors whose components x count as
    ``floor(scale * x)``.  The positives of an anchor (a row where ``is_anchor``
    holds) are the ``positives`` best other rows of its label; for each, the first
    ``negatives`` rows of other labels are returned that score between
    ``low_percent`` and ``high_percent`` of it.  Equal scores go by the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part, nor do vectors so large that their product with themselves needs
    more than 63 bits.  Missing components of shorter vectors count as zero.  Rows
    with the anchor's own id are never its partners; of anchors that repeat an id
    one is taken, and other repeated rows each keep their place.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    usable = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector_col).alias("given"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("given").isNotNull() & F.forall(
        "given", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    usable = usable.withColumn("norm", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).where(
        F.col("norm") < F.lit(2.0**62)).drop("given")
    candidates = usable.select("id", "label", "vector", "norm")
    own = usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "norm")).alias("row"))
    own = own.select("id", "row.*").checkpoint()
    size = own.agg(F.count(F.lit(1)) * F.max(F.size("vector"))).first()[0] or 0
    parts = max(1, -(-size // components_at_once))
    path = scratch_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{path}/part=-1")
    for part in range(parts):
        table = own.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        if not table.num_rows:
            continue
        anchors = Anchors(table)
        best = anchors.best(candidates, positives, 1, lambda scores, labels, block: iter(
            [anchors.labels[block, None] == labels])).select("anchor", "rank", "id", "score").collect()
        place = {i: n for n, i in enumerate(anchors.ids.tolist())}
        # Without a positive, the window is empty.
        windows = np.tile(np.array([1, 0]), (positives, len(anchors.ids), 1))
        for r in best:
            windows[r["rank"] - 1, place[r["anchor"]]] = _window(r["score"], low_percent, high_percent)

        def near(scores: np.ndarray, labels: np.ndarray, block: slice, anchors=anchors, windows=windows):
            other = (anchors.labels[block, None] != labels) & (scores > _NONE)
            for low, high in windows[:, block].transpose(0, 2, 1):
                yield other & (low[:, None] <= scores) & (scores <= high[:, None])

        found = anchors.best(candidates, negatives, positives, near)
        chosen = spark.createDataFrame(best, "anchor long, rank int, id long, score long").select(
            "anchor", (F.col("rank") - 1).cast("long").alias("target"),
            F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.join(chosen, ["anchor", "target"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.parquet(f"{path}/part={part}")
    return spark.read.schema(schema).parquet(path).drop("part")
