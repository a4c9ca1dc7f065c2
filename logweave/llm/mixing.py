"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear the same number of times, the
source's target divided by its size.  Laid end to end, these expectations make
a line per source; starting from one random offset, a document is emitted once
for each whole number within its stretch.  Documents are laid by size, so that
short and long ones are taken in their proportions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.ranking import with_position
from logweave.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2


def words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, one row each).

    Weights go to the sources in order of their names, null last, and repeat.
    Together the sources get ``share`` times their total size.  No target
    exceeds ``most`` times its source's size; what a source can't take goes to
    the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, len(weights)) + 1)
    # Sources fill up in order of limit per weight.  The level that is reached
    # when the first k are full rises with k while they do fill up, then falls:
    # the highest is the one that holds.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", (total * F.lit(float(share)) - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"),
                *[c for c in sources.columns if c not in ("source", "source_size")])
    )


def sample_copies(docs: DataFrame, size: Column | None = None, id_col: str = "doc_id",
                  source_col: str = "source", weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  most: float = MOST_COPIES, seed: int = 7) -> DataFrame:
    """``(row, size, source_size, target, copies)``: how often the mix takes each row of ``docs``.

    ``row`` is the input row as a struct; all of it is sorted, so leave out
    columns that the result doesn't need.  ``size`` is the words of column
    ``text`` if not given; texts without words have size 0.  Null is a source
    of its own.  The choice depends on ids, sizes and ``seed`` only, so reruns
    agree.
    """
    size = words(F.col("text")) if size is None else size
    sized = docs.select(
        F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"),
        size.alias("size"), F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)).alias("mixed"))
    # Numbered across the whole table by one distributed sort: a source of any
    # size is spread over many tasks.
    laid = with_position(sized, [F.col("source").asc_nulls_last(), F.col("size"), F.col("mixed"),
                                 F.col(f"row.`{id_col}`")])
    sources = laid.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("first"))
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "name")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    before = F.col("position") - F.col("first")
    crossed = F.floor((before + 1) * each + offset) - F.floor(before * each + offset)
    return laid.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "size", "source_size", "target", F.least(crossed, F.ceil(each)).cast("long").alias("copies"))


def mix(docs: DataFrame, **how) -> DataFrame:
    """The mixed documents: rows of ``docs``, each as often as the mix takes it."""
    taken = sample_copies(docs, **how).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", words(F.col("text")).alias("words"))
    return sample_copies(docs, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
