"""Partition-level operations, sampling, caching and side totals."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Up to this mean a number of copies is found by adding up probabilities.
_FEW = 64
# Copies of one row made at a time.
_BLOCK = 1 << 16
# Rows for one task where each may be a group of its own.
ROWS_PER_TASK = 1 << 19


def with_partition_index(df: DataFrame, out: str = "partition_index") -> DataFrame:
    """Tag each row with the index of the partition that holds it."""
    return df.withColumn(out, F.spark_partition_id())


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle."""
    return df.coalesce(n)


def repartition_rows(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Shuffle into exactly ``n`` partitions, by ``keys`` when given."""
    return df.repartition(n, *keys) if keys else df.repartition(n)


def tasks_for(df: DataFrame, n_rows: float | None = None) -> int:
    """How many partitions give each about ``ROWS_PER_TASK`` rows, at least one per core.

    For grouping by keys that hardly repeat: shuffled by them into this many
    partitions first, no task's hash table grows with the input.  The rows are
    counted, which Parquet files answer from their metadata, unless ``n_rows`` gives
    the number to plan for.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def sample_rows(
    df: DataFrame, fraction: float, seed: int, with_replacement: bool = True
) -> DataFrame:
    """Random sample; with replacement each row appears Poisson(fraction) times.

    The same seed over the same input partitioning yields the same rows.
    """
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def sample_counted_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample with replacement that is the same however the rows are partitioned.

    Each row appears Poisson(``fraction``) times, independently of others.  Equal
    rows are counted first, as the copies of ``n`` of them are Poisson(``n *
    fraction``) in total; that number is drawn by a hash of the row and ``seed``.
    This counts and shuffles all rows once, which :func:`sample_rows` doesn't.
    """
    columns = [F.col(f"row.`{name}`") for name in df.columns]
    rows = df.select(F.struct(*(F.col(f"`{name}`") for name in df.columns)).alias("row"))
    counted = repartition_rows(rows, tasks_for(df), "row").groupBy("row").agg(
        (F.count(F.lit(1)) * F.lit(float(fraction))).alias("mean"))

    def draw(part: str) -> Column:
        # Null flags tell apart rows whose nulls are in different columns.
        own = F.xxhash64(F.lit(seed), F.lit(part), *columns, *(c.isNull() for c in columns))
        return (F.pmod(own, F.lit(1 << 53)) + 0.5) / float(1 << 53)

    mean = F.col("mean")
    # The number of copies is the first one whose cumulative probability exceeds the draw.
    steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int"))
    start = F.struct(F.lit(0).cast("long").alias("copies"), F.exp(-mean).alias("p"), F.exp(-mean).alias("below"))
    few = F.aggregate(steps, start, lambda at, k: F.struct(
        (at["copies"] + F.when(F.col("u") >= at["below"], 1).otherwise(0)).alias("copies"),
        (at["p"] * mean / k).alias("p"), (at["below"] + at["p"] * mean / k).alias("below")))["copies"]
    # Large means: the normal quantile, corrected for the distribution's skew.
    z = F.sqrt(-2 * F.log("u")) * F.cos(2 * math.pi * draw("angle"))
    many = F.greatest(F.round(mean + z * F.sqrt(mean) + (z * z - 1) / 6), F.lit(0)).cast("long")
    drawn = counted.withColumn("u", draw("copies")).where((mean > _FEW) | (F.col("u") >= F.exp(-mean))).select(
        "row", F.when(mean > _FEW, many).otherwise(few).alias("copies")).where("copies > 0")
    # Copies of one row are made in blocks, so that no array grows with their number.
    blocks = drawn.select("row", "copies", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(_BLOCK).cast("long"))).alias("made"))
    return blocks.select("row", F.explode(F.array_repeat(
        F.lit(True), F.least(F.col("copies") - F.col("made"), F.lit(_BLOCK)).cast("int"))).alias("copy")).select("row.*")


def observe_totals(df: DataFrame, name: str, **totals: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate totals gathered while the next action runs.

    Returns the observed DataFrame and the ``Observation`` whose ``get``
    holds the totals once an action on that DataFrame completes; the totals
    add no extra pass over the data.
    """
    obs = Observation(name)
    exprs = [c.alias(k) for k, c in totals.items()]
    return df.observe(obs, *exprs), obs


def map_partitions(
    df: DataFrame,
    fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``fn`` to each Arrow record batch of each partition.

    For per-partition logic that column expressions cannot state; batches
    cross to Python in Arrow format, never row by row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)
