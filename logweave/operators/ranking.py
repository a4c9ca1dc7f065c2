"""Top-N, ordering by group totals and global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import checkpoint_dir

_LOCAL_INDEX_BITS = (1 << 33) - 1


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (ties broken by ``order``).

    ``row_number() <= n`` is planned with a group limit before and after the
    shuffle, so each task forwards at most ``n`` rows per group, even for a
    group holding a large share of the data.  With ``rank_col`` the 1-based
    rank is kept as an ``int`` column.
    """
    name = rank_col or "_rank"
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table with a 1-based ``int`` rank.

    ``orderBy(...).limit(k)`` becomes a per-task top-k followed by one merge
    of at most ``k`` rows per task; the rank is then numbered over those
    ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def order_by_group_total(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    total_col: str,
) -> DataFrame:
    """Add ``total_col`` = sum of ``value`` over the rows of each group."""
    return df.withColumn(total_col, F.sum(value).over(Window.partitionBy(*group)))


def top_k_values_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    k: int,
    out: str,
    pad: bool = False,
) -> DataFrame:
    """Per group, its ``k`` largest values (duplicates kept) as an ascending list.

    With ``pad`` the list is padded with trailing NULLs to length ``k``.
    """
    top = top_n_per_group(df, group, [F.col(value).desc()], k)
    lists = top.groupBy(*group).agg(F.sort_array(F.collect_list(value)).alias(out))
    if pad:
        nulls = F.array_repeat(F.lit(None).cast(df.schema[value].dataType), F.lit(k) - F.size(out))
        lists = lists.withColumn(out, F.concat(F.col(out), nulls))
    return lists


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    seed: int = 17,
) -> DataFrame:
    """Sort the whole table and number the rows 1..N in that order.

    A single-partition window would pull every row into one task, so the
    numbering is done the way ``zipWithIndex`` does it: the table is range
    partitioned and sorted, each row gets its partition id and its index
    within the partition (``monotonically_increasing_id`` keeps the index in
    its low 33 bits), the tagged rows are checkpointed so both uses below
    see the same partitioning, the per-partition row counts (one row per
    partition) give each partition's offset, and the offsets are broadcast
    back.  Work and memory per task stay bounded by the partition size.
    """
    if not order:
        raise ValueError("with_position needs at least one sort column")
    checkpoint_dir(df.sparkSession)
    # Rows equal on every sort key are interchangeable; a random last key
    # spreads a heavily repeated row over many range partitions instead of
    # one.  The checkpoint below fixes the drawn order.
    tagged = df.orderBy(*order, F.rand(seed)).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_INDEX_BITS))).alias("_idx"),
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: a proven bound on the broadcast side.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    cols = [c for c in df.columns]
    return numbered.select(
        (F.col("_offset") + F.col("_idx") + 1).cast("long").alias(position_col), *cols
    )
