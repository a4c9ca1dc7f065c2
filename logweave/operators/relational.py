"""Filters, joins, lookups and set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side that is sent whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def filter_by_params(df: DataFrame, allowed: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Keep rows whose fields take one of the allowed values.

    ``allowed`` maps a column name to a list of accepted values.  Lists are
    combined with AND; within a list any value matches exactly.  An empty or
    missing list places no limit on that column, so emptying a list never
    removes rows.  The predicate is a plain ``IN`` list, which Spark pushes
    into Parquet scans when the column is stored.
    """
    condition: Column | None = None
    for name, values in allowed.items():
        if not values:
            continue
        term = F.col(name).isin(list(values))
        condition = term if condition is None else condition & term
    return df if condition is None else df.where(condition)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on same-named keys; ``null_safe`` makes NULL match NULL.

    With plain equality (the default, as in SQL) NULL keys never match.
    """
    if not null_safe:
        return left.join(right, list(keys), how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    for k in keys:
        joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}"))).drop(f"_r_{k}")
    return joined


def blocked_keys(flags: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct keys having at least one row whose ``flag`` is true.

    Rows flagged false or null never block; repeated entries collapse, so a
    key listed several times can never multiply joined rows.
    """
    return flags.where(F.col(flag) == F.lit(True)).select(key).distinct()


def join_anti_flagged(
    left: DataFrame,
    flags: DataFrame,
    left_key: str,
    flag_key: str,
    flag: str,
    broadcast_limit: int | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Drop left rows whose key is blocked by a true flag; keep all others.

    Left rows with a NULL key always pass.  The blocked-key side is
    broadcast only when its row count is known to be at most
    ``broadcast_limit`` (checked with a count); otherwise the planner picks
    a shuffle join.  Works for a streaming ``left`` joined to a static
    ``flags`` table, which is re-read for every micro-batch.
    """
    blocked = blocked_keys(flags, flag_key, flag).withColumnRenamed(flag_key, "_blocked_key")
    if broadcast_limit is not None and blocked.count() <= broadcast_limit:
        blocked = F.broadcast(blocked)
    return left.join(blocked, left[left_key] == blocked["_blocked_key"], "left_anti")


def lookup_map(
    df: DataFrame,
    key: str,
    mapping: Mapping[str, str],
    out: str,
) -> DataFrame:
    """Add ``out`` = ``mapping[key]`` for a small fixed mapping; a miss is NULL.

    The mapping is a map literal compiled into the plan, so no join or
    shuffle is needed and a missing or NULL key never fails.
    """
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    literal = F.create_map(*pairs)
    return df.withColumn(out, F.try_element_at(literal, F.col(key)))


def cross_with_distinct(left: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Pair every row of ``left`` with every distinct value of ``values[column]``.

    For results that are such a grid by definition: it has as many rows as the
    two sides' counts multiplied, whatever the join.
    """
    return left.crossJoin(values.select(column).distinct())


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in both inputs, each once (SQL ``INTERSECT``)."""
    return a.intersect(b)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both inputs by column name, duplicates kept (``UNION ALL``)."""
    return a.unionByName(b)
