"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def spread(key: Column) -> Column:
    """A number in [0, 1) that depends on ``key`` alone, evenly spread over keys."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(_STEPS)) / F.lit(_STEPS)


def sample_per_class(rows: DataFrame, key: str, label: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows of each label at most, and the number of rows each label has.

    A row is taken or not by its key alone, so reruns agree.  Labels are few:
    their counts come to the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, most / n))).otherwise(share)
    return rows.where(spread(F.col(key)) < share), counts
