"""Date helpers for daily reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def previous_day(day: Column | str | None = None, fmt: str = "yyyy-MM-dd") -> Column:
    """The day before ``day`` formatted with ``fmt``.

    ``day`` may be a date column, a ``yyyy-MM-dd`` string column name, or
    None for the session's current date, which gives "yesterday" in the
    session time zone -- the default report day of the daily jobs.
    """
    if day is None:
        base = F.current_date()
    else:
        base = F.to_date(F.col(day) if isinstance(day, str) else day)
    return F.date_format(F.date_sub(base, 1), fmt)
