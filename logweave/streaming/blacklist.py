"""Blocking ad clicks of listed users on a click stream.

Each click line ``date user`` is matched against the current block list: a
user is blocked when at least one entry with exactly that name is flagged
true; entries flagged false or null never block.  Blocked clicks are
dropped, every other line passes unchanged (lines without a user too), and
a user listed several times never multiplies a click.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.relational import join_anti_flagged
from logweave.session import scratch_path
from logweave.sources.logs import ad_click_user
from logweave.sources.tables import read_table, stream_table
from logweave.streaming.runner import Changelog, start


def unblocked_clicks(clicks: DataFrame, block_list: DataFrame) -> DataFrame:
    """Click rows whose user is not blocked (works on a stream or a table)."""
    with_user = clicks.withColumn("_user", ad_click_user("line"))
    passed = join_anti_flagged(with_user, block_list, "_user", "user_name", "blocked")
    return passed.select(*clicks.columns)


class BlockedClickFilter:
    """``foreachBatch`` sink: filter each batch against the block list as it is now.

    ``block_list`` is called for every micro-batch, so entries added or
    changed between batches take effect from the next batch.  Passed lines
    go to the changelog folder of their batch id (replaced on retry).
    """

    def __init__(self, block_list: Callable[[], DataFrame], out: Changelog):
        self.block_list = block_list
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.out.write_batch(unblocked_clicks(batch, self.block_list()), batch_id)


def blacklist_filter_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    trigger: str | None = None,
) -> DataFrame:
    """Filter the ad click stream batch by batch and return the passed lines.

    Lines and checkpoint are kept in ``out_dir``: run again there, the job resumes.
    """
    out = out_dir or scratch_path(spark, "blacklist-filter")
    clicks = stream_table(spark, tables_dir, "ad_events")
    passed = Changelog(f"{out}/passed", clicks.schema)
    passed.initialize(spark)
    sink = BlockedClickFilter(lambda: read_table(spark, tables_dir, "block_list"), passed)
    start(clicks.writeStream.foreachBatch(sink), f"{out}/checkpoint", trigger).awaitTermination()
    return passed.read(spark).drop("batch_id")


BLACKLIST_FILTER_SQL = f"""
SELECT arrived, line
FROM (SELECT arrived, line, string_split(line, ' ')[2] AS user_name FROM ad_events) AS c
WHERE user_name IS NULL
   OR user_name NOT IN (SELECT user_name FROM block_list WHERE blocked)
"""
