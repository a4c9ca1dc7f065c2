"""Visits of known users to the news site, from the topic.

A visit is a run of views of one user less than half an hour apart.  Each
micro-batch's views are gathered into stretches of such runs and written as they
are; reading joins the stretches of all batches.  More views can only join
stretches, never part them, so visits come out the same however the records are
split into batches and in whatever order they come.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import scratch_path
from logweave.sources.logs import parse_feed_records
from logweave.sources.tables import stream_table
from logweave.streaming.feed import VALID_FEED_RECORDS_SQL, RecordKeys, once_per_record
from logweave.streaming.runner import BatchTables, start

PAUSE = timedelta(minutes=30)

_VIEW = "STRUCT<broker_ts: TIMESTAMP, topic: STRING, `partition`: INT, `offset`: BIGINT, pageid: BIGINT>"
STRETCH_SCHEMA = f"userid BIGINT, first {_VIEW}, last {_VIEW}, views BIGINT, page_ids ARRAY<BIGINT>"


def join_stretches(stretches: DataFrame, *within: str) -> DataFrame:
    """Join the stretches of each user that are less than ``PAUSE`` apart.

    With further columns ``within``, only stretches that are equal in them.
    """
    keys = ["userid", *within]
    order = Window.partitionBy(*keys).orderBy("first")
    reached = F.max("last.broker_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first.broker_ts") - reached >= F.lit(PAUSE), F.lit(True))
    numbered = stretches.withColumn("apart", apart.cast("long")).withColumn(
        "visit", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"),
        F.array_distinct(F.flatten(F.collect_set("page_ids"))).alias("page_ids"),
    ).select("userid", "first", "last", "views", "page_ids")


def view_stretches(records: DataFrame) -> DataFrame:
    """The stretches of views in topic records, each of which must be there once.

    Views are joined hour by hour first, so that a user with very many views is
    spread over tasks and only a few stretches an hour meet in one.
    """
    view = F.struct("broker_ts", "topic", "partition", "offset", "pageid")
    views = records.where((F.col("action") == "view") & F.col("userid").isNotNull()).select(
        "userid", view.alias("first"), view.alias("last"), F.lit(1).cast("long").alias("views"),
        F.array_compact(F.array("pageid")).alias("page_ids"),
        F.date_trunc("hour", "broker_ts").alias("hour"))
    return join_stretches(join_stretches(views, "hour"))


class Visits:
    """The visits of a stream, kept in ``path`` as the stretches of its micro-batches."""

    def __init__(self, path: str):
        self.batches = BatchTables(path, join_stretches)

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        """Add a batch of topic records; a retried batch replaces its own stretches."""
        self.batches.write(view_stretches(records), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per visit so far, open ones included; readable after every batch."""
        newest = self.batches.newest(spark)
        stretches = self.batches.read(spark, newest)
        # The stretches of a single batch are joined already.
        return (join_stretches(stretches) if newest > 0 else stretches).select(
            "userid", F.col("first.broker_ts").alias("visit_start"), F.col("last.broker_ts").alias("visit_end"),
            "views", F.size("page_ids").cast("long").alias("pages"),
            F.col("first.pageid").alias("entry_page"), F.col("last.pageid").alias("exit_page"))


def visit_sessions_job(
    spark: SparkSession, tables_dir: str, trigger: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Visits of known users, with their views, pages, entry and exit page.

    While the job runs, ``Visits(f"{out_dir}/visits").read(spark)`` gives the
    visits so far; run again with the same ``out_dir``, a stopped job resumes.
    """
    out = out_dir or scratch_path(spark, "visits")
    visits = Visits(f"{out}/visits")
    records = parse_feed_records(stream_table(spark, tables_dir, "news_feed"))
    visits.batches.initialize(spark.createDataFrame([], STRETCH_SCHEMA))
    sink = once_per_record(RecordKeys(f"{out}/keys"), lambda rows, n: visits.write_batch(rows.where("valid"), n))
    start(records.writeStream.foreachBatch(sink), f"{out}/checkpoint", trigger).awaitTermination()
    return visits.read(spark)


# ---------------------------------------------------------------- SQL statements

VISIT_SESSIONS_SQL = f"""
WITH views AS (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY broker_ts, topic, "partition", "offset") AS n
  FROM ({VALID_FEED_RECORDS_SQL}) AS r WHERE action = 'view' AND userid IS NOT NULL
), numbered AS (
  SELECT v.*, sum(CASE WHEN v.broker_ts - p.broker_ts < INTERVAL 30 MINUTES THEN 0 ELSE 1 END)
    OVER (PARTITION BY v.userid ORDER BY v.n) AS visit
  FROM views AS v LEFT JOIN views AS p ON p.userid = v.userid AND p.n = v.n - 1
)
SELECT userid, min(broker_ts) AS visit_start, max(broker_ts) AS visit_end, count(*) AS views,
       count(DISTINCT pageid) AS pages, arg_min_null(pageid, n) AS entry_page, arg_max_null(pageid, n) AS exit_page
FROM numbered GROUP BY userid, visit
"""
