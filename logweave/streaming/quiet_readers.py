"""Readers who viewed several pages and then nothing for an hour, from the topic.

Each micro-batch joins its views to the runs that were still open and keeps those
that stay open for the next.  A run is over when the topic has moved an hour past
its last view, whoever's record moved it, so a reader is reported then and not at
their next visit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from logweave.session import scratch_path
from logweave.sources.tables import stream_table
from logweave.streaming.feed import VALID_FEED_RECORDS_SQL, valid_records
from logweave.streaming.runner import BatchTables, start

QUIET_MS = 3_600_000
LEAST_PAGES = 5
# Records may come this much later than newer ones of an earlier micro-batch.
LATENESS_MS = 600_000

READERS_SCHEMA = "userid BIGINT, first_view TIMESTAMP, last_view TIMESTAMP, pages BIGINT"


class Run(NamedTuple):
    """Views of one user, each less than an hour after the one before; times in milliseconds."""

    first: int
    last: int
    pages: set[int]


def join_runs(runs: list[Run]) -> list[Run]:
    """The runs in order of time, with those less than an hour apart joined."""
    joined: list[Run] = []
    for run in sorted(runs, key=lambda r: r.first):
        if joined and run.first - joined[-1].last < QUIET_MS:
            before = joined.pop()
            before.pages.update(run.pages)
            joined.append(Run(before.first, max(before.last, run.last), before.pages))
        else:
            joined.append(Run(run.first, run.last, set(run.pages)))
    return joined


_RUN = StructType().add("first", LongType()).add("last", LongType()).add("pages", ArrayType(LongType()))


@F.udf(returnType=ArrayType(_RUN), useArrow=False)
def joined_runs(first: list[int], last: list[int], pages: list[list[int]]) -> list[tuple[int, int, list[int]]]:
    """:func:`join_runs` for one user's runs, given column by column."""
    return [(r.first, r.last, list(r.pages)) for r in join_runs(list(map(Run, first, last, pages)))]


class QuietReaders:
    """The readers ``(userid, first_view, last_view, pages)`` reported by a stream, kept in ``path``.

    Each run of views with at least ``LEAST_PAGES`` different pages gives one row.
    Time is that of the broker, in whole milliseconds; every record moves it on,
    invalid ones too.  Redelivered copies change nothing.

    A micro-batch writes the runs that it leaves open and the newest time so far
    to folders of its own, which the next one reads.  A retried batch replaces them.
    """

    RUNS_SCHEMA = "userid BIGINT, first BIGINT, last BIGINT, n_pages BIGINT, pages ARRAY<BIGINT>, over BOOLEAN"

    def __init__(self, path: str):
        self.path, self.reported = path, BatchTables(f"{path}/readers", lambda rows: rows)

    def initialize(self, spark: SparkSession) -> None:
        self.reported.initialize(spark.createDataFrame([], READERS_SCHEMA))

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        """Add a batch of topic records and report the runs whose hour is over."""
        spark, at = records.sparkSession, F.unix_millis("broker_ts")
        opened, before = spark.createDataFrame([], self.RUNS_SCHEMA), None
        if batch_id > 0:
            opened = spark.read.schema(self.RUNS_SCHEMA).parquet(f"{self.path}/runs/batch_id={batch_id - 1}").where("NOT over")
            before = spark.read.schema("newest BIGINT").parquet(f"{self.path}/time/batch_id={batch_id - 1}").first()[0]
        newest = max((t for t in (before, records.agg(F.max(at)).first()[0]) if t is not None), default=None)
        spark.range(1).select(F.lit(newest).cast("bigint").alias("newest")).write.mode("overwrite").parquet(
            f"{self.path}/time/batch_id={batch_id}")

        views = valid_records(records).where(
            (F.col("action") == "view") & F.col("userid").isNotNull() & F.col("broker_ts").isNotNull())
        if before is not None:
            views = views.where(at >= before - LATENESS_MS)
        # Views in the same hour of the clock are of one run: a very busy user is
        # spread over tasks, and a few runs a day meet in one.
        hourly = views.groupBy("userid", F.floor(at / QUIET_MS).alias("hour")).agg(
            F.min(at).alias("first"), F.max(at).alias("last"), F.collect_set("pageid").alias("pages"))
        columns = ["userid", "first", "last", "pages"]
        per_user = hourly.select(columns).unionByName(opened.select(columns)).groupBy("userid").agg(
            F.collect_list(F.struct("first", "last", "pages")).alias("runs"))
        runs = per_user.select("userid", F.inline(joined_runs("runs.first", "runs.last", "runs.pages")))
        over = F.col("last") + QUIET_MS <= F.lit(newest)
        n_pages = F.size("pages").cast("bigint")
        runs.where(~over | (n_pages >= LEAST_PAGES)).select(
            "userid", "first", "last", n_pages.alias("n_pages"), F.when(~over, F.col("pages")).alias("pages"), over.alias("over"),
        ).write.mode("overwrite").parquet(f"{self.path}/runs/batch_id={batch_id}")

        found = spark.read.schema(self.RUNS_SCHEMA).parquet(f"{self.path}/runs/batch_id={batch_id}").where("over")
        self.reported.write(found.select(
            "userid", F.timestamp_millis("first").alias("first_view"), F.timestamp_millis("last").alias("last_view"),
            F.col("n_pages").alias("pages")), batch_id)


def quiet_readers_job(
    spark: SparkSession, tables_dir: str, trigger: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Known readers of at least five pages who then viewed nothing for an hour, to invite them back.

    Run again with the same ``out_dir``, a stopped job resumes and reports nobody twice.
    """
    out = out_dir or scratch_path(spark, "quiet-readers")
    readers = QuietReaders(out)
    readers.initialize(spark)
    records = stream_table(spark, tables_dir, "news_feed")
    start(records.writeStream.foreachBatch(readers.write_batch), f"{out}/checkpoint", trigger).awaitTermination()
    return readers.reported.read(spark)


# ---------------------------------------------------------------- SQL statements

QUIET_READERS_SQL = f"""
WITH views AS (
  SELECT userid, pageid, broker_ts,
         broker_ts - lag(broker_ts) OVER (PARTITION BY userid ORDER BY broker_ts) AS pause
  FROM ({VALID_FEED_RECORDS_SQL}) AS r WHERE action = 'view' AND userid IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (pause >= INTERVAL 1 HOUR)
    OVER (PARTITION BY userid ORDER BY broker_ts RANGE UNBOUNDED PRECEDING) AS run
  FROM views
)
SELECT userid, min(broker_ts) AS first_view, max(broker_ts) AS last_view, count(DISTINCT pageid) AS pages
FROM numbered GROUP BY userid, run
HAVING count(DISTINCT pageid) >= 5
   AND max(broker_ts) + INTERVAL 1 HOUR <= (SELECT max(broker_ts) FROM news_feed)
"""
