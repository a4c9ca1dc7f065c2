"""Readers reported an hour after their last view: batch SQL, stops and split inputs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from logweave.session import scratch_path
from logweave.streaming.quiet_readers import QUIET_READERS_SQL, QuietReaders, Run, join_runs, quiet_readers_job
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_readers_match_sql(spark, tables):
    path = os.path.join(data_dir(), tables)
    if not os.path.isdir(path):
        pytest.skip("no such table set")
    want = duckdb_rows(path, QUIET_READERS_SQL)
    assert_same_rows(quiet_readers_job(spark, path), want)


def record(offset: int, minute: float, userid: str, page: str, action: str = "view"):
    at = datetime(2026, 6, 1, 23, tzinfo=timezone.utc) + timedelta(minutes=minute)
    line = f"2026-06-01 {int(at.timestamp() * 1000)} {userid} {page} news {action}"
    return "news", 0, offset, at, line.encode()


def test_a_stopped_job_reports_each_run_once(spark):
    """Made-up records: runs over midnight, pauses of exactly an hour, copies, one file after another."""
    rows = [record(n, 10 * n, "1", str(n)) for n in range(5)]
    rows += [record(10 + n, 40 + n / 100, "2", str(n % 4)) for n in range(8)]  # too few pages
    rows += [record(20 + n, 41, "3", str(n)) for n in range(5)]
    rows += [record(30, 99.999, "9", "1"), rows[4], record(31, 100, "1", "null")]  # an hour after the last view
    rows += [record(40 + n, 101 + n, "1", str(n)) for n in range(6)]
    rows += [record(50, 166, "null", "1", "register")]  # moves time on to an hour after the last view
    tables, out = scratch_path(spark, "feed"), scratch_path(spark, "readers")
    schema = "topic string, partition int, offset long, broker_ts timestamp, value binary"
    sizes = []
    for part in (rows[:3], rows[3:15], rows[15:19], rows[19:22], rows[22:-1], rows[-1:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tables}/news_feed.parquet")
        sizes.append(quiet_readers_job(spark, tables, out_dir=out).count())
    assert sizes == sorted(sizes) and sizes[-1] == 3
    found = quiet_readers_job(spark, tables, out_dir=out)
    assert_same_rows(found, [tuple(r) for r in quiet_readers_job(spark, tables).collect()])
    minutes = (F.unix_seconds("last_view") - F.unix_seconds("first_view")) / 60
    assert sorted(map(tuple, found.select("userid", minutes, "pages").collect())) == [(1, 6, 6), (1, 40, 5), (3, 0, 5)]


def test_users_are_followed_without_a_timer_each(spark):
    """Made-up records: a batch holds all users' open runs in one table, and a retried one changes nothing."""
    schema = "topic string, partition int, offset long, broker_ts timestamp, value binary"
    first = [record(100 * user + n, n, str(user), str(n)) for user in range(50) for n in range(5)]
    later = [record(9000, 30, "7", "5"), record(9001, 64, "null", "null", "register")]
    tables, out = scratch_path(spark, "feed"), scratch_path(spark, "readers")
    for rows, reported in ((first, 0), (later, 49), ([record(9002, 90, "null", "null", "register")], 50)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tables}/news_feed.parquet")
        assert quiet_readers_job(spark, tables, out_dir=out).count() == reported
    assert not os.path.exists(f"{out}/checkpoint/state")
    readers = QuietReaders(out)
    readers.write_batch(spark.createDataFrame([record(9002, 90, "null", "null", "register")], schema), 2)
    assert readers.reported.read(spark).where("userid = 7 AND pages = 6").count() == 1
    assert readers.reported.read(spark).count() == 50


def test_runs_join_in_any_order():
    hour = 3_600_000
    parts = [Run(3 * hour, 3 * hour, {3}), Run(0, 10, {1}), Run(hour + 10, hour + 20, {2}), Run(hour + 9, hour + 9, {1})]
    assert join_runs(parts) == [Run(0, hour + 20, {1, 2}), Run(3 * hour, 3 * hour, {3})]
