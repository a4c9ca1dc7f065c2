"""Stream results don't depend on how a table is stored, split or ordered."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweave.session import scratch_path
from logweave.sources import tables
from logweave.streaming import hot_lists, visits
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


def scattered(table: pa.Table, parts: int) -> list[pa.Table]:
    """The rows of ``table`` in ``parts`` pieces: topic records by partition, others at random."""
    if "offset" in table.column_names:
        own = table.column("partition")
        return [table.filter(pc.equal(own, p)) for p in pc.unique(own).sort(order="descending")]
    order = np.random.default_rng(4).permutation(table.num_rows)
    return [table.take(pa.array(some)) for some in np.array_split(order, parts)]


@pytest.fixture(scope="module")
def split_tables():
    """The stream tables as folders of several files, whose times are out of order."""
    folder = tempfile.mkdtemp(prefix="scattered-")
    for name in ("news_feed", "search_log", "product_events", "text_lines"):
        os.makedirs(f"{folder}/{name}.parquet")
        for i, piece in enumerate(scattered(pq.read_table(f"{data_dir()}/sf0.001/{name}.parquet"), 3)):
            pq.write_table(piece, f"{folder}/{name}.parquet/part-{i}.parquet")
        # A table whose name only starts alike is not read.
        pq.write_table(pa.table({"other": [1]}), f"{folder}/{name}_old.parquet")
    return folder


def test_results_arrive_while_running_and_resume(spark, split_tables):
    incoming, out = tempfile.mkdtemp(prefix="live-"), scratch_path(spark, "live-test")
    source = f"{split_tables}/search_log.parquet"
    os.makedirs(f"{incoming}/search_log.parquet")
    delivered = []

    def deliver(rows, batch_id):
        delivered.append((batch_id, rows.count()))

    for i in range(3):  # stopped after each file, then resumed in the same folder
        os.link(f"{source}/part-{i}.parquet", f"{incoming}/search_log.parquet/part-{i}.parquet")
        result = hot_lists.hot_search_words_job(spark, incoming, out_dir=out, deliver=deliver)
    assert [b for b, _ in delivered] == [0, 1, 2] and all(n for _, n in delivered)
    assert_same_rows(result, duckdb_rows(f"{data_dir()}/sf0.001", hot_lists.HOT_SEARCH_WORDS_SQL))


def test_a_late_view_joins_two_visits(spark):
    # Topic records made up for the test, in minutes after midnight.
    def land(folder, offset, minute, page):
        at = f"timestamp'2026-06-01 00:00:00' + interval {minute} minutes"
        spark.range(1).select(
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(offset).cast("long").alias("offset"),
            F.expr(at).alias("broker_ts"), F.encode(F.lit(f"2026-06-01 1 7 {page} a view"), "utf-8").alias("value"),
        ).coalesce(1).write.mode("append").parquet(f"{folder}/news_feed.parquet")

    folder, out = scratch_path(spark, "late-view"), scratch_path(spark, "late-view-out")
    for offset, minute, page in ((0, 0, 1), (1, 50, "null"), (2, 80, 1)):
        land(folder, offset, minute, page)
    first = visits.visit_sessions_job(spark, folder, out_dir=out).orderBy("visit_start")
    # A pause of exactly half an hour starts a new visit.
    assert [tuple(r)[3:] for r in first.collect()] == [(1, 1, 1, 1), (1, 0, None, None), (1, 1, 1, 1)]
    land(folder, 3, 25, 2)
    then = visits.visit_sessions_job(spark, folder, out_dir=out).orderBy("visit_start")
    assert [tuple(r)[3:] for r in then.collect()] == [(3, 2, 1, None), (1, 1, 1, 1)]


def test_visits_of_one_batch_are_not_joined_again(spark):
    # Views made up for the test: two visits, and one without a time or page.
    rows = [("t", 0, n, None if minute is None else datetime(2026, 1, 1, 8, minute), 1, None if minute is None else n, "view")
            for n, minute in enumerate((0, 10, 45, None))]
    records = spark.createDataFrame(
        rows, "topic string, partition int, offset long, broker_ts timestamp, userid long, pageid long, action string")
    kept = visits.Visits(scratch_path(spark, "one-batch"))
    kept.batches.initialize(spark.createDataFrame([], visits.STRETCH_SCHEMA))
    assert kept.read(spark).count() == 0
    kept.write_batch(records, 0)
    found = kept.read(spark)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    want = sorted(map(str, found.collect()))
    assert len(want) == 3
    # With a second, empty batch they are joined, which changes nothing.
    kept.write_batch(records.limit(0), 1)
    assert sorted(map(str, kept.read(spark).collect())) == want
