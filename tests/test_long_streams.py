"""Streams of very many batches: tables merged in tiers, offset runs, resumed jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logweave.session import scratch_path
from logweave.streaming.blacklist import blacklist_filter_job
from logweave.streaming.runner import BatchTables


def totals(rows):
    return rows.groupBy("key").agg(F.sum("n").cast("long").alias("n"))


def test_tiers_hold_every_batch_once(spark, monkeypatch):
    monkeypatch.setattr(BatchTables, "FAN", 2)
    tables = BatchTables(scratch_path(spark, "tiers"), totals)
    tables.initialize(spark.createDataFrame([], "key long, n long"))
    assert tables.newest(spark) == -1 and tables.read(spark).count() == 0
    for n in range(11):
        rows = spark.createDataFrame([(n % 3, 1 << n), (7, 1)], "key long, n long").coalesce(1)
        if n == 8:  # stopped after merging and before the batch was complete
            with pytest.raises(RuntimeError):
                monkeypatch.setattr(tables, "folder", lambda first, size=1: stop(tables, first, size))
                tables.write(rows, n)
            monkeypatch.undo()
            monkeypatch.setattr(BatchTables, "FAN", 2)
            assert tables.newest(spark) == 7
        tables.write(rows, n)
        tables.write(rows, n)  # retried
        assert tables.newest(spark) == n
        assert len(tables.folders(n)) <= 5
        want = {k: sum(1 << i for i in range(n + 1) if i % 3 == k) for k in range(min(n + 1, 3))} | {7: n + 1}
        assert {r.key: r.n for r in totals(tables.read(spark)).collect()} == want


def stop(tables, first, size):
    if (first, size) == (8, 1):
        raise RuntimeError("stopped")
    return BatchTables.folder(tables, first, size)


def test_few_folders_after_a_day_of_batches():
    tables = BatchTables("counts", totals)
    for upto in (8_640, 8_639, 100_000):
        folders = tables.folders(upto)
        assert len(folders) <= 40
        sizes = [1 if "=" in f else int(f.rpartition("-")[2]) - int(f.rpartition("/")[2].split("-")[0]) + 1 for f in folders]
        assert sum(sizes) == upto + 2  # with the empty batch -1


def test_click_filter_resumes(spark):
    folder, out = tempfile.mkdtemp(prefix="clicks-"), scratch_path(spark, "clicks-out")
    # Click lines and block entries made up for the test.
    spark.createDataFrame([("u1", True)], "user_name string, blocked boolean").write.parquet(f"{folder}/block_list.parquet")
    os.makedirs(f"{folder}/ad_events.parquet")
    for n in range(3):
        lines = spark.createDataFrame([(f"{n} u1",), (f"{n} u2",), (f"{n} u2",)], "line string")
        lines.select(F.lit(None).cast("timestamp").alias("arrived"), "line").coalesce(1).write.mode("append").parquet(
            f"{folder}/ad_events.parquet")
        found = blacklist_filter_job(spark, folder, out_dir=out)
        assert sorted(r.line for r in found.collect()) == [f"{i} u2" for i in range(n + 1) for _ in range(2)]
