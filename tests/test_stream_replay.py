"""Streams split over several files and batches, stopped and resumed.

Each test lays a table's rows into several Parquet files with increasing
modification times, so the file source reads them one per micro-batch, and
checks that the final result equals the single-batch (SQL) answer.
"""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logweave.session import scratch_path
from logweave.sources.sharded_lines import stream_lines
from logweave.sources.tables import stream_table
from logweave.streaming import hot_lists, word_counts
from logweave.streaming.custom_lines import land_lines
from logweave.streaming.runner import Changelog, run_sums
from tests.conftest import assert_same_rows, duckdb_rows


def split_table(src_dir: str, name: str, parts: int, order_col: str, dest: str) -> list[str]:
    """Write ``name`` as ``parts`` time-ordered files into ``dest/<name>.parquet/``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(order_col, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(dest, f"{name}.parquet", f"part-{i}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


def link_into(path: str, folder: str) -> None:
    """Let a file of a table folder appear in the same table below ``folder``."""
    target = os.path.join(folder, os.path.basename(os.path.dirname(path)), os.path.basename(path))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.link(path, target)


def test_running_word_count_survives_restart(spark, sf0001):
    staging = tempfile.mkdtemp(prefix="replay-")
    incoming = tempfile.mkdtemp(prefix="incoming-")
    paths = split_table(sf0001, "text_lines", 3, "line_id", staging)
    run = scratch_path(spark, "replay-running")
    # First run sees two files, the second run resumes after a third lands.
    for p in paths[:2]:
        link_into(p, incoming)
    lines = stream_table(spark, incoming, "text_lines", max_files_per_trigger=1)
    word_counts.running_word_count(lines, f"{run}/counts", f"{run}/cp")
    link_into(paths[2], incoming)
    lines = stream_table(spark, incoming, "text_lines", max_files_per_trigger=1)
    log = word_counts.running_word_count(lines, f"{run}/counts", f"{run}/cp")
    batches = {r.batch_id for r in log.read(spark).select("batch_id").distinct().collect()}
    assert len(batches - {-1}) >= 3
    assert_same_rows(log.latest(spark, ["word"]),
                     duckdb_rows(sf0001, word_counts.RUNNING_WORD_COUNT_SQL))


def test_retried_batch_replaces_its_rows(spark):
    schema = "word string, count long"
    log = Changelog(scratch_path(spark, "retry"), spark.createDataFrame([], schema).schema)
    log.initialize(spark)
    batch = spark.createDataFrame([("a", 2), ("b", 1)], schema)
    log.write_batch(batch, 0)
    log.write_batch(batch, 0)
    log.write_batch(spark.createDataFrame([("a", 3)], schema), 1)
    assert log.read(spark).count() == 3
    assert sorted(tuple(r) for r in log.latest(spark, ["word"]).collect()) == [("a", 3), ("b", 1)]


def test_hot_search_words_over_many_batches(spark, sf0001):
    incoming = tempfile.mkdtemp(prefix="search-")
    split_table(sf0001, "search_log", 4, "arrived", incoming)
    run = scratch_path(spark, "replay-hot")
    rankings = hot_lists.keyword_rankings(f"{run}/panes", 3)
    run_sums(stream_table(spark, incoming, "search_log", max_files_per_trigger=1), rankings, f"{run}/cp")
    ranked = rankings.results(spark)
    got = ranked.select("window_start", "window_end", "rank", "keyword", "count")
    assert_same_rows(got, duckdb_rows(sf0001, hot_lists.HOT_SEARCH_WORDS_SQL))


def test_sharded_source_reads_each_line_once_across_restarts(spark, sf0001):
    shards = tempfile.mkdtemp(prefix="shards-")
    staging = tempfile.mkdtemp(prefix="shard-src-")
    paths = split_table(sf0001, "text_lines", 4, "line_id", staging)
    run = scratch_path(spark, "replay-shards")
    for p in paths[:2]:
        os.link(p, os.path.join(shards, os.path.basename(p)))
    land_lines(stream_lines(spark, shards), f"{run}/lines", f"{run}/cp").awaitTermination()
    for p in paths[2:]:
        os.link(p, os.path.join(shards, os.path.basename(p)))
    land_lines(stream_lines(spark, shards), f"{run}/lines", f"{run}/cp").awaitTermination()
    landed = spark.read.parquet(f"{run}/lines").select("line_id", "arrived", "line")
    assert_same_rows(landed, duckdb_rows(sf0001, "SELECT line_id, arrived, line FROM text_lines"))


def test_sharded_source_reads_table_folders_by_row_group(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="groups-")
    os.makedirs(f"{folder}/text_lines.parquet")
    table = pq.read_table(os.path.join(sf0001, "text_lines.parquet"))
    half = table.num_rows // 2
    for i in range(2):
        pq.write_table(table.slice(i * half, half if i == 0 else None),
                       f"{folder}/text_lines.parquet/part-{i}.parquet", row_group_size=half // 3)
    run = scratch_path(spark, "shard-groups")
    lines = stream_lines(spark, f"file://{folder}", "text_lines.parquet")
    land_lines(lines, f"{run}/lines", f"{run}/cp").awaitTermination()
    landed = spark.read.parquet(f"{run}/lines")
    assert_same_rows(landed.select("line_id", "arrived", "line"),
                     duckdb_rows(sf0001, "SELECT line_id, arrived, line FROM text_lines"))
    assert landed.select(F.input_file_name()).distinct().count() >= 6
    with pytest.raises(StreamingQueryException, match="no file of"):
        land_lines(stream_lines(spark, folder, "absent.parquet"), f"{run}/none", f"{run}/cp2").awaitTermination()


def test_compacted_changelog_reads_the_same(spark, sf0001):
    staging = tempfile.mkdtemp(prefix="compact-")
    incoming = tempfile.mkdtemp(prefix="compact-in-")
    paths = split_table(sf0001, "text_lines", 3, "line_id", staging)
    run = scratch_path(spark, "replay-compact")
    log = None
    for i, p in enumerate(paths):
        link_into(p, incoming)
        lines = stream_table(spark, incoming, "text_lines", max_files_per_trigger=1)
        log = word_counts.running_word_count(lines, f"{run}/counts", f"{run}/cp")
        if i < 2:
            assert log.compact(spark, ["word"]) is not None
    want = duckdb_rows(sf0001, word_counts.RUNNING_WORD_COUNT_SQL)
    assert_same_rows(log.latest(spark, ["word"]), want)
    log.compact(spark, ["word"])
    assert_same_rows(log.latest(spark, ["word"]), want)


def test_block_list_changes_apply_to_later_batches(spark):
    from logweave.streaming.blacklist import BlockedClickFilter

    clicks_dir = tempfile.mkdtemp(prefix="clicks-")
    blocks_dir = tempfile.mkdtemp(prefix="blocks-")
    # Click lines and block entries made up for the test.
    import pyarrow as pa

    first = pa.table({"line": ["2026-06-01 u1", "2026-06-01 u2"]})
    second = pa.table({"line": ["2026-06-02 u1", "2026-06-02 u2"]})
    pq.write_table(first, f"{clicks_dir}/ad_events-0.parquet")
    spark.createDataFrame([("u1", True)], "user_name string, blocked boolean") \
        .write.mode("overwrite").parquet(blocks_dir)
    run = scratch_path(spark, "replay-blocks")
    out = Changelog(f"{run}/passed", spark.createDataFrame([], "line string").schema)
    out.initialize(spark)
    sink = BlockedClickFilter(lambda: spark.read.parquet(blocks_dir), out)

    def run_once():
        stream = spark.readStream.schema("line string").parquet(clicks_dir)
        stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{run}/cp") \
            .trigger(availableNow=True).start().awaitTermination()

    run_once()
    spark.createDataFrame([("u2", True)], "user_name string, blocked boolean") \
        .write.mode("overwrite").parquet(blocks_dir)
    pq.write_table(second, f"{clicks_dir}/ad_events-1.parquet")
    run_once()
    assert sorted(r.line for r in out.read(spark).collect()) == ["2026-06-01 u2", "2026-06-02 u1"]
