"""A replayable stream source of text lines spread over shard files.

Each shard is a Parquet file in a folder; a shard only ever grows by new
files appearing, never by rewriting one, so the number of rows taken from
each shard is a complete, replayable offset.  A micro-batch reads, for
every shard, the rows between the previous and the new offset; each row group
in that range is one input partition read on an executor straight into Arrow
batches.  Restarting from a checkpoint re-reads exactly the uncommitted
ranges.

Register once per session with :func:`register`, then::

    spark.readStream.format("sharded_lines")
        .option("path", folder).option("pattern", "*.parquet").load()
"""

from __future__ import annotations

import fnmatch
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "sharded_lines"
SCHEMA = "shard STRING, shard_offset BIGINT, line_id BIGINT, arrived TIMESTAMP, line STRING"
LINE_COLUMNS = ["line_id", "arrived", "line"]


def _open_path(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _list_shards(path: str, pattern: str) -> list[str]:
    """The files of ``path`` that match, and those in folders that match, with their file system.

    A table may be one file or a folder of files.
    """
    filesystem, root = _open_path(path)
    prefix = path[: len(path) - len(root)] if path.endswith(root) else ""
    shards = []
    for info in filesystem.get_file_info(pafs.FileSelector(root)):
        if fnmatch.fnmatch(info.base_name, pattern):
            inside = [info] if info.type == pafs.FileType.File else filesystem.get_file_info(
                pafs.FileSelector(info.path))
            shards += [prefix + i.path for i in inside if i.type == pafs.FileType.File
                       and i.base_name.endswith(".parquet") and i.base_name[0] not in "._"]
    if not shards:
        raise FileNotFoundError(f"no file of {path} matches {pattern}")
    return sorted(shards)


def _row_groups(shard: str) -> list[int]:
    """Rows of each row group, from the Parquet footer only."""
    filesystem, path = _open_path(shard)
    with filesystem.open_input_file(path) as handle:
        footer = pq.ParquetFile(handle).metadata
        return [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]


class ShardRange(InputPartition):
    def __init__(self, shard: str, start: int, end: int):
        self.shard = shard
        self.start = start
        self.end = end


class ShardedLinesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.pattern = options.get("pattern", "*.parquet")
        self.footers: dict[str, list[int]] = {}  # files are never rewritten

    def initialOffset(self) -> dict:
        return {"shards": {}}

    def row_groups(self, shard: str) -> list[int]:
        if shard not in self.footers:
            self.footers[shard] = _row_groups(shard)
        return self.footers[shard]

    def latestOffset(self) -> dict:
        return {"shards": {s: sum(self.row_groups(s)) for s in _list_shards(self.path, self.pattern)}}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        done = start.get("shards", {})
        ranges = []
        for shard, total in sorted(end.get("shards", {}).items()):
            first, row = done.get(shard, 0), 0
            if total > first:
                for rows in self.row_groups(shard):
                    if max(first, row) < min(total, row + rows):
                        ranges.append(ShardRange(shard, max(first, row), min(total, row + rows)))
                    row += rows
        return ranges

    def read(self, partition: ShardRange) -> Iterator[pa.RecordBatch]:
        filesystem, path = _open_path(partition.shard)
        with filesystem.open_input_file(path) as handle:
            shard = pq.ParquetFile(handle)
            row = 0
            for group in range(shard.num_row_groups):
                n = shard.metadata.row_group(group).num_rows
                lo, hi = max(partition.start, row), min(partition.end, row + n)
                if lo < hi:
                    table = shard.read_row_group(group, columns=LINE_COLUMNS).slice(lo - row, hi - lo)
                    offsets = pa.array(range(lo, hi), pa.int64())
                    names = pa.array([partition.shard] * (hi - lo), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [names, offsets,
                         table.column("line_id").combine_chunks().cast(pa.int64()),
                         table.column("arrived").combine_chunks(),
                         table.column("line").combine_chunks().cast(pa.string())],
                        names=["shard", "shard_offset", "line_id", "arrived", "line"],
                    )
                row += n

    def commit(self, end: dict) -> None:
        return None


class ShardedLinesSource(DataSource):
    """Stream source over Parquet shards of ``(line_id, arrived, line)`` rows."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ShardedLinesReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source with the session.

    The module depends only on pyarrow and pyspark, so its classes are
    shipped to the Python workers by value: executors need no copy of this
    package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ShardedLinesSource)


def stream_lines(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """The lines of the shard files in ``folder`` as a stream."""
    register(spark)
    return (
        spark.readStream.format(SOURCE_NAME)
        .option("path", folder.rstrip("/"))
        .option("pattern", pattern)
        .load()
    )
