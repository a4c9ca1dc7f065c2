"""Reading the Parquet tables a job works on, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of ``<base_dir>/<name>.parquet``.

    Projections and filters applied later reach the Parquet scan, so only
    the needed columns and row groups are read.
    """
    return spark.read.parquet(table_path(base_dir, name))


# Files per micro-batch: a backlog (a backfill, a restart after an outage)
# is worked off in bounded, checkpointed steps instead of one huge batch.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, a file or a folder of files, as a stream.

    Files already present are read first, oldest first and at most
    ``max_files_per_trigger`` per micro-batch, new ones as they land.  The
    schema comes from the current table so the stream needs no inference.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # File streams take a single file only where the path is a pattern.
    return reader.parquet(f"{path[:-1]}[t]")
