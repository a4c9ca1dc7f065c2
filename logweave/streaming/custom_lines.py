"""Landing the lines of the sharded line source as a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.session import scratch_path
from logweave.sources.sharded_lines import SCHEMA, stream_lines
from logweave.streaming.runner import start


def land_lines(lines: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = None):
    """Append the source's lines to a Parquet folder (exactly once per line)."""
    writer = lines.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return start(writer, checkpoint, trigger)


def custom_source_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the text-line table through the sharded source and return the landed lines."""
    run = scratch_path(spark, "custom-source-lines")
    query = land_lines(stream_lines(spark, tables_dir, "text_lines.parquet"),
                       f"{run}/lines", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(SCHEMA).parquet(f"{run}/lines")
