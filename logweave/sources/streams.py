"""Stream sources for lines from sockets, message topics and landed events.

The topic reader needs Spark's Kafka connector on the classpath; the
decoding step (:func:`logweave.streaming.feed.decode_values`) is kept
apart from it, so the same parsing runs on topic records landed as files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import utf8_text


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP socket (for development; not fault tolerant)."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port).load()
        .withColumnRenamed("value", "line")
    )


def topic_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of Kafka ``topics`` shaped as (topic, partition, offset, broker_ts, value)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), "value"
    )


def event_bodies(events: DataFrame, body: str = "body") -> DataFrame:
    """Landed events with a binary body, decoded to a ``line`` (NULL if not UTF-8)."""
    return events.withColumn("line", utf8_text(body))
