"""Stream word counts: per arrival window, per topic window, and running totals.

Words are cut at every single space with the Java ``String.split`` rule
(trailing empty words dropped, leading and inner ones kept, an empty line
is one empty word) and compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import utf8_text
from logweave.plans.sql_text import space_fields
from logweave.plans.words import words
from logweave.session import scratch_path
from logweave.sources.tables import stream_table
from logweave.streaming.feed import RecordKeys, once_per_record
from logweave.sources.jdbc import JdbcSnapshotSink
from logweave.streaming.runner import (
    Changelog,
    Deliver,
    WindowSums,
    run_changelog,
    run_sums,
    start,
    window_columns,
)

SPACE = " "


def windowed_word_counts(
    lines: DataFrame, time_col: str, window: str, line_col: str = "line"
) -> DataFrame:
    """Words per (tumbling window of ``time_col``, word)."""
    tokens = lines.select(
        F.window(time_col, window).alias("window"), words(line_col, SPACE).alias("word")
    )
    counts = tokens.groupBy("window", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(*window_columns(), "word", "count")


def word_sums(path: str, time_col: str, window: str, line_col: str = "line",
              deliver: Deliver | None = None) -> WindowSums:
    """Word counts per window under ``path``, added up over micro-batches."""
    return WindowSums(path, lambda lines: windowed_word_counts(lines, time_col, window, line_col),
                      ["word"], deliver=deliver)


def running_word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each word since the query began (state never expires)."""
    tokens = lines.select(words(line_col, SPACE).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def topic_lines(records: DataFrame) -> DataFrame:
    """Topic records with their decoded text (undecodable ones dropped)."""
    return records.select("topic", "partition", "offset", "broker_ts", utf8_text("value").alias("line")).where(
        F.col("line").isNotNull()
    )


def live_word_count_job(
    spark: SparkSession, tables_dir: str, trigger: str | None = None,
    out_dir: str | None = None, deliver: Deliver | None = None,
) -> DataFrame:
    """Words per one-second window of arrival time over the text-line stream."""
    out = out_dir or scratch_path(spark, "live-word-count")
    sums = word_sums(f"{out}/counts", "arrived", "1 second", deliver=deliver)
    run_sums(stream_table(spark, tables_dir, "text_lines"), sums, f"{out}/checkpoint", trigger)
    return sums.results(spark)


def topic_word_count_job(
    spark: SparkSession, tables_dir: str, trigger: str | None = None,
    out_dir: str | None = None, deliver: Deliver | None = None,
) -> DataFrame:
    """Words per five-second window of broker time over the topic's record text."""
    out = out_dir or scratch_path(spark, "topic-word-count")
    sums = word_sums(f"{out}/counts", "broker_ts", "5 seconds", deliver=deliver)
    run_sums(topic_lines(stream_table(spark, tables_dir, "news_feed")), sums, f"{out}/checkpoint", trigger,
             sink=once_per_record(RecordKeys(f"{out}/keys"), sums.write_batch))
    return sums.results(spark)


def running_word_count(
    lines: DataFrame,
    counts_dir: str,
    checkpoint: str,
    trigger: str | None = None,
) -> Changelog:
    """Run the running word count; each batch's updated counts go to the changelog.

    Restarting with the same ``counts_dir`` and ``checkpoint`` continues
    from the checkpointed state: no line is lost or counted twice.
    """
    return run_changelog(running_word_counts(lines), counts_dir, checkpoint, trigger)


def running_word_count_job(
    spark: SparkSession, tables_dir: str, trigger: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Total occurrences of each word; with an ``out_dir`` of its own, a stopped job resumes there."""
    out = out_dir or scratch_path(spark, "running-word-count")
    log = running_word_count(
        stream_table(spark, tables_dir, "text_lines"), f"{out}/counts", f"{out}/checkpoint",
        trigger,
    )
    return log.latest(spark, ["word"])


def persisted_word_count(
    lines: DataFrame,
    url: str,
    checkpoint: str,
    table: str = "wordcount",
    properties: dict[str, str] | None = None,
    trigger: str | None = None,
):
    """Running word counts whose full snapshot is written to a database after each batch.

    The snapshot rows carry their batch id; a retried batch is detected and
    never written twice (see :class:`~logweave.sources.jdbc.JdbcSnapshotSink`).
    """
    sink = JdbcSnapshotSink(url, table, properties)
    writer = running_word_counts(lines).writeStream.outputMode("complete").foreachBatch(sink)
    return start(writer, checkpoint, trigger)


def folder_word_count(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    window: str = "5 seconds",
    trigger: str | None = None,
    max_bytes_per_trigger: int = 1 << 30,
    deliver: Deliver | None = None,
) -> DataFrame:
    """Words per window over the lines of text files landing in ``folder``.

    Each line starts with its time in microseconds and a tab.  Files already
    in the folder are read first, then each new file once, at most
    ``max_bytes_per_trigger`` bytes of files per micro-batch -- a bound by
    volume, since such folders often hold many small files.
    """
    text = spark.readStream.format("text").option("maxBytesPerTrigger", str(max_bytes_per_trigger)).load(folder)
    lines = text.select(
        F.timestamp_micros(F.substring_index("value", "\t", 1).cast("long")).alias("landed"),
        F.expr("substring(value, instr(value, '\t') + 1)").alias("line"),
    )
    sums = word_sums(f"{out_dir}/counts", "landed", window, deliver=deliver)
    run_sums(lines, sums, f"{out_dir}/checkpoint", trigger)
    return sums.results(spark)


# ---------------------------------------------------------------- SQL statements
# Final results in plain SQL (DuckDB) over views named after the tables.

LIVE_WORD_COUNT_SQL = f"""
SELECT make_timestamp((epoch_us(arrived) // 1000000) * 1000000) AS window_start,
       make_timestamp((epoch_us(arrived) // 1000000) * 1000000 + 1000000) AS window_end,
       word, count(*) AS "count"
FROM (SELECT arrived, unnest({space_fields('line')}) AS word FROM text_lines) AS t
GROUP BY 1, 2, 3
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS "count"
FROM (SELECT unnest({space_fields('line')}) AS word FROM text_lines) AS t
GROUP BY word
"""

TOPIC_WORD_COUNT_SQL = f"""
SELECT make_timestamp((epoch_us(broker_ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(broker_ts) // 5000000) * 5000000 + 5000000) AS window_end,
       word, count(*) AS "count"
FROM (
  SELECT broker_ts, unnest({space_fields('line')}) AS word
  FROM (
    SELECT DISTINCT topic, "partition", "offset", broker_ts, try(decode(value)) AS line
    FROM news_feed
  ) AS records
  WHERE line IS NOT NULL
) AS t
GROUP BY 1, 2, 3
"""
