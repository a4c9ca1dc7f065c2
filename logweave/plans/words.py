"""Word and line counts over text lines.

Words are cut with the Java ``String.split`` rule (see
:func:`logweave.functions.java_split`): comma-separated tokens for the batch
word count, single spaces for the stream jobs.  Tokens are compared
exactly, with no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import java_split
from logweave.plans.sql_text import comma_fields
from logweave.session import scratch_path
from logweave.sources.tables import read_table


def words(line: Column | str, delimiter: str) -> Column:
    """One output row per token of ``line`` (use in ``select``)."""
    return F.explode(java_split(line, delimiter))


def word_count(lines: DataFrame, delimiter: str = ",", line_col: str = "line") -> DataFrame:
    """Occurrences of every token, most frequent first.

    Exploded tokens are counted with a partial aggregate before the
    shuffle, so a very frequent token is combined in each task first.
    """
    tokens = lines.select(words(line_col, delimiter).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), "word"
    )


def line_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """How often each distinct line text occurs."""
    return lines.groupBy(F.col(line_col).alias("line")).agg(F.count(F.lit(1)).alias("count"))


def as_text_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` text lines, such as ``(6.5,12)``."""
    return counts.select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")"))
        .alias("value")
    )


def export_text(df: DataFrame, path: str) -> None:
    """Write one-column text rows to a new folder; fails if it exists."""
    df.write.mode("errorifexists").text(path)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(read_table(spark, tables_dir, "text_lines"))


def line_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_count(read_table(spark, tables_dir, "text_lines"))


def word_count_text_export_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the comma-token counts as text lines and read the lines back."""
    out = output_dir or scratch_path(spark, "word-count-text")
    counts = word_count(read_table(spark, tables_dir, "text_lines"))
    export_text(as_text_lines(counts), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- SQL statements
# The same results stated in plain SQL over a view named text_lines.

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({comma_fields('line')}) AS word FROM text_lines) AS t
GROUP BY word
"""

LINE_COUNT_SQL = "SELECT line, count(*) AS count FROM text_lines GROUP BY line"

WORD_COUNT_TEXT_EXPORT_SQL = f"""
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line
FROM ({WORD_COUNT_SQL}) AS counts
"""
