"""A check of the raw logs before the jobs run: unusable and repeated rows per log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.devices import DEVICE_LOG_PARSE_SQL
from logweave.plans.sales import REVENUE_LINES_LOAD_SQL
from logweave.plans.search import SEARCH_LOG_PARSE_SQL
from logweave.sources.logs import (
    SPACE,
    ad_click_user,
    parse_device_lines,
    parse_feed_records,
    parse_revenue_lines,
    parse_search_lines,
)
from logweave.sources.tables import read_table
from logweave.streaming.feed import VALID_FEED_RECORDS_SQL

# Per log, the rows with a flag that says whether the jobs can use them.
USABLE = {
    "news_feed": lambda rows: parse_feed_records(rows).withColumnRenamed("valid", "usable"),
    "search_log": lambda rows: parse_search_lines(rows).withColumnRenamed("complete", "usable"),
    "device_log": lambda rows: parse_device_lines(rows).withColumnRenamed("valid", "usable"),
    "product_events": lambda rows: rows.withColumn("usable", F.size(F.split("line", SPACE, -1)) >= 3),
    "ad_events": lambda rows: rows.withColumn("usable", ad_click_user("line").isNotNull()),
    "revenue_lines": lambda rows: parse_revenue_lines(rows).withColumnRenamed("valid", "usable"),
}


def log_quality(log: DataFrame, source: str) -> DataFrame:
    """One row: ``source``, its rows, those the jobs can't use and those that repeat another.

    Equal rows are counted first, so each distinct row is parsed once.
    """
    distinct = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("times"))
    usable = F.coalesce("usable", F.lit(False))
    total = F.coalesce(F.sum("times"), F.lit(0)).cast("long")
    return USABLE[source](distinct).agg(
        total.alias("total_rows"),
        F.coalesce(F.sum(F.when(~usable, F.col("times"))), F.lit(0)).cast("long").alias("bad_rows"),
        (total - F.count(F.lit(1))).alias("repeated_rows"),
    ).select(F.lit(source).alias("source"), "*")


def log_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, unusable rows and repeated rows of each raw log."""
    reports = [log_quality(read_table(spark, tables_dir, source), source) for source in USABLE]
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- SQL statements


def _report(source: str, bad: str) -> str:
    return f"""
SELECT '{source}' AS source, (SELECT count(*) FROM {source}) AS total_rows, ({bad}) AS bad_rows,
       (SELECT count(*) FROM {source}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source}) AS d)
         AS repeated_rows
"""


LOG_QUALITY_REPORT_SQL = "UNION ALL".join([
    _report("news_feed", f"""SELECT count(*) FROM news_feed AS f WHERE NOT EXISTS (
      SELECT 1 FROM ({VALID_FEED_RECORDS_SQL}) AS v
      WHERE v.topic = f.topic AND v."partition" = f."partition" AND v."offset" = f."offset")"""),
    _report("search_log", f"SELECT count(*) FROM ({SEARCH_LOG_PARSE_SQL}) AS p WHERE complete IS NOT TRUE"),
    _report("device_log", f"SELECT count(*) FROM ({DEVICE_LOG_PARSE_SQL}) AS p WHERE valid IS NOT TRUE"),
    _report("product_events", "SELECT count(*) FROM product_events WHERE (len(string_split(line, ' ')) >= 3) IS NOT TRUE"),
    _report("ad_events", "SELECT count(*) FROM ad_events WHERE string_split(line, ' ')[2] IS NULL"),
    _report("revenue_lines", f"""SELECT (SELECT count(*) FROM revenue_lines)
      - (SELECT count(*) FROM ({REVENUE_LINES_LOAD_SQL}) AS v)"""),
])
