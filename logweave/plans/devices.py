"""Device traffic: parsing, per-device totals and the top-traffic ranking.

Lines are ``ts_ms device_id up_flow down_flow`` separated by tabs.  Flows
are heavy-tailed byte counts; sums and orderings are true 64-bit numeric
ones.  A gateway device may send a large share of all lines: per-device sums
are combined map-side before the shuffle, so it never arrives whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.grouping import aggregate_measures
from logweave.operators.ranking import top_k, top_n_per_group
from logweave.plans.sql_text import tab_fields, whole_number
from logweave.sources.logs import parse_device_lines, valid_device_traffic
from logweave.sources.tables import read_table


def device_log_parse(device_log: DataFrame) -> DataFrame:
    """Every line with its typed fields (null when bad) and ``valid``."""
    return parse_device_lines(device_log).select(
        "line", "ts_ms", "device_id", "up_flow", "down_flow", "valid"
    )


def device_totals(device_log: DataFrame) -> DataFrame:
    """Per device: first time seen and total upload and download bytes."""
    measures = aggregate_measures(
        valid_device_traffic(device_log), "device_id", "ts_ms", ["up_flow", "down_flow"]
    )
    return measures.withColumnRenamed("ts_ms", "first_ts_ms")


def device_traffic_top(device_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with most upload, then download, then latest first-seen time."""
    order = [
        F.col("up_flow").desc(),
        F.col("down_flow").desc(),
        F.col("first_ts_ms").desc(),
        F.col("device_id").asc(),
    ]
    top = top_k(device_totals(device_log), order, n, "rank")
    return top.select("rank", "device_id", "first_ts_ms", "up_flow", "down_flow")


# The days that a date can hold, years 1 to 9999.
_FIRST_DAY, _LAST_DAY = -719162, 2932896


def device_daily_traffic(device_log: DataFrame) -> DataFrame:
    """Upload and download bytes and line count per (device, UTC day of ts_ms).

    The daily base table behind the overall ranking: trends per device and
    day can be read from it without rescanning the raw log.  A time outside
    the years 1 to 9999 gives a NULL day.
    """
    valid = valid_device_traffic(device_log)
    # Whole days since the epoch give the UTC day whatever the session time zone.
    days = F.floor(F.col("ts_ms") / 86_400_000)
    day = F.when(
        days.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(days.cast("int")).cast("string")
    )
    return valid.groupBy("device_id", day.alias("day")).agg(
        F.sum("up_flow").cast("long").alias("up_flow"),
        F.sum("down_flow").cast("long").alias("down_flow"),
        F.count(F.lit(1)).alias("lines"),
    )


def device_hourly_peaks(device_log: DataFrame) -> DataFrame:
    """Per device, the UTC hour of day with the most upload bytes over all days.

    Uploads are summed per (device, hour of day) -- combined map-side, so a
    gateway sending a large share of lines never arrives whole in one task
    -- and the busiest hour kept per device, the earliest hour on a tie.
    For capacity planning: when each device needs its uplink most.
    """
    hour = F.pmod(F.floor(F.col("ts_ms") / 3_600_000), F.lit(24)).cast("int")
    per_hour = valid_device_traffic(device_log).groupBy("device_id", hour.alias("peak_hour")).agg(
        F.sum("up_flow").cast("long").alias("up_flow")
    )
    peaks = top_n_per_group(
        per_hour, ["device_id"], [F.col("up_flow").desc(), F.col("peak_hour").asc()], 1
    )
    return peaks.select("device_id", "peak_hour", "up_flow")


def total_device_traffic(device_log: DataFrame) -> DataFrame:
    """One row: total upload and download bytes over all valid lines."""
    return valid_device_traffic(device_log).agg(
        F.sum("up_flow").cast("long").alias("total_up"),
        F.sum("down_flow").cast("long").alias("total_down"),
    )


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_log")


def device_log_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_log_parse(_log(spark, tables_dir))


def device_traffic_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_traffic_top(_log(spark, tables_dir))


def device_daily_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_daily_traffic(_log(spark, tables_dir))


def device_hourly_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_hourly_peaks(_log(spark, tables_dir))


def total_device_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_device_traffic(_log(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements
# The same results stated in plain SQL over a view named device_log.

DEVICE_LOG_PARSE_SQL = f"""
SELECT line, ts_ms, device_id, up_flow, down_flow,
       ts_ms IS NOT NULL AND device_id IS NOT NULL AND up_flow IS NOT NULL
         AND down_flow IS NOT NULL AS valid
FROM (
  SELECT line, {whole_number('parts[1]')} AS ts_ms, parts[2] AS device_id,
         {whole_number('parts[3]')} AS up_flow, {whole_number('parts[4]')} AS down_flow
  FROM (SELECT line, {tab_fields('line')} AS parts FROM device_log) AS s
) AS p
"""

_VALID = f"SELECT * FROM ({DEVICE_LOG_PARSE_SQL}) AS d WHERE valid"

DEVICE_TRAFFIC_TOP_SQL = f"""
WITH totals AS (
  SELECT device_id, min(ts_ms) AS first_ts_ms,
         CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow
  FROM ({_VALID}) AS v
  GROUP BY device_id
), ranked AS (
  SELECT row_number() OVER (
           ORDER BY up_flow DESC, down_flow DESC, first_ts_ms DESC, device_id ASC) AS rank,
         device_id, first_ts_ms, up_flow, down_flow
  FROM totals
)
SELECT * FROM ranked WHERE rank <= 10
"""

TOTAL_DEVICE_TRAFFIC_SQL = f"""
SELECT CAST(sum(up_flow) AS BIGINT) AS total_up, CAST(sum(down_flow) AS BIGINT) AS total_down
FROM ({_VALID}) AS v
"""

DEVICE_DAILY_TRAFFIC_SQL = f"""
SELECT device_id,
       CASE WHEN ts_ms >= -62135596800000 AND ts_ms < 253402300800000
            THEN strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') END AS day,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       count(*) AS lines
FROM ({_VALID}) AS v
GROUP BY 1, 2
"""

DEVICE_HOURLY_PEAKS_SQL = f"""
SELECT device_id, peak_hour, up_flow
FROM (
  SELECT device_id, peak_hour, up_flow,
         row_number() OVER (PARTITION BY device_id ORDER BY up_flow DESC, peak_hour ASC) AS rn
  FROM (
    SELECT device_id, CAST(((ts_ms // 3600000) % 24 + 24) % 24 AS INTEGER) AS peak_hour,
           CAST(sum(up_flow) AS BIGINT) AS up_flow
    FROM ({_VALID}) AS v
    GROUP BY 1, 2
  ) AS per_hour
) AS ranked
WHERE rn = 1
"""
