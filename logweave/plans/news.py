"""Offline news-site metrics over the daily access log.

The access log has one row per hit: ``a_date`` (the day the row was
logged), ``ts_ms``, ``userid`` (NULL for anonymous visitors), ``pageid``,
``section`` and ``action`` (``view``, ``register`` and a few others).
``a_date`` is always the log's own column and never derived from ``ts_ms``.

Metric definitions follow the site's long-standing reports, including two
that do not mean what their names suggest: page PV counts every action, and
the bounce rate divides bounced *users* by *views* of known users.  All
anonymous visitors together count as one visitor in unique-visitor counts.
Every job is a single scan.  Counts are partly aggregated before the shuffle,
except where visitors hardly repeat; per-user work is grouped on (day, user)
before any per-day result, so a hot page or a hot user never lands whole in
one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.dates import previous_day
from logweave.operators.grouping import (
    approx_distinct_null_as_one,
    distinct_count_null_as_one,
)
from logweave.operators.partitioning import repartition_rows, sample_counted_rows, tasks_for
from logweave.operators.relational import cross_with_distinct, lookup_map
from logweave.session import scratch_path
from logweave.sources.tables import read_table

VIEW = "view"
REGISTER = "register"

# Display labels of the site's ten sections (section value -> label).
SECTION_LABELS = {
    "home": "Home",
    "world": "World",
    "sport": "Sport",
    "culture": "Culture",
    "film": "Film",
    "comics": "Comics",
    "tv": "TV",
    "tech": "Technology",
    "web": "Internet",
    "auto": "Cars",
}


def _is_view() -> Column:
    return F.col("action") == F.lit(VIEW)


def _on_day(access: DataFrame, day: str | None) -> DataFrame:
    return access if day is None else access.where(F.col("a_date") == F.lit(day))


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def daily_page_pv(access: DataFrame, day: str | None = None) -> DataFrame:
    """Rows per (a_date, pageid), whatever the action; registrations form the NULL page."""
    return (
        _on_day(access, day)
        .groupBy("a_date", "pageid")
        .agg(F.count(F.lit(1)).alias("pv"))
    )


def _views_by(access: DataFrame, day: str | None, *keys: str) -> DataFrame:
    """The views, shuffled by ``keys`` so that no task counts more visitors as the log grows."""
    rows = _on_day(access, day)
    return repartition_rows(rows.where(_is_view()), tasks_for(rows), *keys)


def daily_page_uv(access: DataFrame, day: str | None = None) -> DataFrame:
    """Distinct visitors per (a_date, pageid) over views; anonymous counts as one."""
    return (
        _views_by(access, day, "a_date", "pageid", "userid")
        .groupBy("a_date", "pageid")
        .agg(distinct_count_null_as_one("userid").alias("uv"))
    )


def section_daily_uv(access: DataFrame, day: str | None = None) -> DataFrame:
    """Distinct visitors per (a_date, section) over views; anonymous counts as one.

    The visitor view of :func:`daily_section_ranking`: how many people,
    rather than how many views, each section drew that day.
    """
    return (
        _views_by(access, day, "a_date", "section", "userid")
        .groupBy("a_date", "section")
        .agg(distinct_count_null_as_one("userid").alias("uv"))
    )


def approx_daily_page_uv(access: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """HyperLogLog estimate of :func:`daily_page_uv` for very large logs."""
    return (
        access.where(_is_view())
        .groupBy("a_date", "pageid")
        .agg(approx_distinct_null_as_one("userid", lg_config_k).alias("uv_estimate"))
    )


def daily_register_rate(access: DataFrame, day: str | None = None) -> DataFrame:
    """Registrations / anonymous views per day, NULL when there are no anonymous views."""
    counts = (
        _on_day(access, day)
        .groupBy("a_date")
        .agg(
            F.count_if(F.col("action") == F.lit(REGISTER)).alias("registrations"),
            F.count_if(_is_view() & F.col("userid").isNull()).alias("anonymous_views"),
        )
    )
    return counts.withColumn("register_rate", _ratio("registrations", "anonymous_views"))


def _per_day_user(access: DataFrame) -> DataFrame:
    """Per (a_date, userid) counts used by the per-user metrics."""
    return access.groupBy("a_date", "userid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_is_view()).alias("views"),
        F.count_if(F.col("action") == F.lit(REGISTER)).alias("registrations"),
    )


def daily_bounce_rate(access: DataFrame, day: str | None = None) -> DataFrame:
    """Known users with exactly one view / all views of known users, per day.

    Every day of the log has a row; a day without known views has rate NULL.
    """
    per_user = _per_day_user(_on_day(access, day))
    known = F.col("userid").isNotNull()
    per_day = per_user.groupBy("a_date").agg(
        F.count_if(known & (F.col("views") == 1)).alias("bounced_users"),
        F.sum(F.when(known, F.col("views")).otherwise(F.lit(0))).cast("long").alias("known_views"),
    )
    return per_day.withColumn("bounce_rate", _ratio("bounced_users", "known_views"))


def daily_section_ranking(access: DataFrame, day: str | None = None) -> DataFrame:
    """Views per (a_date, section); sections are taken exactly as stored."""
    return (
        _on_day(access, day)
        .where(_is_view())
        .groupBy("a_date", "section")
        .agg(F.count(F.lit(1)).alias("pv"))
    )


def section_hourly_views(access: DataFrame) -> DataFrame:
    """Views per (section, UTC hour of day of ``ts_ms``) over all days.

    When readers come to each section, for scheduling editorial pushes.
    The hour comes from the event time, which can lie up to a day and a
    half after the log day; a NULL section is its own group.
    """
    hour = F.pmod(F.floor(F.col("ts_ms") / 3_600_000), F.lit(24)).cast("int")
    return (
        access.where(_is_view())
        .groupBy("section", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def daily_site_metrics(access: DataFrame) -> DataFrame:
    """One dashboard row per day with every offline metric from a single scan.

    The log is aggregated once per (day, user) and then per day, so all the
    metrics share one read and one shuffle of partial counts.
    """
    per_user = _per_day_user(access).withColumn(
        "anon_views", F.when(F.col("userid").isNull(), F.col("views")).otherwise(F.lit(0))
    )
    known = F.col("userid").isNotNull()
    viewed = F.col("views") > 0
    per_day = per_user.groupBy("a_date").agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.sum("views").cast("long").alias("views"),
        (
            F.count_if(known & viewed)
            + F.max((~known & viewed).cast("long"))
        ).alias("visitors"),
        F.sum("registrations").cast("long").alias("registrations"),
        F.sum("anon_views").cast("long").alias("anonymous_views"),
        F.count_if(known & (F.col("views") == 1)).alias("bounced_users"),
        F.sum(F.when(known, F.col("views")).otherwise(F.lit(0))).cast("long").alias("known_views"),
    )
    return per_day.select(
        "a_date",
        "total_rows",
        "views",
        "visitors",
        "registrations",
        "anonymous_views",
        _ratio("registrations", "anonymous_views").alias("register_rate"),
        "bounced_users",
        "known_views",
        _ratio("bounced_users", "known_views").alias("bounce_rate"),
    )


def page_pv_week_trend(access: DataFrame, days: int = 7) -> DataFrame:
    """Zero-filled daily PV of every page over the last ``days`` log days.

    The week ends at the newest ``a_date`` of the log, which is looked up
    first: the scan then reads the week's days only.  Pages are counted per
    day, each page's at most ``days`` counts are gathered into a small map, and
    the week's days are generated per page -- so no page is ever paired with
    more than ``days`` rows and no join is needed to fill the gaps.
    """
    latest = access.agg(F.try_to_date(F.max("a_date"))).first()[0]
    week = [str(latest - timedelta(days=k)) for k in reversed(range(days))] if latest else []
    in_week = F.col("a_date").between(week[0], week[-1]) & F.col("a_date").isin(week) if week else F.lit(False)
    counts = (
        access.where(F.col("pageid").isNotNull() & in_week)
        .groupBy("pageid", "a_date")
        .agg(F.count(F.lit(1)).alias("pv"))
    )
    per_page = counts.groupBy("pageid").agg(
        F.map_from_entries(F.collect_list(F.struct("a_date", "pv"))).alias("_by_day")
    )
    every_day = F.explode(F.array(*map(F.lit, week)).cast("array<string>"))
    return per_page.select("pageid", "_by_day", every_day.alias("a_date")).select(
        "pageid",
        "a_date",
        F.coalesce(F.try_element_at("_by_day", F.col("a_date")), F.lit(0)).cast("long").alias("pv"),
    )


def section_day_grid(access: DataFrame) -> DataFrame:
    """Views for every (day, section) pair, zero where a pair has none.

    Days are all distinct ``a_date`` values; sections are the distinct
    non-null sections of views.  All three parts come from one small count per
    day and section.
    """
    viewed = F.when(_is_view(), F.col("section"))
    counts = access.groupBy("a_date", viewed.alias("section")).agg(F.count(F.lit(1)).alias("pv"))
    days = counts.select("a_date").distinct()
    grid = cross_with_distinct(days, counts.where(F.col("section").isNotNull()), "section")
    return (
        grid.alias("g").join(
            counts.alias("c"),
            F.col("g.a_date").eqNullSafe(F.col("c.a_date")) & (F.col("g.section") == F.col("c.section")), "left")
        .select("g.a_date", "g.section", F.coalesce("pv", F.lit(0)).cast("long").alias("pv"))
    )


def section_labels(access: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Each distinct section (NULL included) with its display label and view count."""
    per_section = access.groupBy("section").agg(F.count_if(_is_view()).alias("views"))
    labelled = lookup_map(per_section, "section", labels or SECTION_LABELS, "label")
    return labelled.select("section", "label", "views")


def news_access_row_count(access: DataFrame) -> DataFrame:
    """The number of rows of the log (answered from Parquet metadata)."""
    return access.agg(F.count(F.lit(1)).alias("row_count"))


def sample_news_access(access: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A with-replacement sample: each row appears Poisson(``fraction``) times.

    The same rows and seed give the same sample, however the log is partitioned.
    """
    return sample_counted_rows(access, fraction, seed)


def offline_report(access: DataFrame, day: str) -> dict[str, DataFrame]:
    """The five daily reports of the offline job for ``day``."""
    return {
        "page_pv": daily_page_pv(access, day),
        "page_uv": daily_page_uv(access, day),
        "register_rate": daily_register_rate(access, day),
        "bounce_rate": daily_bounce_rate(access, day),
        "section_pv": daily_section_ranking(access, day),
    }


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """The reports in one long table ``(metric, a_date, key, value)``."""
    parts = [
        reports["page_pv"].select(F.lit("page_pv").alias("metric"), "a_date",
                                  F.col("pageid").cast("string").alias("key"),
                                  F.col("pv").cast("double").alias("value")),
        reports["page_uv"].select(F.lit("page_uv").alias("metric"), "a_date",
                                  F.col("pageid").cast("string").alias("key"),
                                  F.col("uv").cast("double").alias("value")),
        reports["register_rate"].select(F.lit("register_rate").alias("metric"), "a_date",
                                        F.lit(None).cast("string").alias("key"),
                                        F.col("register_rate").alias("value")),
        reports["bounce_rate"].select(F.lit("bounce_rate").alias("metric"), "a_date",
                                      F.lit(None).cast("string").alias("key"),
                                      F.col("bounce_rate").alias("value")),
        reports["section_pv"].select(F.lit("section_pv").alias("metric"), "a_date",
                                     F.col("section").alias("key"),
                                     F.col("pv").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_access")


def daily_page_pv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_page_pv(_access(spark, tables_dir))


def daily_page_uv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_page_uv(_access(spark, tables_dir))


def section_daily_uv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return section_daily_uv(_access(spark, tables_dir))


def approx_daily_page_uv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_page_uv(_access(spark, tables_dir))


def section_hourly_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return section_hourly_views(_access(spark, tables_dir))


def daily_register_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_register_rate(_access(spark, tables_dir))


def daily_bounce_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_bounce_rate(_access(spark, tables_dir))


def daily_section_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_section_ranking(_access(spark, tables_dir))


def daily_site_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_site_metrics(_access(spark, tables_dir))


def page_pv_week_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_pv_week_trend(_access(spark, tables_dir))


def section_day_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return section_day_grid(_access(spark, tables_dir))


def section_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return section_labels(_access(spark, tables_dir))


def news_access_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news_access_row_count(_access(spark, tables_dir))


def sample_news_access_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_news_access(_access(spark, tables_dir))


def news_offline_report_job(
    spark: SparkSession,
    tables_dir: str,
    day: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """The offline news job: five reports for one day, written and returned.

    ``day`` defaults to the day before the newest log day (the newest day
    may still be filling).  Pass ``day="yesterday"`` for the session
    calendar's yesterday.  Each report is written as Parquet under
    ``output_dir/<report>``; the returned table holds all reports in long
    form.
    """
    access = _access(spark, tables_dir)
    if day == "yesterday":
        day = spark.range(1).select(previous_day().alias("d")).first()["d"]
    elif day is None:
        day = access.select(previous_day(F.max("a_date")).alias("d")).first()["d"]
    out = output_dir or scratch_path(spark, "news-offline-report")
    reports = offline_report(access, day)
    for name, frame in reports.items():
        frame.write.mode("errorifexists").parquet(f"{out}/{name}")
    return report_rows(
        {name: spark.read.parquet(f"{out}/{name}") for name in reports}
    )


# ---------------------------------------------------------------- SQL statements
# The same metrics stated in plain SQL over a view named news_access.

DAILY_PAGE_PV_SQL = """
SELECT a_date, pageid, count(*) AS pv
FROM news_access
GROUP BY a_date, pageid
"""

DAILY_PAGE_UV_SQL = """
SELECT a_date, pageid,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS uv
FROM news_access
WHERE action = 'view'
GROUP BY a_date, pageid
"""

SECTION_DAILY_UV_SQL = """
SELECT a_date, section,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS uv
FROM news_access
WHERE action = 'view'
GROUP BY a_date, section
"""

DAILY_REGISTER_RATE_SQL = """
SELECT a_date, registrations, anonymous_views,
       CASE WHEN anonymous_views = 0 THEN NULL
            ELSE CAST(registrations AS DOUBLE) / anonymous_views END AS register_rate
FROM (
  SELECT a_date,
         count(*) FILTER (WHERE action = 'register') AS registrations,
         count(*) FILTER (WHERE action = 'view' AND userid IS NULL) AS anonymous_views
  FROM news_access
  GROUP BY a_date
) AS per_day
"""

DAILY_BOUNCE_RATE_SQL = """
WITH known AS (
  SELECT a_date, userid, count(*) AS n
  FROM news_access
  WHERE action = 'view' AND userid IS NOT NULL
  GROUP BY a_date, userid
), days AS (
  SELECT DISTINCT a_date FROM news_access
), per_day AS (
  SELECT days.a_date,
         CAST(coalesce(sum(CASE WHEN known.n = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS bounced_users,
         CAST(coalesce(sum(known.n), 0) AS BIGINT) AS known_views
  FROM days LEFT JOIN known ON days.a_date = known.a_date
  GROUP BY days.a_date
)
SELECT a_date, bounced_users, known_views,
       CASE WHEN known_views = 0 THEN NULL
            ELSE CAST(bounced_users AS DOUBLE) / known_views END AS bounce_rate
FROM per_day
"""

DAILY_SECTION_RANKING_SQL = """
SELECT a_date, section, count(*) AS pv
FROM news_access
WHERE action = 'view'
GROUP BY a_date, section
"""

DAILY_SITE_METRICS_SQL = f"""
WITH totals AS (
  SELECT a_date,
         count(*) AS total_rows,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(DISTINCT userid) FILTER (WHERE action = 'view')
           + max(CASE WHEN action = 'view' AND userid IS NULL THEN 1 ELSE 0 END) AS visitors
  FROM news_access
  GROUP BY a_date
), reg AS ({DAILY_REGISTER_RATE_SQL}), bounce AS ({DAILY_BOUNCE_RATE_SQL})
SELECT totals.a_date, total_rows, views, CAST(visitors AS BIGINT) AS visitors,
       registrations, anonymous_views, register_rate,
       bounced_users, known_views, bounce_rate
FROM totals
JOIN reg ON totals.a_date = reg.a_date
JOIN bounce ON totals.a_date = bounce.a_date
"""

PAGE_PV_WEEK_TREND_SQL = """
WITH latest AS (
  SELECT CAST(max(a_date) AS DATE) AS d FROM news_access
), week AS (
  SELECT strftime(CAST(latest.d - CAST(k AS INTEGER) AS DATE), '%Y-%m-%d') AS a_date
  FROM latest, range(0, 7) AS t(k)
), pages AS (
  SELECT DISTINCT pageid FROM news_access
  WHERE pageid IS NOT NULL AND a_date IN (SELECT a_date FROM week)
), counts AS (
  SELECT pageid, a_date, count(*) AS pv FROM news_access
  WHERE pageid IS NOT NULL GROUP BY pageid, a_date
)
SELECT pages.pageid, week.a_date, CAST(coalesce(counts.pv, 0) AS BIGINT) AS pv
FROM pages CROSS JOIN week
LEFT JOIN counts ON counts.pageid = pages.pageid AND counts.a_date = week.a_date
"""

SECTION_DAY_GRID_SQL = """
WITH days AS (SELECT DISTINCT a_date FROM news_access),
sections AS (
  SELECT DISTINCT section FROM news_access
  WHERE action = 'view' AND section IS NOT NULL
),
counts AS (
  SELECT a_date, section, count(*) AS pv FROM news_access
  WHERE action = 'view' AND section IS NOT NULL
  GROUP BY a_date, section
)
SELECT days.a_date, sections.section, CAST(coalesce(counts.pv, 0) AS BIGINT) AS pv
FROM days CROSS JOIN sections
LEFT JOIN counts ON counts.a_date = days.a_date AND counts.section = sections.section
"""

SECTION_LABELS_SQL = """
SELECT section,
       CASE section
         WHEN 'home' THEN 'Home' WHEN 'world' THEN 'World' WHEN 'sport' THEN 'Sport'
         WHEN 'culture' THEN 'Culture' WHEN 'film' THEN 'Film' WHEN 'comics' THEN 'Comics'
         WHEN 'tv' THEN 'TV' WHEN 'tech' THEN 'Technology' WHEN 'web' THEN 'Internet'
         WHEN 'auto' THEN 'Cars' END AS label,
       count(*) FILTER (WHERE action = 'view') AS views
FROM news_access
GROUP BY section
"""

SECTION_HOURLY_VIEWS_SQL = """
SELECT section, CAST(((ts_ms // 3600000) % 24 + 24) % 24 AS INTEGER) AS hour, count(*) AS views
FROM news_access
WHERE action = 'view'
GROUP BY 1, 2
"""

NEWS_ACCESS_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM news_access"
