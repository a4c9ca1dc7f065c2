"""How known users move through the news site: page to page, and back on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _known_views(access: DataFrame) -> DataFrame:
    return access.where((F.col("action") == "view") & F.col("userid").isNotNull())


def _user_days(access: DataFrame) -> DataFrame:
    """The days on which each known user viewed pages; rows without a proper date are skipped."""
    dated = _known_views(access).where(
        F.col("a_date").rlike(_DATE) & F.try_to_date("a_date", "yyyy-MM-dd").isNotNull())
    return dated.select("userid", "a_date").distinct()


def page_referral_paths(access: DataFrame) -> DataFrame:
    """Per day, the page that known users most often view next after each page.

    A user's views of a day are ordered by time, then page; ties between next
    pages go to the smaller one.  Repeated rows are one view.  Work is grouped
    by day and user first, so a popular page is spread over its visitors.
    """
    views = _known_views(access).where(F.col("pageid").isNotNull()).select(
        "a_date", "userid", "ts_ms", "pageid").distinct()
    order = Window.partitionBy("a_date", "userid").orderBy("ts_ms", "pageid")
    steps = views.withColumn("next_pageid", F.lead("pageid").over(order)).where(
        F.col("next_pageid").isNotNull())
    counts = steps.groupBy("a_date", "pageid", "next_pageid").agg(F.count(F.lit(1)).alias("transitions"))
    most = F.max(F.struct("transitions", (-F.col("next_pageid")).alias("minus"))).alias("most")
    return counts.groupBy("a_date", "pageid").agg(most).select(
        "a_date", "pageid", (-F.col("most.minus")).alias("next_pageid"), "most.transitions")


def visitor_retention(access: DataFrame) -> DataFrame:
    """How many of the users first seen on a day come back on each later day.

    One row per first day and each log day from then on, also where nobody came
    back.  Rows whose ``a_date`` is not a date are skipped.
    """
    days = _user_days(access)
    first = days.withColumn("first_date", F.min("a_date").over(Window.partitionBy("userid")))
    seen = first.groupBy("first_date", "a_date").agg(F.count(F.lit(1)).alias("returned_users"))
    cohorts = seen.where(F.col("first_date") == F.col("a_date")).select(
        "first_date", F.col("returned_users").alias("cohort_users"))
    # One row per calendar day on both sides.
    later = seen.select("a_date").distinct()
    grid = cohorts.join(later, F.col("a_date") >= F.col("first_date"))
    returned = F.coalesce("returned_users", F.lit(0)).cast("long")
    return grid.join(seen, ["first_date", "a_date"], "left").select(
        "first_date", "a_date", F.datediff("a_date", "first_date").alias("days_since"), "cohort_users",
        returned.alias("returned_users"), (returned / F.col("cohort_users")).alias("retention"))


def active_users(access: DataFrame) -> DataFrame:
    """Known users active on each log day, in the 7 and in the 30 days up to it.

    A user counts from each active day until the span has passed or the next
    active day takes over, so each visit day gives one arrival and one leave per
    span, however long the span is.  Adding these up by day gives the users.
    """
    order = Window.partitionBy("userid").orderBy("day")
    days = _user_days(access).select("userid", F.to_date("a_date").alias("day"))
    days = days.withColumn("next", F.lead("day").over(order))

    def change(day, daily: int, weekly: int, monthly: int):
        return F.struct(day.alias("day"), *[F.lit(n).cast("long").alias(c) for c, n in (
            ("daily", daily), ("weekly", weekly), ("monthly", monthly))])

    changes = days.select(F.inline(F.array(
        change(F.col("day"), 1, 1, 1),
        change(F.least("next", F.date_add("day", 7)), 0, -1, 0),
        change(F.least("next", F.date_add("day", 30)), 0, 0, -1))))
    by_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")])
    # One row per calendar day is left.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return by_day.select(
        F.date_format("day", "yyyy-MM-dd").alias("a_date"), F.col("daily").alias("daily_users"),
        F.sum("weekly").over(so_far).alias("weekly_users"), F.sum("monthly").over(so_far).alias("monthly_users"),
    ).where("daily_users > 0")


def active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_users(read_table(spark, tables_dir, "news_access"))


def page_referral_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_referral_paths(read_table(spark, tables_dir, "news_access"))


def visitor_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_retention(read_table(spark, tables_dir, "news_access"))


# ---------------------------------------------------------------- SQL statements

PAGE_REFERRAL_PATHS_SQL = """
SELECT a_date, pageid, next_pageid, transitions
FROM (
  SELECT a_date, pageid, next_pageid, count(*) AS transitions,
         row_number() OVER (PARTITION BY a_date, pageid ORDER BY count(*) DESC, next_pageid) AS place
  FROM (
    SELECT a_date, pageid,
           lead(pageid) OVER (PARTITION BY a_date, userid ORDER BY ts_ms, pageid) AS next_pageid
    FROM (SELECT DISTINCT a_date, userid, ts_ms, pageid FROM news_access
          WHERE action = 'view' AND userid IS NOT NULL AND pageid IS NOT NULL) AS v
  ) AS s
  WHERE next_pageid IS NOT NULL
  GROUP BY a_date, pageid, next_pageid
) AS c
WHERE place = 1
"""

VISITOR_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT userid, a_date FROM news_access
  WHERE action = 'view' AND userid IS NOT NULL AND TRY_CAST(a_date AS DATE) IS NOT NULL
    AND regexp_full_match(a_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), firsts AS (SELECT userid, min(a_date) AS first_date FROM days GROUP BY userid),
cohorts AS (SELECT first_date, count(*) AS cohort_users FROM firsts GROUP BY first_date)
SELECT c.first_date, d.a_date,
       CAST(date_diff('day', CAST(c.first_date AS DATE), CAST(d.a_date AS DATE)) AS INTEGER) AS days_since,
       cohort_users, count(f.userid) AS returned_users, count(f.userid) / cohort_users AS retention
FROM cohorts AS c JOIN (SELECT DISTINCT a_date FROM days) AS d ON d.a_date >= c.first_date
LEFT JOIN (SELECT first_date, a_date, userid FROM days JOIN firsts USING (userid)) AS f
  ON f.first_date = c.first_date AND f.a_date = d.a_date
GROUP BY c.first_date, d.a_date, cohort_users
"""

ACTIVE_USERS_SQL = """
WITH days AS (
  SELECT DISTINCT userid, a_date, CAST(a_date AS DATE) AS day FROM news_access
  WHERE action = 'view' AND userid IS NOT NULL AND TRY_CAST(a_date AS DATE) IS NOT NULL
    AND regexp_full_match(a_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT d.a_date, count(DISTINCT u.userid) FILTER (u.day = d.day) AS daily_users,
       count(DISTINCT u.userid) FILTER (u.day > d.day - 7) AS weekly_users,
       count(DISTINCT u.userid) AS monthly_users
FROM (SELECT DISTINCT a_date, day FROM days) AS d JOIN days AS u ON u.day BETWEEN d.day - 29 AND d.day
GROUP BY d.a_date
"""
