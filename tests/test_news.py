"""News-site metrics against their SQL statements and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.plans import news, visitors
from tests.conftest import assert_same_rows, duckdb_rows

ORACLE_CASES = [
    (news.daily_page_pv_job, news.DAILY_PAGE_PV_SQL),
    (news.daily_page_uv_job, news.DAILY_PAGE_UV_SQL),
    (news.section_daily_uv_job, news.SECTION_DAILY_UV_SQL),
    (news.daily_register_rate_job, news.DAILY_REGISTER_RATE_SQL),
    (news.daily_bounce_rate_job, news.DAILY_BOUNCE_RATE_SQL),
    (news.daily_section_ranking_job, news.DAILY_SECTION_RANKING_SQL),
    (news.section_hourly_views_job, news.SECTION_HOURLY_VIEWS_SQL),
    (news.daily_site_metrics_job, news.DAILY_SITE_METRICS_SQL),
    (news.page_pv_week_trend_job, news.PAGE_PV_WEEK_TREND_SQL),
    (news.section_day_grid_job, news.SECTION_DAY_GRID_SQL),
    (news.section_labels_job, news.SECTION_LABELS_SQL),
    (news.news_access_row_count_job, news.NEWS_ACCESS_ROW_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sf001, sql))


ACCESS_SCHEMA = "a_date string, ts_ms bigint, userid bigint, pageid bigint, section string, action string"


def test_edge_cases(spark):
    rows = [
        # one view and two registrations on day 1
        ("2026-06-01", 1, 1, 10, "sport", "view"),
        ("2026-06-01", 2, None, None, None, "register"),
        ("2026-06-01", 3, None, None, None, "register"),
        # day 2: user 1 once, user 2 three times, one anonymous view
        ("2026-06-02", 4, 1, 20, "sport", "view"),
        ("2026-06-02", 5, 2, 20, "sport ", "view"),
        ("2026-06-02", 6, 2, 20, "Sport", "view"),
        ("2026-06-02", 7, 2, 20, "sport", "view"),
        ("2026-06-02", 8, None, 20, "sport", "view"),
        ("2026-06-02", 9, None, 20, None, "VIEW"),
    ]
    access = spark.createDataFrame(rows, ACCESS_SCHEMA)
    pv = {(r.a_date, r.pageid): r.pv for r in news.daily_page_pv(access).collect()}
    assert pv[("2026-06-01", None)] == 2
    uv = {(r.a_date, r.pageid): r.uv for r in news.daily_page_uv(access).collect()}
    assert uv[("2026-06-02", 20)] == 3
    reg = {r.a_date: r for r in news.daily_register_rate(access).collect()}
    assert reg["2026-06-01"].register_rate is None
    assert reg["2026-06-02"].registrations == 0
    bounce = {r.a_date: r for r in news.daily_bounce_rate(access).collect()}
    assert bounce["2026-06-02"].bounce_rate == pytest.approx(0.25)
    assert bounce["2026-06-01"].bounced_users == 1
    sections = {(r.a_date, r.section): r.pv for r in news.daily_section_ranking(access).collect()}
    assert sections[("2026-06-02", "sport")] == 3
    assert sections[("2026-06-02", "Sport")] == 1
    labels = {r.section: (r.label, r.views) for r in news.section_labels(access).collect()}
    assert labels["sport"] == ("Sport", 4)
    assert labels["Sport"] == (None, 1)
    assert labels[None] == (None, 0)


def test_site_metrics_agree_with_single_metrics(spark, sf0001):
    access = spark.read.parquet(f"{sf0001}/news_access.parquet")
    site = news.daily_site_metrics(access)
    reg = news.daily_register_rate(access)
    bounce = news.daily_bounce_rate(access)
    joined = site.join(reg, "a_date").join(bounce, "a_date")
    mismatched = joined.where(
        (site.registrations != reg.registrations)
        | (site.known_views != bounce.known_views)
        | (site.bounced_users != bounce.bounced_users)
    )
    assert mismatched.count() == 0
    assert joined.count() == access.select("a_date").distinct().count()


def test_week_trend_has_seven_days_per_page(spark, sf0001):
    trend = news.page_pv_week_trend(spark.read.parquet(f"{sf0001}/news_access.parquet"))
    per_page = trend.groupBy("pageid").count()
    assert per_page.where(F.col("count") != 7).count() == 0


def test_sample_is_repeatable_and_within_bounds(spark, sf0001):
    access = spark.read.parquet(f"{sf0001}/news_access.parquet")
    n = access.count()
    a = news.sample_news_access(access, seed=7)
    b = news.sample_news_access(access, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    mean = 0.1 * n
    assert abs(a.count() - mean) <= 5 * mean**0.5
    assert a.subtract(access).count() == 0


def test_approx_uv_within_tolerance(spark, sf001):
    access = spark.read.parquet(f"{sf001}/news_access.parquet")
    exact = news.daily_page_uv(access)
    approx = news.approx_daily_page_uv(access)
    j = exact.join(approx, exact.a_date.eqNullSafe(approx.a_date) & exact.pageid.eqNullSafe(approx.pageid), "full_outer")
    bad = j.where(
        F.col("uv").isNull()
        | F.col("uv_estimate").isNull()
        | (F.abs(F.col("uv_estimate") - F.col("uv")) > F.greatest(F.lit(2.0), 0.1 * F.col("uv")))
    )
    assert bad.count() == 0


def test_offline_report_writes_five_reports(spark, sf0001):
    report = news.news_offline_report_job(spark, sf0001)
    metrics = {r.metric for r in report.select("metric").distinct().collect()}
    assert metrics == {"page_pv", "page_uv", "register_rate", "bounce_rate", "section_pv"}


def test_active_users_over_gaps_in_the_log(spark):
    # Visits made up for the test, with days missing from the log.
    seen = [("2026-01-01", 1), ("2026-01-01", 1), ("2026-01-01", 2), ("2026-01-07", 1), ("2026-01-08", 3),
            ("2026-01-30", 3), ("2026-01-31", 3), ("2026-02-30", 4), ("2026-1-1", 4), (None, 4), ("2026-01-01", None)]
    access = spark.createDataFrame([(d, 0, u, 1, None, "view") for d, u in seen], ACCESS_SCHEMA)
    assert sorted(map(tuple, visitors.active_users(access).collect())) == [
        ("2026-01-01", 2, 2, 2), ("2026-01-07", 1, 2, 2), ("2026-01-08", 1, 2, 3), ("2026-01-30", 1, 1, 3),
        ("2026-01-31", 1, 1, 2)]
