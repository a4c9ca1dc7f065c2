"""Steps and laws of the jobs beyond their result rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.plans import news, sales, students, words
from logweave.session import scratch_path
from logweave.sources.tables import read_table
from logweave.streaming import blacklist


def test_revenue_load_sets_bad_lines_aside(spark, sf001):
    out = scratch_path(spark, "rejects")
    loaded = sales.revenue_lines_load_job(spark, sf001, rejects_dir=out)
    rejected = spark.read.parquet(out)
    assert loaded.count() + rejected.count() == read_table(spark, sf001, "revenue_lines").count()
    assert dict(spark.table("logweave.sales").dtypes) == {
        "product": "string", "category": "string", "revenue": "bigint"}


def test_revenue_lookup_binds_the_value(spark, sf0001):
    sales.top_sales_per_category_job(spark, sf0001)
    some = spark.table("logweave.top3_sales").first()
    rows = sales.revenue_lookup(spark, some.revenue).collect()
    assert rows and all(r.revenue == some.revenue for r in rows)
    assert sales.revenue_lookup(spark, -987654321).count() == 0


def test_text_export_refuses_existing_folder(spark, sf0001):
    out = scratch_path(spark, "export")
    lines = words.word_count_text_export_job(spark, sf0001, output_dir=out)
    assert lines.where(~F.col("line").rlike(r"^\(.*,[0-9]+\)$")).count() == 0
    with pytest.raises(Exception):
        words.word_count_text_export_job(spark, sf0001, output_dir=out)


def test_json_append_twice_doubles_rows(spark, sf0001):
    out = scratch_path(spark, "append")
    once = students.students_json_append_job(spark, sf0001, output_dir=out).count()
    twice = students.students_json_append_job(spark, sf0001, output_dir=out).count()
    assert twice == 2 * once == 2 * read_table(spark, sf0001, "student_infos").count()


def test_blacklist_flags(spark):
    # Click lines and block entries made up for the test.
    clicks = spark.createDataFrame(
        [("2026-06-01 u1",), ("2026-06-01 u2",), ("2026-06-01 u3",), ("2026-06-01",),
         ("2026-06-01  u1",), ("2026-06-01 u1 extra",), ("2026-06-01 U1",), ("2026-06-01 u4",)],
        "line string")
    blocks = spark.createDataFrame(
        [("u1", True), ("u1", True), ("u1", False), ("u2", False), ("u4", None), ("u1 ", True)],
        "user_name string, blocked boolean")
    kept = sorted(r.line for r in blacklist.unblocked_clicks(clicks, blocks).collect())
    assert kept == sorted(["2026-06-01 u2", "2026-06-01 u3", "2026-06-01", "2026-06-01  u1",
                           "2026-06-01 U1", "2026-06-01 u4"])


def _within_tolerance(exact, approx, keys, exact_col, approx_col):
    cond = None
    for k in keys:
        term = exact[k].eqNullSafe(approx[k])
        cond = term if cond is None else cond & term
    j = exact.join(approx, cond, "full_outer")
    bad = j.where(
        exact[exact_col].isNull() | approx[approx_col].isNull()
        | (F.abs(approx[approx_col] - exact[exact_col])
           > F.greatest(F.lit(2.0), 0.1 * exact[exact_col]))
        | (approx[approx_col] < 1)
    )
    return bad.count() == 0


def test_offline_report_for_a_given_day(spark, sf0001):
    report = news.news_offline_report_job(spark, sf0001, day="2026-06-10")
    assert report.where(F.col("a_date") != "2026-06-10").count() == 0
    assert report.where("metric = 'page_pv'").count() > 0


def test_offline_report_equals_single_metrics(spark, sf0001):
    day = "2026-06-12"
    report = news.news_offline_report_job(spark, sf0001, day=day)
    access = read_table(spark, sf0001, "news_access").where(F.col("a_date") == day)
    singles = {
        "page_pv": news.daily_page_pv(access).select(
            F.col("pageid").cast("string"), F.col("pv").cast("double")),
        "page_uv": news.daily_page_uv(access).select(
            F.col("pageid").cast("string"), F.col("uv").cast("double")),
        "section_pv": news.daily_section_ranking(access).select("section", F.col("pv").cast("double")),
        "register_rate": news.daily_register_rate(access).select(
            F.lit(None).cast("string"), "register_rate"),
        "bounce_rate": news.daily_bounce_rate(access).select(
            F.lit(None).cast("string"), "bounce_rate"),
    }
    def ordered(rows):
        return sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or 0))

    for metric, expected in singles.items():
        got = ordered([tuple(r) for r in report.where(F.col("metric") == metric)
                       .select("key", "value").collect()])
        want = ordered([tuple(r) for r in expected.collect()])
        assert got == want, metric


def test_custom_source_job_round_trips_the_table(spark, sf0001):
    from logweave.streaming.custom_lines import custom_source_lines_job

    lines = custom_source_lines_job(spark, sf0001).select("line_id", "arrived", "line")
    table = read_table(spark, sf0001, "text_lines").select("line_id", "arrived", "line")
    assert lines.count() == table.count()
    assert lines.exceptAll(table).count() == 0 and table.exceptAll(lines).count() == 0
