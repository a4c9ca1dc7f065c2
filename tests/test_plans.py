"""Physical plans: work stays in the JVM, filters reach the scan, limits are pushed."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from logweave.operators import partitioning
from logweave.plans import devices, news, sales, words
from logweave.sources.logs import complete_search_lines
from logweave.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        if mode == "extended":
            df.explain(extended=True)
        else:
            df.explain(mode)
    return out.getvalue()


def test_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_text(news.daily_page_uv_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,view)]" in plan
    site = plan_text(news.daily_site_metrics_job(spark, sf0001))
    assert "ReadSchema: struct<a_date:string,userid:bigint,action:string>" in site


def test_partial_aggregation_before_shuffle(spark, sf0001):
    plan = plan_text(news.daily_bounce_rate_job(spark, sf0001), "extended")
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") >= 1


def shuffled_first(df) -> list[str]:
    """The shuffle nearest to the scan, and the aggregations that run before it."""
    lines = plan_text(df, "simple").splitlines()
    last = max(n for n, line in enumerate(lines) if "Exchange" in line)
    return [lines[last], *(line for line in lines[last + 1:] if "Aggregate" in line)]


@pytest.mark.parametrize("count", [news.daily_page_uv, news.section_daily_uv])
def test_tasks_that_count_visitors_grow_in_number_not_in_size(spark, sf0001, monkeypatch, count):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    access = read_table(spark, sf0001, "news_access")
    exchange, *before = shuffled_first(count(access))
    assert f", {-(-access.count() // 100)}), REPARTITION_BY_NUM" in exchange and not before


def test_sampling_tasks_grow_in_number_not_in_size(spark, sf0001, monkeypatch):
    access = read_table(spark, sf0001, "news_access")
    whole = sorted(map(repr, news.sample_news_access(access).collect()))
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    exchange, *before = shuffled_first(news.sample_news_access(access))
    assert f", {-(-access.count() // 100)}), REPARTITION_BY_NUM" in exchange and not before
    assert sorted(map(repr, news.sample_news_access(access).collect())) == whole


def test_top_n_is_limited_per_group_before_the_shuffle(spark, sf0001):
    sales_rows = sales.valid_sales(read_table(spark, sf0001, "revenue_lines"))
    plan = plan_text(sales.top_sales_per_category(sales_rows))
    assert plan.count("WindowGroupLimit") >= 2


def test_global_top_k_is_take_ordered(spark, sf0001):
    plan = plan_text(devices.device_traffic_top_job(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_line_split_is_evaluated_once(spark, sf0001):
    lines = complete_search_lines(read_table(spark, sf0001, "search_log"))
    filtered = lines.where(F.col("city") == "beijing")
    plan = plan_text(filtered, "extended")
    optimized = plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("split(") == 1


def test_running_totals_combine_before_the_state_store(spark, sf0001):
    from logweave.sources.tables import stream_table
    from logweave.streaming.word_counts import running_word_counts

    plan = plan_text(running_word_counts(stream_table(spark, sf0001, "text_lines")), "simple")
    assert plan.index("StateStoreSave") < plan.index("partial_count")


def test_week_trend_scans_the_week_only(spark, sf0001):
    plan = plan_text(news.page_pv_week_trend_job(spark, sf0001))
    assert "GreaterThanOrEqual(a_date" in plan and "LessThanOrEqual(a_date" in plan
