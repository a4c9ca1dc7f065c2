"""Sliding-window hot lists: top search keywords and top products.

Lines arrive as a stream.  Each micro-batch is counted per 10-second pane and
key (a pane is one slide long), so every line updates one pane rather than the
six 60-second windows that contain it.  Pane counts of all batches add up, in
whatever order lines arrive.  Window counts are the sums of their six panes, and
the ranking is computed over them, ties broken by the key, so the first ``n``
rows of a window are always the same rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.plans.search import SEARCH_LOG_PARSE_SQL
from logweave.session import scratch_path
from logweave.sources.logs import complete_search_lines, parse_product_clicks
from logweave.sources.tables import stream_table
from logweave.streaming.runner import (
    Deliver,
    WindowSums,
    run_sums,
    window_columns,
    windows_from_panes,
)

FILTERLESS_SEARCH_SQL = f"SELECT * FROM ({SEARCH_LOG_PARSE_SQL}) AS p WHERE complete"

WINDOW = "60 seconds"
SLIDE = "10 seconds"


# How far a window reaches beyond one of its panes.
REACH = timedelta(seconds=50)


def keyword_pane_counts(search_lines: DataFrame, slide: str = SLIDE) -> DataFrame:
    """Searches per (tumbling ``slide``-long pane of ``arrived``, keyword)."""
    lines = complete_search_lines(search_lines)
    counts = lines.groupBy(F.window("arrived", slide), "keyword").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(*window_columns(), "keyword", "count")


def product_pane_counts(product_lines: DataFrame, slide: str = SLIDE) -> DataFrame:
    """Clicks per (tumbling ``slide``-long pane of ``arrived``, category, product)."""
    clicks = parse_product_clicks(product_lines)
    counts = clicks.groupBy(F.window("arrived", slide), "category", "product").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(*window_columns(), "category", "product", "count")


def _ranked(counts: DataFrame, group: list[str], key: str, n: int | None) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col("count").desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def rank_keywords(counts: DataFrame, n: int | None = None) -> DataFrame:
    """Rank keywords per window by count desc, keyword asc; keep ``n`` when given."""
    return _ranked(counts, ["window_start"], "keyword", n)


def rank_products(counts: DataFrame, n: int | None = 3) -> DataFrame:
    """Rank products per (window, category) by count desc, product asc."""
    return _ranked(counts, ["window_start", "category"], "product", n)


def keyword_rankings(path: str, n: int | None = None, deliver: Deliver | None = None) -> WindowSums:
    """Keyword counts under ``path`` whose results are the ranked windows."""
    def finish(panes: DataFrame) -> DataFrame:
        return rank_keywords(windows_from_panes(panes, ["keyword"], ["count"], WINDOW, SLIDE), n)

    return WindowSums(path, keyword_pane_counts, ["keyword"], finish=finish, reach=REACH, deliver=deliver)


def product_rankings(path: str, n: int | None = 3, deliver: Deliver | None = None) -> WindowSums:
    """Product counts under ``path`` whose results are the ranked windows."""
    def finish(panes: DataFrame) -> DataFrame:
        keys = ["category", "product"]
        return rank_products(windows_from_panes(panes, keys, ["count"], WINDOW, SLIDE), n)

    return WindowSums(path, product_pane_counts, ["category", "product"], finish=finish, reach=REACH,
                      deliver=deliver)


def _run(spark: SparkSession, tables_dir: str, table: str, rankings, n: int | None, trigger: str | None,
         out_dir: str | None, deliver: Deliver | None) -> DataFrame:
    out = out_dir or scratch_path(spark, "hot-list")
    sums = rankings(f"{out}/panes", n, deliver)
    run_sums(stream_table(spark, tables_dir, table), sums, f"{out}/checkpoint", trigger)
    return sums.results(spark)


def hot_search_words_job(
    spark: SparkSession, tables_dir: str, trigger: str | None = None, n: int = 3,
    out_dir: str | None = None, deliver: Deliver | None = None,
) -> DataFrame:
    """Top ``n`` keywords per 60 s window sliding by 10 s.

    ``deliver`` gets each batch's changed windows as they are ranked; with an
    ``out_dir`` of its own, a stopped job resumes there.
    """
    ranked = _run(spark, tables_dir, "search_log", keyword_rankings, n, trigger, out_dir, deliver)
    return ranked.select("window_start", "window_end", "rank", "keyword", "count")


def hot_search_ranking_job(
    spark: SparkSession, tables_dir: str, trigger: str | None = None,
    out_dir: str | None = None, deliver: Deliver | None = None,
) -> DataFrame:
    """Every keyword of each 60 s window sliding by 10 s, with its rank."""
    ranked = _run(spark, tables_dir, "search_log", keyword_rankings, None, trigger, out_dir, deliver)
    return ranked.select("window_start", "window_end", "keyword", "count", "rank")


def hot_products_job(
    spark: SparkSession, tables_dir: str, trigger: str | None = None, n: int = 3,
    out_dir: str | None = None, deliver: Deliver | None = None,
) -> DataFrame:
    """Top ``n`` products per category per 60 s window sliding by 10 s."""
    ranked = _run(spark, tables_dir, "product_events", product_rankings, n, trigger, out_dir, deliver)
    return ranked.select("window_start", "window_end", "category", "rank", "product", "count")


def hot_products_ranking_job(
    spark: SparkSession, tables_dir: str, trigger: str | None = None,
    out_dir: str | None = None, deliver: Deliver | None = None,
) -> DataFrame:
    """Every product of each category and sliding window, with its rank."""
    ranked = _run(spark, tables_dir, "product_events", product_rankings, None, trigger, out_dir, deliver)
    return ranked.select("window_start", "window_end", "category", "product", "count", "rank")


# ---------------------------------------------------------------- SQL statements
# Final per-window results stated in plain SQL (DuckDB) over the whole tables.
# A row falls in the six 60 s windows starting every 10 s (epoch-aligned)
# that contain its arrival time.

_SEARCH_WINDOWS = f"""
SELECT make_timestamp(((epoch_us(arrived) // 10000000) - k) * 10000000) AS window_start,
       make_timestamp(((epoch_us(arrived) // 10000000) - k) * 10000000 + 60000000) AS window_end,
       keyword
FROM ({FILTERLESS_SEARCH_SQL}) AS lines, range(0, 6) AS t(k)
"""

_KEYWORD_RANKING = f"""
SELECT window_start, window_end, keyword, "count",
       row_number() OVER (PARTITION BY window_start ORDER BY "count" DESC, keyword ASC) AS rank
FROM (
  SELECT window_start, window_end, keyword, count(*) AS "count"
  FROM ({_SEARCH_WINDOWS}) AS w
  GROUP BY window_start, window_end, keyword
) AS c
"""

HOT_SEARCH_RANKING_SQL = _KEYWORD_RANKING

HOT_SEARCH_WORDS_SQL = f"""
SELECT window_start, window_end, rank, keyword, "count"
FROM ({_KEYWORD_RANKING}) AS r
WHERE rank <= 3
"""

_PRODUCT_RANKING = f"""
WITH clicks AS (
  SELECT arrived, parts[2] AS product, parts[3] AS category
  FROM (SELECT arrived, string_split(line, ' ') AS parts FROM product_events) AS s
  WHERE len(parts) >= 3
), w AS (
  SELECT make_timestamp(((epoch_us(arrived) // 10000000) - k) * 10000000) AS window_start,
         make_timestamp(((epoch_us(arrived) // 10000000) - k) * 10000000 + 60000000) AS window_end,
         category, product
  FROM clicks, range(0, 6) AS t(k)
), c AS (
  SELECT window_start, window_end, category, product, count(*) AS "count"
  FROM w GROUP BY window_start, window_end, category, product
), r AS (
  SELECT *, row_number() OVER (
           PARTITION BY window_start, category ORDER BY "count" DESC, product ASC) AS rank
  FROM c
)
SELECT window_start, window_end, category, product, "count", rank FROM r
"""

HOT_PRODUCTS_RANKING_SQL = _PRODUCT_RANKING

HOT_PRODUCTS_SQL = f"""
SELECT window_start, window_end, category, rank, product, "count"
FROM ({_PRODUCT_RANKING}) AS ranked
WHERE rank <= 3
"""
