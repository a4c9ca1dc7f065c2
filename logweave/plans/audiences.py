"""Users across the logs: what ads and searches lead to, one profile per user, products that share users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.partitioning import repartition_rows, tasks_for
from logweave.operators.ranking import top_n_per_group
from logweave.plans.search import SEARCH_LOG_PARSE_SQL
from logweave.sources.logs import SPACE, ad_click_user, complete_search_lines, parse_product_clicks
from logweave.sources.tables import read_table

_DAY_US, _HOUR_US = 86_400_000_000, 3_600_000_000

# Products of one user that are paired within one task.
PART_SIZE = 500


def _followed(rows: DataFrame, events: DataFrame, key: str, span_us: int) -> DataFrame:
    """The ``rows`` with an event of the same ``key`` from their ``at`` to ``span_us`` later.

    Both sides have ``at`` in microseconds.  Events are matched by key and
    time slot, so a key with very many events is spread over its slots.
    """
    slot = F.floor(F.col("at") / span_us)
    slots = events.select(F.col(key).alias("k"), F.col("at").alias("then"), slot.alias("slot")).distinct()
    # An event within the span lies in the row's own slot or the next.
    tried = rows.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    within = F.col("then").between(F.col("at"), F.col("at") + span_us)
    return tried.join(slots, (F.col(key) == F.col("k")) & (tried.slot == slots.slot) & within, "left_semi").drop("slot")


def _shop_user(line: str = "line") -> Column:
    return F.get(F.split(line, SPACE, -1), 0)


def converting_ad_clicks(ad_events: DataFrame, product_events: DataFrame) -> DataFrame:
    """The ad clicks that a shop click of the same user follows within a day.

    Each ad click is kept once, repeated ones each; empty users match nothing.
    """
    shop = product_events.select(_shop_user().alias("user"), F.unix_micros("arrived").alias("at"))
    clicks = ad_events.select("arrived", "line", ad_click_user("line").alias("user"),
                              F.unix_micros("arrived").alias("at")).where(F.col("user") != "")
    # Equal clicks share their answer: they are counted first and repeated after.
    counted = clicks.groupBy("arrived", "line", "user", "at").count()
    kept = _followed(counted, shop, "user", _DAY_US).groupBy("arrived", "line").agg(F.max("count").alias("n"))
    return kept.select("arrived", "line", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("col")


def _accounts(user_accounts: DataFrame) -> DataFrame:
    return user_accounts.where(F.col("userid").isNotNull()).select("user_name", "userid").distinct()


def search_to_view_conversion(search_log: DataFrame, user_accounts: DataFrame, access: DataFrame) -> DataFrame:
    """Per day and keyword, the share of searching users who view a news page within an hour.

    A user may have several news accounts; users without one count as searchers.
    """
    searches = complete_search_lines(search_log).select(
        "date", "keyword", "user_name", F.unix_micros("arrived").alias("at")).distinct()
    views = access.where(F.col("action") == "view").select("userid", (F.col("ts_ms") * 1000).alias("at"))
    converted = _followed(searches.join(_accounts(user_accounts), "user_name"), views, "userid", _HOUR_US)
    users = searches.groupBy("date", "keyword").agg(F.count_distinct("user_name").alias("searchers"))
    found = converted.groupBy("date", "keyword").agg(F.count_distinct("user_name").alias("converted"))
    n = F.coalesce("converted", F.lit(0)).cast("long")
    return users.join(found, ["date", "keyword"], "left").select(
        "date", "keyword", "searchers", n.alias("converted"), (n / F.col("searchers")).alias("conversion"))


def user_activity_profile(search_log: DataFrame, ad_events: DataFrame, product_events: DataFrame,
                          user_accounts: DataFrame, access: DataFrame) -> DataFrame:
    """One row per user of the search, ad and shop logs, with their activity in each and on the news site."""
    lines = (
        complete_search_lines(search_log).select("user_name", "arrived", F.lit("search").alias("log"))
        .union(ad_events.select(ad_click_user("line"), "arrived", F.lit("ad")))
        .union(product_events.select(_shop_user(), "arrived", F.lit("product")))
        .where(F.col("user_name") != "")
    )
    users = lines.groupBy("user_name").agg(
        *[F.count_if(F.col("log") == log).alias(name) for log, name in
          (("search", "searches"), ("ad", "ad_clicks"), ("product", "product_clicks"))],
        F.min("arrived").alias("first"), F.max("arrived").alias("last"))
    views = access.where(F.col("action") == "view").groupBy("userid").agg(
        F.count(F.lit(1)).alias("views"), F.min("ts_ms").alias("from"), F.max("ts_ms").alias("to"))
    news = _accounts(user_accounts).join(views, "userid").groupBy("user_name").agg(
        F.sum("views").alias("views"), F.timestamp_millis(F.min("from")).alias("from"),
        F.timestamp_millis(F.max("to")).alias("to"))
    return users.join(news, "user_name", "left").select(
        "user_name", "searches", "ad_clicks", "product_clicks",
        F.coalesce("views", F.lit(0)).cast("long").alias("news_views"),
        F.least("first", "from").alias("first_seen"), F.greatest("last", "to").alias("last_seen"))


def shared_user_pairs(clicks: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """``(product, other, shared_users)`` for all products that share users, ``product`` < ``other``.

    ``clicks`` has each ``(user_name, product)`` once.  The products of a user with
    more than ``part_size`` are dealt into parts, and each pair of parts is joined
    on its own, so that a very busy user is spread over tasks.

    Far more pairs are made than there are clicks, so their number decides how many
    tasks make and count them.  They are counted after the shuffle only, as the few
    users of one task seldom share a pair.  No pair fills a task of its own, as it
    comes once per user at most.
    """
    users = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))
    n_pairs = users.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0]
    tasks = tasks_for(clicks, n_pairs or 0)
    busy = users.where(F.col("n") > part_size)
    dealt = clicks.join(busy, "user_name", "left").select(
        "user_name", "product", F.coalesce(F.ceil(F.col("n") / part_size), F.lit(1)).alias("parts"))
    own = F.pmod(F.xxhash64("product"), F.col("parts"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    rows = dealt.select("user_name", "product", own.alias("row"), every.alias("column"))
    columns = dealt.select("user_name", F.col("product").alias("other"), own.alias("column"), every.alias("row"))
    keys = ["user_name", "row", "column"]
    pairs = repartition_rows(rows, tasks, *keys).join(repartition_rows(columns, tasks, *keys), keys).where(
        F.col("product") < F.col("other")).select("product", "other")
    return repartition_rows(pairs, tasks, "product", "other").groupBy("product", "other").agg(
        F.count(F.lit(1)).alias("shared_users"))


def related_products(product_events: DataFrame, most: int = 3) -> DataFrame:
    """For each product, the ``most`` others that most of its users also clicked.

    Each pair of products is counted once and then listed under both.
    """
    clicks = parse_product_clicks(product_events).where(
        (F.col("user_name") != "") & (F.col("product") != "")).select("user_name", "product").distinct()
    pairs = shared_user_pairs(clicks)
    both = pairs.select("shared_users", F.explode(F.array(
        F.struct("product", F.col("other").alias("related_product")),
        F.struct(F.col("other").alias("product"), F.col("product").alias("related_product")),
    )).alias("pair")).select("pair.*", "shared_users")
    order = [F.col("shared_users").desc(), F.col("related_product").asc()]
    return top_n_per_group(both, ["product"], order, most, "rank").select(
        "product", "rank", "related_product", "shared_users")


def converting_ad_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return converting_ad_clicks(*[read_table(spark, tables_dir, t) for t in ("ad_events", "product_events")])


def search_to_view_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_to_view_conversion(
        *[read_table(spark, tables_dir, t) for t in ("search_log", "user_accounts", "news_access")])


def user_activity_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_profile(*[read_table(spark, tables_dir, t) for t in (
        "search_log", "ad_events", "product_events", "user_accounts", "news_access")])


def related_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_products(read_table(spark, tables_dir, "product_events"))


# ---------------------------------------------------------------- SQL statements

CONVERTING_AD_CLICKS_SQL = """
SELECT a.arrived, a.line
FROM ad_events AS a
WHERE string_split(a.line, ' ')[2] <> '' AND EXISTS (
  SELECT 1 FROM product_events AS p
  WHERE string_split(p.line, ' ')[1] = string_split(a.line, ' ')[2]
    AND p.arrived BETWEEN a.arrived AND a.arrived + INTERVAL 24 HOURS)
"""

SEARCH_TO_VIEW_CONVERSION_SQL = f"""
WITH searches AS (SELECT DISTINCT date, keyword, user_name, arrived FROM ({SEARCH_LOG_PARSE_SQL}) AS p WHERE complete),
found AS (
  SELECT DISTINCT s.date, s.keyword, s.user_name
  FROM searches AS s JOIN user_accounts AS u ON u.user_name = s.user_name
  JOIN news_access AS n ON n.userid = u.userid AND n.action = 'view'
    AND n.ts_ms * 1000 BETWEEN epoch_us(s.arrived) AND epoch_us(s.arrived) + 3600000000
)
SELECT s.date, s.keyword, count(DISTINCT s.user_name) AS searchers,
       count(DISTINCT f.user_name) AS converted,
       count(DISTINCT f.user_name) / count(DISTINCT s.user_name) AS conversion
FROM searches AS s
LEFT JOIN found AS f ON f.date = s.date AND f.keyword = s.keyword AND f.user_name = s.user_name
GROUP BY s.date, s.keyword
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH lines AS (
  SELECT user_name, arrived, 's' AS log FROM ({SEARCH_LOG_PARSE_SQL}) AS p WHERE complete
  UNION ALL SELECT string_split(line, ' ')[2], arrived, 'a' FROM ad_events
  UNION ALL SELECT string_split(line, ' ')[1], arrived, 'p' FROM product_events
), views AS (
  SELECT u.user_name, make_timestamp(n.ts_ms * 1000) AS arrived, 'n' AS log
  FROM (SELECT DISTINCT user_name, userid FROM user_accounts) AS u
  JOIN news_access AS n ON n.userid = u.userid AND n.action = 'view'
  WHERE u.user_name IN (SELECT user_name FROM lines)
)
SELECT user_name, count(*) FILTER (log = 's') AS searches, count(*) FILTER (log = 'a') AS ad_clicks,
       count(*) FILTER (log = 'p') AS product_clicks, count(*) FILTER (log = 'n') AS news_views,
       min(CAST(arrived AS TIMESTAMP)) AS first_seen, max(CAST(arrived AS TIMESTAMP)) AS last_seen
FROM (SELECT user_name, CAST(arrived AS TIMESTAMP) AS arrived, log FROM lines UNION ALL SELECT * FROM views) AS everything
WHERE user_name <> ''
GROUP BY user_name
"""

RELATED_PRODUCTS_SQL = """
WITH clicks AS (
  SELECT DISTINCT parts[1] AS user_name, parts[2] AS product
  FROM (SELECT string_split(line, ' ') AS parts FROM product_events) AS s
  WHERE len(parts) >= 3 AND parts[1] <> '' AND parts[2] <> ''
), shared AS (
  SELECT a.product, b.product AS related_product, count(*) AS shared_users
  FROM clicks AS a JOIN clicks AS b ON a.user_name = b.user_name AND a.product <> b.product
  GROUP BY ALL
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY shared_users DESC, related_product) AS rank,
       related_product, shared_users
FROM shared QUALIFY rank <= 3
"""
