"""Ad and product click users.

Ad click lines are ``date user`` and product click lines ``user product
category``, both cut at every single space; a run of spaces yields an empty
field, so the user can be the empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import field, java_split
from logweave.sources.logs import SPACE, ad_click_user
from logweave.sources.tables import read_table


def distinct_ad_users(ad_events: DataFrame) -> DataFrame:
    """Each distinct user text of the ad click log."""
    users = ad_events.select(ad_click_user("line").alias("user_name"))
    return users.where(F.col("user_name").isNotNull()).distinct()


def all_click_users(ad_events: DataFrame, product_events: DataFrame) -> DataFrame:
    """Users of every ad and product click with their source, duplicates kept."""
    ads = ad_events.select(F.lit("ad").alias("source"), ad_click_user("line").alias("user_name"))
    products = product_events.select(
        F.lit("product").alias("source"),
        field(java_split("line", SPACE), 0).alias("user_name"),
    )
    return ads.unionByName(products).where(F.col("user_name").isNotNull())


def distinct_ad_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ad_users(read_table(spark, tables_dir, "ad_events"))


def all_click_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_click_users(
        read_table(spark, tables_dir, "ad_events"),
        read_table(spark, tables_dir, "product_events"),
    )


# ---------------------------------------------------------------- SQL statements

DISTINCT_AD_USERS_SQL = f"""
SELECT DISTINCT parts[2] AS user_name
FROM (SELECT string_split(line, ' ') AS parts FROM ad_events) AS s
WHERE parts[2] IS NOT NULL
"""

ALL_CLICK_USERS_SQL = f"""
SELECT 'ad' AS source, parts[2] AS user_name
FROM (SELECT string_split(line, ' ') AS parts FROM ad_events) AS a
WHERE parts[2] IS NOT NULL
UNION ALL
SELECT 'product' AS source, parts[1] AS user_name
FROM (SELECT string_split(line, ' ') AS parts FROM product_events) AS p
WHERE parts[1] IS NOT NULL
"""
