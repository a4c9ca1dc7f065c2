"""Products sharing users, where one user clicked very many."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from logweave.operators import partitioning
from logweave.plans.audiences import shared_user_pairs


def test_busy_users_are_paired_part_by_part(spark):
    users = {"busy": range(90), "twin": range(30, 75), "few": (3, 40, 80), "one": (5,)}
    rows = [(user, f"p{n:02}") for user, products in users.items() for n in products]
    clicks = spark.createDataFrame(rows, "user_name string, product string")
    want = Counter(pair for products in users.values()
                   for pair in combinations([f"p{n:02}" for n in products], 2))
    for part_size in (1000, 45, 7, 1):
        assert {(r[0], r[1]): r[2] for r in shared_user_pairs(clicks, part_size).collect()} == want


def test_a_busy_user_uses_all_tasks(spark):
    clicks = spark.range(6000).select(F.lit("busy").alias("user_name"), F.col("id").cast("string").alias("product"))
    pairs = shared_user_pairs(clicks)
    assert pairs.agg(F.count(F.lit(1)), F.max("shared_users")).first() == (6000 * 5999 // 2, 1)


def test_more_pairs_are_counted_in_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1000)
    clicks = spark.range(400 * 20).select(
        (F.col("id") % 400).cast("string").alias("user_name"), F.floor(F.col("id") / 400).alias("n")).select(
        "user_name", F.concat_ws("-", F.col("user_name") % 100, "n").alias("product"))
    # 400 users of 20 products each, every product of four users.
    pairs = shared_user_pairs(clicks)
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100 * 190 and max(sizes) <= 1000
    assert pairs.where("shared_users <> 4").count() == 0
    assert shared_user_pairs(clicks.limit(0)).count() == 0
