"""Operators on small rows built here, checked against worked-out answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from logweave.operators.partitioning import (
    coalesce_partitions,
    map_partitions,
    observe_totals,
    repartition_rows,
    sample_counted_rows,
    sample_rows,
    with_partition_index,
)
from logweave.operators.ranking import (
    order_by_group_total,
    top_k,
    top_k_values_per_group,
    top_n_per_group,
    with_position,
)
from logweave.operators.relational import (
    cross_with_distinct,
    filter_by_params,
    intersect_distinct,
    join_anti_flagged,
    join_on_keys,
    lookup_map,
    union_all,
)


def test_filter_by_params_empty_list_allows_all(spark):
    df = spark.createDataFrame([("beijing", "android"), ("shanghai", "android"),
                                ("beijing", "iphone")], "city string, platform string")
    assert filter_by_params(df, {"city": ["beijing"], "platform": []}).count() == 2
    assert filter_by_params(df, {"city": [], "platform": None}).count() == 3
    assert filter_by_params(df, {"city": ["beijing"], "platform": ["iphone"]}).count() == 1


def test_anti_join_by_flag(spark):
    clicks = spark.createDataFrame([("u1",), ("u2",), ("u3",), (None,), ("U1",), ("u4",)],
                                   "user string")
    flags = spark.createDataFrame(
        [("u1", True), ("u1", True), ("u2", False), ("u4", None), ("u4", True), ("U9", True)],
        "user_name string, blocked boolean")
    kept = sorted((r.user or "") for r in join_anti_flagged(
        clicks, flags, "user", "user_name", "blocked").collect())
    assert kept == ["", "U1", "u2", "u3"]


def test_inner_join_many_to_many_and_null_safe(spark):
    left = spark.createDataFrame([(7, "x"), (7, "x"), (7, "y"), (8, "z"), (None, "n")], "k int, v string")
    right = spark.createDataFrame([(7, "p"), (7, "q"), (9, "r"), (None, "m"), (None, "m")], "k int, w string")
    plain = sorted(tuple(r) for r in join_on_keys(left, right, ["k"]).collect())
    assert plain == sorted((7, v, w) for v in "xxy" for w in "pq")
    safe = join_on_keys(left, right, ["k"], null_safe=True)
    assert safe.where(F.col("k").isNull()).count() == 2


def test_semi_join_keeps_each_matching_row_once(spark):
    left = spark.createDataFrame([(7, "x"), (7, "x"), (8, "z"), (None, "n")], "k int, v string")
    right = spark.createDataFrame([(7,), (7,), (None,)], "k int")
    kept = join_on_keys(left, right, ["k"], how="left_semi").collect()
    assert [tuple(r) for r in kept] == [(7, "x"), (7, "x")]


def test_top_n_ties_broken_by_name(spark):
    df = spark.createDataFrame([("d", "c", 10), ("b", "c", 10), ("a", "c", 10), ("c", "c", 10)],
                               "product string, category string, revenue long")
    top = top_n_per_group(df, ["category"], [F.desc("revenue"), F.asc("product")], 3)
    assert sorted(r.product for r in top.collect()) == ["a", "b", "c"]


def test_top_k_keeps_duplicates_numeric_order(spark):
    df = spark.createDataFrame([(v,) for v in [13, 111, 20000, 5, 111, -3, 20000]], "v long")
    got = [tuple(r) for r in top_k(df, [F.desc("v")], 3, "rank").orderBy("rank").collect()]
    assert got == [(20000, 1), (20000, 2), (111, 3)]


def test_top_values_per_group_ascending_and_padding(spark):
    df = spark.createDataFrame([("c1", 9), ("c1", 5), ("c2", 87), ("c2", 95), ("c2", 90),
                                ("c2", 60)], "k string, v int")
    got = {r.k: r.top for r in top_k_values_per_group(df, ["k"], "v", 3, "top").collect()}
    assert got == {"c1": [5, 9], "c2": [87, 90, 95]}
    padded = {r.k: r.top for r in top_k_values_per_group(df, ["k"], "v", 3, "top", pad=True)
              .collect()}
    assert padded["c1"] == [5, 9, None]


def test_group_total(spark):
    df = spark.createDataFrame([("d1", 5), ("d1", 4), ("d2", 1)], "g string, v int")
    got = {(r.g, r.v): r.total for r in order_by_group_total(df, ["g"], "v", "total").collect()}
    assert got == {("d1", 5): 9, ("d1", 4): 9, ("d2", 1): 1}


def test_with_position_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([1, 2, 3, None])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "name string, score int").repartition(13)
    got = [tuple(r) for r in with_position(
        df, [F.col("score").desc_nulls_last(), F.col("name").asc_nulls_last()]).collect()]
    got.sort()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == want


def test_lookup_map_miss_is_null(spark):
    df = spark.createDataFrame([("home",), ("Home",), (None,)], "section string")
    got = [r.label for r in lookup_map(df, "section", {"home": "Home"}, "label").collect()]
    assert got == ["Home", None, None]


def test_cross_with_distinct(spark):
    days = spark.createDataFrame([("d1",), ("d2",)], "day string")
    vals = spark.createDataFrame([("x",), ("y",), ("x",)], "section string")
    assert cross_with_distinct(days, vals, "section").count() == 4


def test_set_operations(spark):
    a = spark.createDataFrame([(i,) for i in range(1, 6)], "v int")
    b = spark.createDataFrame([(i,) for i in range(5, 11)], "v int")
    assert [r.v for r in intersect_distinct(a, b).collect()] == [5]
    assert union_all(a, b).count() == 11


def test_partition_helpers(spark):
    df = spark.range(0, 100, numPartitions=5)
    tagged = with_partition_index(df)
    assert {r.partition_index for r in tagged.collect()} <= set(range(5))
    assert coalesce_partitions(df, 3).rdd.getNumPartitions() <= 3
    assert repartition_rows(df, 3).rdd.getNumPartitions() == 3
    assert sorted(r.id for r in repartition_rows(df, 3, "id").collect()) == list(range(100))


def test_observe_totals(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 6)], "v long")
    observed, obs = observe_totals(df, "totals", total=F.sum("v"))
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["total"] == 15


def test_map_partitions_arrow(spark):
    import pyarrow as pa
    import pyarrow.compute as pc

    def add_hundred(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pc.add(batch.column(0), 97)], names=["v"])

    df = spark.createDataFrame([(i,) for i in range(1, 5)], "v long")
    assert sorted(r.v for r in map_partitions(df, add_hundred, "v long").collect()) == [
        98, 99, 100, 101]


def test_sample_with_replacement_is_subset(spark):
    df = spark.range(0, 10000)
    s = sample_rows(df, 0.1, seed=5)
    assert s.join(df, "id", "left_anti").count() == 0
    assert abs(s.count() - 1000) <= 5 * 1000**0.5


def test_with_position_spreads_a_repeated_row(spark):
    rows = [("hot", 80)] * 3000 + [("a", 1), ("b", 2)]
    df = spark.createDataFrame(rows, "name string, score int").repartition(8)
    numbered = with_position(df, [F.col("score").desc(), F.col("name").asc()])
    got = sorted(tuple(r) for r in numbered.collect())
    assert [g[0] for g in got] == list(range(1, 3003))
    assert got[0][1:] == ("hot", 80) and got[-1][1:] == ("a", 1)


def test_counted_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, null, id % 4000) AS a", "if(id % 5 = 0, null, 'x') AS `b.c`")
    samples = [sorted(map(str, sample_counted_rows(rows.repartition(n), 0.3, seed).collect()))
               for n, seed in ((1, 4), (7, 4), (7, 5))]
    assert samples[0] == samples[1] != samples[2]
    assert set(samples[0]) <= set(map(str, rows.distinct().collect()))
    assert all(abs(len(s) - 6000) < 5 * 6000**0.5 for s in samples)
    assert sample_counted_rows(rows.limit(0), 0.3, 4).count() == 0


def test_counted_sample_draws_poisson_numbers(spark):
    # 400 rows for each number of equal rows: mean and variance are that number times the fraction.
    for equal in (1, 40, 900):
        rows = spark.range(400).selectExpr("id", f"explode(sequence(1, {equal})) AS n").select("id")
        counts = {r.id: r["count"] for r in sample_counted_rows(rows, 0.5, 9).groupBy("id").count().collect()}
        numbers = [counts.get(i, 0) for i in range(400)]
        mean = sum(numbers) / 400
        spread = sum((n - mean) ** 2 for n in numbers) / 399
        assert abs(mean - equal / 2) < 5 * (equal / 2 / 400) ** 0.5
        assert 0.6 < spread / (equal / 2) < 1.5
