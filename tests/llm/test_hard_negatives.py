"""Exact scores and mined negatives, against plain whole-number arithmetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm.hard_negatives import exact_scores, mine_hard_negatives, primes_needed, remainders

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string, vector string, rank string"


@pytest.mark.parametrize("largest,columns", [(1, 3), (130, 64), (10**6, 2500), (2**30, 7)])
def test_scores_are_exact(largest, columns):
    draw = np.random.default_rng(columns)
    a, b = (draw.integers(-largest, largest, (n, columns), endpoint=True) for n in (5, 9))
    norms = [max(sum(int(x) ** 2 for x in row) for row in rows) for rows in (a, b)]
    primes = primes_needed(math.sqrt(norms[0]) * math.sqrt(norms[1]))
    got = exact_scores(remainders(a.astype(float), primes), remainders(b.astype(float), primes))
    want = [[sum(int(x) * int(y) for x, y in zip(v, w, strict=True)) for w in b] for v in a]
    assert got.tolist() == want


def mined_plainly(rows, is_anchor):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, own in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v, strict=False)), i, other == label)
                        for i, other, v in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            found += [(anchor, positive, n, s[1], -score, -s[0]) for n, s in enumerate(near, 1)]
    return sorted(found)


def made_up_rows():
    """Close vectors, copies of one vector, ties, and rows that take no part."""
    draw = random.Random(8)
    rows = [(i, [draw.gauss(1, 0.4) for _ in range(6)], draw.randrange(4)) for i in range(300)]
    rows += [(i, [1.0] * 6, i % 3) for i in range(300, 500)]
    rows += [(i, [float(x) for x in range(i % 9)], 1) for i in range(500, 520)]
    rows += [(600, None, 1), (700, [1.0, None], 1), (800, [1.0, float("nan")], 2), (801, [float("inf")], 2),
             (900, [1.0] * 6, None), (None, [1.0] * 6, 1), (-100, [-0.001] * 6, 2)]
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows]


@pytest.mark.parametrize("components_at_once", [1 << 20, 8])
def test_equals_plain_search(spark, components_at_once):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA).repartition(5)
    found = mine_hard_negatives(table, F.col("vec_id") % 50 == 0, components_at_once=components_at_once)
    groups = defaultdict(list)
    for r in found.collect():
        groups[r.anchor_id].append(tuple(r))
    assert len(groups) > 6
    assert sorted(r for g in groups.values() for r in g) == mined_plainly(rows, lambda i: i % 50 == 0)


def test_empty_tables_and_repeated_rows(spark):
    table = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in made_up_rows()], SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    # Vectors too large for 64-bit scores take no part.
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [1.0], 2), (2, [1.0], 2), (3, [1e30], 2)]
    few = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA)
    found = mine_hard_negatives(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, n, 2, 65536, 65536) for n in (1, 2)]
