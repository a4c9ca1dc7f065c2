"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table sets.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from logweave.session import RECOMMENDED_CONF

TABLES = [
    "news_access", "news_feed", "search_log", "device_log", "product_events",
    "ad_events", "block_list", "text_lines", "student_infos", "student_scores",
    "student_json", "revenue_lines", "user_accounts",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="logweave-test-")
    builder = SparkSession.builder.master("local[8]").appName("logweave-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "8g")
        # Tests own their session, so they name their own checkpoint folder.
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    """Rows as plain tuples with rounded floats, sorted, for order-free comparison."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected_rows):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
