"""File and catalog round trips, typed records and stream reader construction."""

from __future__ import annotations

import dataclasses
import os
import tempfile

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from logweave.sources import jdbc
from logweave.sources.files import (
    apply_schema,
    convert_append,
    dataclass_schema,
    parse_json_strings,
    read_json_lines,
    read_text_lines,
    typed_rows,
    write_parquet,
    write_text_lines,
)
from logweave.sources.streams import event_bodies, socket_lines


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="sources-"), name)


def test_text_round_trip(spark):
    df = spark.createDataFrame([("a,b",), ("",), ("  x",)], "line string")
    path = _fresh("text")
    write_text_lines(df, path)
    assert sorted(r.line for r in read_text_lines(spark, path).collect()) == ["", "  x", "a,b"]
    with pytest.raises(Exception):
        write_text_lines(df, path)


def test_json_and_parquet_round_trips(spark):
    df = spark.createDataFrame([(1, "leo", 17), (2, "jack", 19)], "id long, name string, age long")
    path = _fresh("parquet")
    write_parquet(df, path, ["name", "age"])
    back = spark.read.parquet(path)
    assert back.columns == ["name", "age"]
    out = _fresh("json")
    convert_append(back, out, "json", ["name"])
    convert_append(back, out, "json", ["name"])
    names = sorted(r.name for r in read_json_lines(spark, out, "name string").collect())
    assert names == ["jack", "jack", "leo", "leo"]


def test_parse_json_strings(spark):
    # JSON records made up for the test, one of them truncated.
    df = spark.createDataFrame([('{"name":"leo","class":"Class_1"}',), ('{"name":',)], "v string")
    rows = parse_json_strings(df, "v", "name string, class string").collect()
    assert rows[0].name == "leo" and rows[0]["class"] == "Class_1"
    assert rows[1].name is None


@dataclasses.dataclass
class Student:
    id: int
    name: str
    age: int


def test_typed_rows_bind_by_name_in_declared_order(spark):
    assert [f.name for f in dataclass_schema(Student).fields] == ["id", "name", "age"]
    df = spark.createDataFrame([(18, 1, "leo")], "age long, id long, name string")
    rows = typed_rows(df, Student).collect()
    assert tuple(rows[0]) == (1, "leo", 18)


def test_apply_schema_by_position(spark):
    df = spark.createDataFrame([("1", "leo", "17")], "a string, b string, c string")
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("age", IntegerType())])
    assert tuple(apply_schema(df, schema).first()) == (1, "leo", 17)


def test_bound_parameter_query(spark):
    spark.createDataFrame([("p", "c", 90100), ("q", "c", 5)], "product string, category string, revenue long") \
        .createOrReplaceTempView("top_sales_view")
    rows = spark.sql("SELECT product FROM top_sales_view WHERE revenue = :v", args={"v": 90100}).collect()
    assert [r.product for r in rows] == ["p"]


def test_socket_reader_is_built_without_connecting(spark):
    df = socket_lines(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["line"]


def test_event_bodies_decode(spark):
    df = spark.createDataFrame([(bytearray(b"a b"),), (bytearray(b"\xc3\x28"),)], "body binary")
    assert [r.line for r in event_bodies(df).collect()] == ["a b", None]


def test_retried_snapshot_adds_only_missing_rows(spark, monkeypatch):
    # Stands in for the database: rows written so far.
    table = [("a", 1, 0), ("a", 2, 1)]
    schema = "word string, count long, batch_id long"
    monkeypatch.setattr(jdbc, "read_jdbc", lambda *_: spark.createDataFrame(table, schema))
    monkeypatch.setattr(jdbc, "write_jdbc", lambda rows, *_, **__: table.extend(tuple(r) for r in rows.collect()))
    snapshot = spark.createDataFrame([("a", 2), ("b", 1), (None, 1)], "word string, count long")
    sink = jdbc.JdbcSnapshotSink("jdbc:none", "wordcount")
    for _ in range(2):
        sink(snapshot, 1)
    assert sorted(table, key=str) == [("a", 1, 0), ("a", 2, 1), ("b", 1, 1), (None, 1, 1)]
