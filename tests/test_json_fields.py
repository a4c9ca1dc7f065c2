"""Fields, types and counts of JSON texts; the texts below are made up for the tests."""

from __future__ import annotations

import os

import pytest

from logweave.plans import json_fields
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_student_fields_match_sql(spark, tables):
    path = os.path.join(data_dir(), tables)
    if not os.path.isdir(path):
        pytest.skip("no such table set")
    found = json_fields.student_json_fields_job(spark, path)
    assert_same_rows(found, duckdb_rows(path, json_fields.STUDENT_JSON_FIELDS_SQL))
    total = sum(r.records for r in found.collect() if r.path == "$")
    assert total == spark.read.parquet(f"{path}/student_json.parquet").count()


@pytest.mark.parametrize("text", [
    None, "", " ", "{", '{"a":1} x', '{"a":1,"a":2}', '[{"a":{"b":1,"\\u0062":2}}]', "NaN", "[-Infinity]", "01", "1.",
    "+1", "'a'", "[1,]", '"tab\there"', "﻿{}", " {}", "\x0c{}", "{}\x0b", "tru", '{"a"}',
])
def test_texts_that_are_not_json(text):
    assert json_fields.fields_of(text) == {("$", "invalid")}


@pytest.mark.parametrize("text,want", [
    (" \t\r\n7 ", {("$", "integer")}),
    ("-0", {("$", "integer")}),
    ("1e2", {("$", "number")}),
    ("1.0", {("$", "number")}),
    ("9" * 5000, {("$", "integer")}),
    ("false", {("$", "boolean")}),
    ("[]", {("$", "array")}),
    ('{"a.b":null,"A":[1,"x",[true],{"c":2.5}]}', {
        ("$", "object"), ("$.a.b", "null"), ("$.A", "array"), ("$.A[*]", "integer"), ("$.A[*]", "string"),
        ("$.A[*]", "array"), ("$.A[*][*]", "boolean"), ("$.A[*]", "object"), ("$.A[*].c", "number")}),
])
def test_types_by_place(text, want):
    assert json_fields.fields_of(text) == want


def test_rows_count_once_per_place(spark, monkeypatch):
    monkeypatch.setattr(json_fields, "PAIRS_HELD", 2)
    rows = ['{"a":[1,2,3]}', '{"a":[1]}', '{"a":[1]}', '{"a":"x"}', '{"\\ud800":1}', None]
    texts = spark.createDataFrame([(r, 1) for r in rows], "value string, path int")
    assert {tuple(r) for r in json_fields.json_fields(texts).collect()} == {
        ("$", "object", 5), ("$.a", "array", 3), ("$.a[*]", "integer", 3), ("$.a", "string", 1),
        ("$.�", "integer", 1), ("$", "invalid", 1)}
    assert json_fields.json_fields(texts.limit(0)).count() == 0
