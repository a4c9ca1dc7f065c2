"""Column functions and parsers on small rows built here."""

from __future__ import annotations


from logweave.functions import java_split, null_token, previous_day, utf8_text, whole_number
from logweave.sources.logs import (
    parse_device_lines,
    parse_feed_records,
    parse_product_clicks,
    parse_search_lines,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_java_split_rules(spark):
    rows = [("a,,b,,",), ("",), (",,",), (None,), (",a",), ("a,,\n",), ("x",)]
    got = _one(spark, rows, "s string", java_split("s", ","))
    assert got == [["a", "", "b"], [""], [], None, ["", "a"], ["a", "", "\n"], ["x"]]


def test_java_split_tab_and_ctrl_a(spark):
    got = _one(spark, [("a\t\tb\t",)], "s string", java_split("s", "\t"))
    assert got == [["a", "", "b"]]
    got = _one(spark, [("p\x01c\x0110\x01\x01",)], "s string", java_split("s", "\x01"))
    assert got == [["p", "c", "10"]]


def test_whole_number(spark):
    rows = [("+12",), ("-0",), ("1.0",), (" 1",), ("",), ("99999999999999999999",),
            ("9223372036854775807",), ("0012",), ("1e3",), (None,)]
    got = _one(spark, rows, "s string", whole_number("s"))
    assert got == [12, 0, None, None, None, None, 9223372036854775807, 12, None, None]


def test_null_token_and_utf8(spark):
    assert _one(spark, [("null",), ("NULL",), (None,)], "s string", null_token("s")) == [
        None, "NULL", None]
    rows = [(bytearray(b"ok text"),), (bytearray(b"\xff\xfe"),), (None,)]
    assert _one(spark, rows, "b binary", utf8_text("b")) == ["ok text", None, None]


def test_previous_day(spark):
    got = _one(spark, [("2026-03-01",)], "d string", previous_day("d"))
    assert got == ["2026-02-28"]


def test_device_line_validity(spark):
    lines = [
        ("1\tgw\t0\t4294967296",),
        ("1\tgw\t 5\t3",),          # padded number
        ("1.5\tgw\t5\t3",),         # fractional time
        ("1\tgw\t5",),              # missing field
        ("1\tgw\t5\t3\textra",),    # extra field is ignored
        ("",),
    ]
    rows = parse_device_lines(spark.createDataFrame(lines, "line string")).collect()
    assert [r.valid for r in rows] == [True, False, False, False, True, False]
    assert rows[0].down_flow == 4294967296
    assert rows[2].ts_ms is None and rows[2].up_flow == 5


def test_search_line_fields(spark):
    lines = [("2026-06-01\tu1\ta_b,c\tbeijing\tandroid\t1.0",),
             ("2026-06-01\tu1\t\tbeijing\tandroid\t1.0\textra",),
             ("2026-06-01\tu1\tkw\tbeijing\tandroid\t",)]
    df = spark.createDataFrame(lines, "line string")
    rows = parse_search_lines(df).collect()
    assert rows[0].keyword == "a_b,c" and rows[0].complete
    assert rows[1].keyword == "" and rows[1].complete
    assert rows[2].version is None and not rows[2].complete


def test_product_click_fields(spark):
    lines = [("leo iphone mobile_phone",), ("leo  iphone mobile_phone",), ("leo iphone",)]
    rows = parse_product_clicks(spark.createDataFrame(lines, "line string")).collect()
    assert [(r.product, r.category) for r in rows] == [
        ("iphone", "mobile_phone"), ("", "iphone")]


def test_feed_record_reasons(spark):
    # Topic records made up for the test.
    values = [
        b"2026-06-01 1780272000000 5 7 sport view",
        b"2026-06-01 1780272000000 null null null register",
        b"2026-06-01 1780272000000 u5 7 sport view",
        b"2026-06-01 1780272000000 5",
        b"\xff\xfe",
        None,
        b"2026-06-01 12.5 5 7 sport view",
    ]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values],
                               "value binary")
    rows = parse_feed_records(df).collect()
    assert [r.reason for r in rows] == [
        None, None, "bad userid", "too few fields", "not utf-8", "null value", "bad ts_ms"]
    assert rows[1].userid is None and rows[1].section is None and rows[1].valid
    assert rows[0].pageid == 7
