"""Parsers for the raw log formats.

Every parser is a ``DataFrame -> DataFrame`` function built from column
expressions only, so the same code parses a batch table or a stream, runs
inside whole-stage code generation and never leaves the JVM.  Lines are cut
with :func:`logweave.functions.java_split`; numeric fields accept only strict
whole numbers, anything else becomes null and marks the row invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import field, java_split, null_token, utf8_text, whole_number

TAB = "\t"
SPACE = " "
CTRL_A = "\x01"

SEARCH_FIELDS = ["date", "user_name", "keyword", "city", "platform", "version"]
DEVICE_FIELDS = ["ts_ms", "device_id", "up_flow", "down_flow"]


def _fields(df: DataFrame, line_col: str, delimiter: str, name: str = "_parts") -> DataFrame:
    """``df`` plus the split fields of ``line_col`` as array column ``name``.

    The split is produced by a one-element ``explode`` so it is evaluated
    exactly once per line: a filter on a parsed field (``valid``,
    ``complete``) cannot be pushed below a generator's output, whereas it
    would be pushed below a projection with the split inlined into every
    field reference.  A NULL line keeps its row, with NULL fields.
    """
    return df.select("*", F.explode(F.array(java_split(F.col(line_col), delimiter))).alias(name))


def parse_device_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Device traffic ``ts_ms<TAB>device_id<TAB>up_flow<TAB>down_flow``.

    Adds ``ts_ms``, ``device_id``, ``up_flow``, ``down_flow`` and ``valid``
    (all four present and well formed; extra fields are ignored).
    """
    parsed = _fields(df, line_col, TAB)
    parsed = parsed.select(
        *df.columns,
        whole_number(field("_parts", 0)).alias("ts_ms"),
        field("_parts", 1).alias("device_id"),
        whole_number(field("_parts", 2)).alias("up_flow"),
        whole_number(field("_parts", 3)).alias("down_flow"),
    )
    return parsed.withColumn(
        "valid",
        F.col("ts_ms").isNotNull()
        & F.col("device_id").isNotNull()
        & F.col("up_flow").isNotNull()
        & F.col("down_flow").isNotNull(),
    )


def valid_device_traffic(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the valid device lines, typed."""
    return parse_device_lines(df, line_col).where("valid").select(*DEVICE_FIELDS)


def parse_search_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Search box lines ``date user_name keyword city platform version`` (tabs).

    Adds the six text fields (null where the line is short) and ``complete``.
    Nothing is trimmed or case-folded.
    """
    parsed = _fields(df, line_col, TAB)
    cols = [field("_parts", i).alias(n) for i, n in enumerate(SEARCH_FIELDS)]
    return parsed.select(
        *[c for c in df.columns if c != line_col],
        *cols,
        (F.size("_parts") >= len(SEARCH_FIELDS)).alias("complete"),
    )


def complete_search_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Search lines with all six fields, without the ``complete`` flag."""
    return parse_search_lines(df, line_col).where("complete").drop("complete")


def ad_click_user(line: Column | str = "line") -> Column:
    """The user of an ad click line ``date user`` (second space field), or null.

    Every space separates two fields, so a date and a space name the empty user.
    """
    return field(F.split(line, SPACE, -1), 1)


def parse_product_clicks(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Product click lines ``user product category`` (single spaces).

    Lines with fewer than three fields are dropped; extra fields are ignored.
    Empty fields count, at the end of a line too.
    """
    parsed = df.select("*", F.explode(F.array(F.split(line_col, SPACE, -1))).alias("_parts"))
    return parsed.where(F.size("_parts") >= 3).select(
        *[c for c in df.columns if c != line_col],
        field("_parts", 0).alias("user_name"),
        field("_parts", 1).alias("product"),
        field("_parts", 2).alias("category"),
    )


def parse_revenue_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Sales lines ``product^Acategory^Arevenue`` (Ctrl-A separated).

    Adds ``product``, ``category``, ``revenue`` and ``valid`` (at least three
    fields and a whole-number revenue).
    """
    parsed = _fields(df, line_col, CTRL_A)
    out = parsed.select(
        *df.columns,
        field("_parts", 0).alias("product"),
        field("_parts", 1).alias("category"),
        whole_number(field("_parts", 2)).alias("revenue"),
        F.size("_parts").alias("_n"),
    )
    return out.withColumn(
        "valid", (F.col("_n") >= 3) & F.col("revenue").isNotNull()
    ).drop("_n")


FEED_FIELDS = ["a_date", "ts_ms", "userid", "pageid", "section", "action"]


def _nullable_id(text: Column) -> tuple[Column, Column]:
    """(value, ok) for an id field that is a whole number or the text ``null``."""
    value = whole_number(text)
    ok = (text == F.lit("null")) | value.isNotNull()
    return value, ok


def parse_feed_records(df: DataFrame, value_col: str = "value") -> DataFrame:
    """News topic records: ``date ts_ms userid pageid section action`` in UTF-8.

    Adds ``line`` (decoded text), the six typed fields, ``valid`` and
    ``reason`` (null for valid records; otherwise why the record was set
    aside).  ``userid`` and ``pageid`` accept the text ``null`` as NULL;
    ``section`` maps ``null`` to NULL too.
    """
    with_line = _fields(df.withColumn("line", utf8_text(F.col(value_col))), "line", SPACE)
    user_text, page_text = field("_parts", 2), field("_parts", 3)
    userid, user_ok = _nullable_id(user_text)
    pageid, page_ok = _nullable_id(page_text)
    ts_ms = whole_number(field("_parts", 1))
    out = with_line.select(
        *df.columns,
        "line",
        field("_parts", 0).alias("a_date"),
        ts_ms.alias("ts_ms"),
        userid.alias("userid"),
        pageid.alias("pageid"),
        null_token(field("_parts", 4)).alias("section"),
        field("_parts", 5).alias("action"),
        F.when(F.col(value_col).isNull(), "null value")
        .when(F.col("line").isNull(), "not utf-8")
        .when(F.size("_parts") < 6, "too few fields")
        .when(ts_ms.isNull(), "bad ts_ms")
        .when(~user_ok, "bad userid")
        .when(~page_ok, "bad pageid")
        .alias("reason"),
    )
    return out.withColumn("valid", F.col("reason").isNull())
