"""Property tests: column functions against plain-Python statements of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.functions import java_split, whole_number


def split_like_java(text: str | None, delimiter: str) -> list[str] | None:
    """Java String.split(delimiter) for a literal delimiter, written out by hand."""
    if text is None:
        return None
    if text == "":
        return [""]
    fields = text.split(delimiter)
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def whole_number_rule(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


LINES = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab ,\t\x01é\n")), max_size=12)),
    min_size=1, max_size=40,
)
NUMBERS = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet=st.sampled_from(list("0123456789+- .e")), max_size=22),
        st.integers(min_value=-(2**64), max_value=2**64).map(str),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(lines=LINES, delimiter=st.sampled_from([",", " ", "\t", "\x01", "ab"]))
def test_java_split_matches_rule(spark, lines, delimiter):
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    got = [r[0] for r in df.select(java_split("s", delimiter)).collect()]
    assert got == [split_like_java(x, delimiter) for x in lines]


@settings(max_examples=15, deadline=None)
@given(values=NUMBERS)
def test_whole_number_matches_rule(spark, values):
    df = spark.createDataFrame([(x,) for x in values], "s string")
    got = [r[0] for r in df.select(whole_number("s")).collect()]
    assert got == [whole_number_rule(x) for x in values]
