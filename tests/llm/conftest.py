"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir

# Names that operators use for columns of their own.
CLASHING = ["id", "row", "digest", "bits", "component", "score", "size", "position", "terms", "words"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)


def documents(spark, rows):
    """Documents from (doc_id, text, lang, source) tuples, with extra columns of clashing names."""
    full = [(*r, *["x"] * len(CLASHING)) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="session")
def corpus() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null, empty, blank, repeated and very long texts; null and repeated ids."""
    return [
        (1, "One two three four five six.", "en", "a"),
        (1, "One two three four five six.", "en", "a"),
        (2, "ONE TWO three four five six.", "en", None),
        (3, None, None, "b"),
        (4, "", "en", "b"),
        (5, " \t\n ", "en", "b"),
        (None, "Ein kurzer Satz über Äpfel.", "de", "b"),
        (None, None, None, None),
        (6, "Ein kurzer Satz über äpfel.", "de", "c"),
        (7, "word " * 60_000, "en", "c"),
        (8, "12345 !!! 678", None, "c"),
    ]
