"""What JSON texts of unknown structure contain: every field with its types and counts."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

# Different (path, type) pairs that a task counts before it passes them on.
PAIRS_HELD = 100_000

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
          int: "integer", float: "number"}


def _members(pairs: list[tuple[str, object]]) -> dict[str, object]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("an object repeats a key")
    return members


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are told apart by how they are written, their values don't matter.
_DECODER = json.JSONDecoder(object_pairs_hook=_members, parse_constant=_no_number,
                            parse_int=lambda _: 0, parse_float=lambda _: 0.0)


def fields_of(text: str | None) -> set[tuple[str, str]]:
    """The different ``(path, type)`` in one JSON text, ``("$", "invalid")`` if it isn't one."""
    try:
        left = [("$", _DECODER.decode(text))] if text else []
    except (ValueError, RecursionError):
        left = []
    found = set()
    while left:
        path, value = left.pop()
        found.add((path, _KINDS[type(value)]))
        if isinstance(value, dict):
            left.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            left.extend((f"{path}[*]", element) for element in value)
    return found or {("$", "invalid")}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        # A key may hold half a surrogate pair, which no text column can.
        paths = [path.encode("utf-16", "surrogatepass").decode("utf-16", "replace") for path, _ in counts]
        return pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array([kind for _, kind in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], ["path", "type", "records"])

    counts: Counter[tuple[str, str]] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(fields_of(text.as_py()))
            if len(counts) >= PAIRS_HELD:
                yield rows()
                counts.clear()
    yield rows()


def json_fields(texts: DataFrame, text_col: str = "value") -> DataFrame:
    """Every place in the JSON texts with the types found there: ``(path, type, records)``.

    ``$`` is the whole text, ``.key`` a member of an object and ``[*]`` any element
    of an array.  ``records`` counts the rows with such a value at that place, each
    row once.  Rows that hold no JSON text (null, cut off, an object with a repeated
    key, or nested deeper than Python's decoder follows) count as ``$`` ``invalid``.
    Each task counts its own texts, so only different places are shuffled.
    """
    counted = texts.select(text_col).mapInArrow(_counted, "path string, type string, records long")
    return counted.groupBy("path", "type").agg(F.sum("records").alias("records"))


def student_json_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of the students' JSON records, to declare a schema for them."""
    return json_fields(read_table(spark, tables_dir, "student_json"))


# ---------------------------------------------------------------- SQL statements

# For texts whose inner objects don't repeat keys.
STUDENT_JSON_FIELDS_SQL = """
WITH RECURSIVE parsed AS (
  SELECT row_number() OVER () AS id, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS value
  FROM student_json
), texts AS (
  SELECT id, value, value IS NOT NULL AND (json_type(value) <> 'OBJECT'
         OR len(json_keys(value)) = len(list_distinct(json_keys(value)))) AS ok
  FROM parsed
), places AS (
  SELECT id, '$' AS path, value FROM texts WHERE ok
  UNION ALL (
    SELECT id, path || '.' || key, json_extract(value, '$."' || key || '"')
    FROM (SELECT id, path, value, unnest(json_keys(value)) AS key FROM places WHERE json_type(value) = 'OBJECT') AS m
    UNION ALL
    SELECT id, path || '[*]', unnest(json_extract(value, '$[*]')) FROM places WHERE json_type(value) = 'ARRAY'
  )
), kinds AS (
  SELECT id, path, json_type(value) AS kind FROM places
  UNION ALL SELECT id, '$', 'invalid' FROM texts WHERE NOT ok
)
SELECT path, CASE WHEN kind IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer' WHEN kind = 'DOUBLE' THEN 'number'
                  WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS type, count(DISTINCT id) AS records
FROM kinds GROUP BY ALL
"""
