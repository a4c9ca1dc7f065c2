"""File sources and sinks: text lines, JSON lines, Parquet, typed records.

Thin, explicit wrappers where the job needs a rule on top of Spark's
reader or writer: a declared schema instead of inference, a fixed write
mode, or columns bound by name.
"""

from __future__ import annotations

import dataclasses
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_PY_TYPES: dict[type, DataType] = {
    int: LongType(),
    str: StringType(),
    float: DoubleType(),
    bool: BooleanType(),
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines files; with ``schema`` no inference pass is made over the data."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def parse_json_strings(df: DataFrame, column: str, schema: StructType | str) -> DataFrame:
    """Expand a column of JSON text into typed columns (NULLs for bad text)."""
    return df.select(F.from_json(F.col(column), schema).alias("_j")).select("_j.*")


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Give positional columns the names and types of ``schema``.

    Column ``i`` of ``df`` becomes field ``i`` of ``schema``, cast to its
    type (a value that cannot be cast fails the job, as a bad record should).
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError("fewer columns than schema fields")
    return df.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
    )


def dataclass_schema(cls: type, int_type: DataType = IntegerType()) -> StructType:
    """``StructType`` of a dataclass, fields in declared order.

    ``int`` fields map to ``int_type`` (32-bit by default, as record beans
    declare), ``str`` to string, ``float`` to double, ``bool`` to boolean;
    ``Optional[...]`` fields are nullable.
    """
    fields = []
    hints = typing.get_type_hints(cls)
    for f in dataclasses.fields(cls):
        hint = hints[f.name]
        args = [a for a in typing.get_args(hint) if a is not type(None)]
        base = args[0] if args else hint
        spark_type = int_type if base is int else _PY_TYPES[base]
        fields.append(StructField(f.name, spark_type, True))
    return StructType(fields)


def typed_rows(df: DataFrame, cls: type) -> DataFrame:
    """Columns of ``df`` bound by *name* to the dataclass fields, in declared order."""
    schema = dataclass_schema(cls)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_text_lines(df: DataFrame, path: str, column: str | None = None) -> None:
    """One text line per row (the single column, cast to text) in a new folder."""
    col = column or df.columns[0]
    df.select(F.col(col).cast("string").alias("value")).write.mode("errorifexists").text(path)


def write_parquet(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                  partition_by: Sequence[str] | None = None) -> None:
    """Project ``columns`` and write Parquet to a new folder."""
    out = df.select(*columns) if columns else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def convert_append(df: DataFrame, path: str, fmt: str = "json",
                   columns: Sequence[str] | None = None) -> None:
    """Project ``columns`` and append them to ``path`` in format ``fmt``.

    Append never replaces earlier files, so running twice doubles the rows.
    """
    out = df.select(*columns) if columns else df
    out.write.format(fmt).mode("append").save(path)
