"""Typing JSON text records by field name, with exact JSON type checks.

Each text is parsed once into a VARIANT (``try_parse_json``: NULL for text
that is not JSON).  A column is filled only when the key exists and holds
the declared JSON type -- an integer for integer columns, a string for text
columns -- so ``"88"`` given as text or ``88.5`` never becomes a score.
Keys are bound by name, so key order and surrounding spaces do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON value kinds reported for a VARIANT value, by Spark type.
_INTEGRAL = "BIGINT"
_TEXT = "STRING"


def parsed(text: Column | str) -> Column:
    """VARIANT of the JSON text, NULL when it is not valid JSON."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """True when the object has ``key``, even with a JSON null value."""
    return F.variant_get(v, f"$.{key}", "variant").isNotNull()


def typed_field(v: Column, key: str, spark_type: str) -> Column:
    """The value of ``key`` as ``spark_type``, or NULL if missing or mistyped.

    Integer types accept JSON integers only (and NULL when out of range);
    ``string`` accepts JSON strings only.
    """
    value = F.variant_get(v, f"$.{key}", "variant")
    kind = F.schema_of_variant(value)
    if spark_type in ("int", "bigint", "long", "smallint", "tinyint"):
        return F.when(kind == F.lit(_INTEGRAL), F.try_variant_get(v, f"$.{key}", spark_type))
    if spark_type == "string":
        return F.when(kind == F.lit(_TEXT), F.try_variant_get(v, f"$.{key}", "string"))
    return F.try_variant_get(v, f"$.{key}", spark_type)


def typed_records(
    df: DataFrame,
    text_col: str,
    fields: Sequence[tuple[str, str]],
    where: Column | None = None,
) -> DataFrame:
    """Rows of JSON objects typed as ``fields`` ``[(name, spark_type), ...]``.

    Text that is not a JSON object gives no row; ``where`` (built on the
    column ``_v``, the parsed VARIANT) narrows the records further.
    """
    with_v = df.select(parsed(text_col).alias("_v"))
    objects = with_v.where(is_object(F.col("_v")))
    if where is not None:
        objects = objects.where(where)
    return objects.select(*[typed_field(F.col("_v"), n, t).alias(n) for n, t in fields])
