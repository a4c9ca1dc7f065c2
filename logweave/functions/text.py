"""Text column expressions.

Log lines arrive as delimited text.  The jobs cut them the way Java's
``String.split`` does, which is what the original log producers and consumers
assume: every delimiter separates two fields, empty fields at the start or in
the middle are kept, empty fields at the end are dropped, an empty line is a
single empty field and a line made only of delimiters has no fields at all.
Spark's ``split`` keeps trailing empty fields, so :func:`java_split` strips the
trailing delimiters first and handles the two special lines explicitly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: an optional sign followed by ASCII decimal digits only, up to
# the very end ("$" would also match before a final line break).
WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, delimiter: str) -> Column:
    """Split ``text`` at every occurrence of the literal ``delimiter``.

    Returns ``array<string>`` with Java ``String.split`` semantics: trailing
    empty fields dropped, leading and inner empty fields kept, ``""`` gives
    ``[""]`` and a line of delimiters only gives ``[]``.  A null line gives
    null.
    """
    if not delimiter:
        raise ValueError("delimiter must be non-empty")
    s = _col(text)
    quoted = re.escape(delimiter)
    if len(delimiter) == 1:
        # Dropping trailing delimiters is a plain right-trim of that character.
        stripped = F.rtrim(s, F.lit(delimiter))
    else:
        # \z is the absolute end of the text; "$" would also match before a
        # final line break and strip delimiters that are not trailing.
        stripped = F.regexp_replace(s, f"(?:{quoted})+\\z", "")
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def field(parts: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) element of a split array, null when absent."""
    return F.get(_col(parts), index)


def whole_number(text: Column | str) -> Column:
    """Parse a strict whole number into ``bigint``.

    Only an optional sign and ASCII digits are accepted (no spaces, no decimal
    point, no exponent, not empty).  Values that do not fit in 64 bits, and
    anything else, give null instead of failing the job.
    """
    s = _col(text)
    return F.when(s.rlike(WHOLE_NUMBER_PATTERN), s.try_cast("bigint"))


def null_token(text: Column | str, token: str = "null") -> Column:
    """Turn the placeholder text ``token`` (``"null"`` by default) into NULL."""
    s = _col(text)
    return F.when(s != F.lit(token), s)


def utf8_text(data: Column | str) -> Column:
    """Decode a binary column as UTF-8; null for null or invalid byte sequences."""
    as_text = _col(data).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)
