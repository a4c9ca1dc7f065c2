"""SQL fragments used by the plain-SQL statements of the jobs.

The statements are written in DuckDB's dialect.  :func:`split_fields`
states the field-splitting rule (every delimiter separates, trailing empty
fields dropped, an empty line is one empty field, a line of delimiters has
none) and :func:`whole_number` the strict number rule.
"""

from __future__ import annotations


def split_fields(expr: str, delimiter_sql: str, delimiter_regex: str) -> str:
    stripped = f"regexp_replace({expr}, '({delimiter_regex})+$', '')"
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL "
        f"WHEN {expr} = '' THEN [''] "
        f"WHEN {stripped} = '' THEN CAST([] AS VARCHAR[]) "
        f"ELSE string_split({stripped}, {delimiter_sql}) END)"
    )


def whole_number(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({expr} AS BIGINT) END)"
    )


def tab_fields(expr: str) -> str:
    return split_fields(expr, "chr(9)", "\\t")


def space_fields(expr: str) -> str:
    return split_fields(expr, "' '", " ")


def comma_fields(expr: str) -> str:
    return split_fields(expr, "','", ",")


def ctrl_a_fields(expr: str) -> str:
    return split_fields(expr, "chr(1)", "\\x01")
