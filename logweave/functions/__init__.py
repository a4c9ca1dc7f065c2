"""Column expressions shared by the parsers and jobs."""

from logweave.functions.text import (
    field,
    java_split,
    null_token,
    utf8_text,
    whole_number,
)
from logweave.functions.dates import previous_day

__all__ = [
    "field",
    "java_split",
    "null_token",
    "previous_day",
    "utf8_text",
    "whole_number",
]
