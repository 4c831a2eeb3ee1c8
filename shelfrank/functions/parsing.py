"""Strict parsers for string fields. Each returns null for invalid input.

Spark's casts are too lenient for ingestion: they accept '1.5' as a number, 'y' as a boolean and a bare
year as a timestamp. The format is therefore validated with a regex before casting.
"""

from __future__ import annotations

TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?"
FLAG_PATTERN = r"(?i)true|false"
INTEGER_PATTERN = r"-?\d{1,18}"


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces from `text`, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def parse_time(text: str) -> str:
    """Parse a valid UTC timestamp formatted like `2025-03-09 14:05:00`, with an optional ` UTC` suffix."""
    cast_expr = f"try_cast(concat(left({text}, 19), 'Z') AS timestamp_ltz)"
    return _convert_if_matches(text, TIME_PATTERN, cast_expr)


def parse_flag(text: str) -> str:
    """Parse `true` or `false` (case-insensitive) as a boolean."""
    return _convert_if_matches(text, FLAG_PATTERN, f"try_cast({text} AS boolean)")


def parse_integer(text: str) -> str:
    """Parse a bigint of up to 18 digits with an optional minus sign."""
    return _convert_if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS bigint)")


def _convert_if_matches(text: str, pattern: str, cast_expr: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A(?:{pattern})\z' THEN {cast_expr} END"
