"""SQL expressions over multiple columns or literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def with_null_flags(columns: Iterable[str]) -> str:
    """Build a column list with each column preceded by its null flag.

    In a struct, this sorts nulls last. In a hash, it distinguishes (null, 'a') from ('a', null).
    """
    return ", ".join(f"isnull({column}), {column}" for column in columns)


def unpivot_columns(columns: Iterable[str], name_column: str, value_column: str) -> str:
    """Build a `stack` expression that unpivots each column into a (name, value) row."""
    pairs = [f"'{column}', {column}" for column in columns]
    return f"stack({len(pairs)}, {', '.join(pairs)}) AS ({name_column}, {value_column})"


def map_lookup(mapping: Mapping[str, float], column: str) -> str:
    """Look up `column` in `mapping`, or return null. Keys are hex-encoded, so they need no escaping."""
    entries = ", ".join(
        f"string(X'{key.encode().hex()}'), {value!r}D" for key, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {column})" if entries else "double(NULL)"
