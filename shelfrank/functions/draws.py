"""Deterministic, hash-based random numbers.

Each value is a hash of a seed, a salt and some columns. It does not depend on partitioning or row
order, so task retries produce the same values, and different salts give independent values.
"""

from __future__ import annotations

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *columns: str) -> str:
    """Return a random bigint. The hash skips null columns; add `isnull(column)` where that matters."""
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(columns)})"


def uniform(seed: int, salt: str, *columns: str) -> str:
    """Return a uniform random double in the open interval (0, 1)."""
    return f"((shiftrightunsigned({random_bits(seed, salt, *columns)}, 12) + 0.5D) / {2**52}D)"


def random_int(bound: int | str, seed: int, salt: str, *columns: str) -> str:
    """Return a random bigint in `[0, bound)`."""
    return f"pmod({random_bits(seed, salt, *columns)}, {bound})"


def sample_distinct_ints(
    bound: str, count: int, seed: int, salt: str, *columns: str
) -> str:
    """Sample an array of `min(count, bound)` distinct bigints from `[0, bound)`. `bound` must be positive.

    Uses Floyd's sampling algorithm: every subset is equally likely, and it takes `count` steps.
    """
    draw = random_int("top + 1", seed, salt, *columns, "top")
    return f"""aggregate(
        sequence(greatest({bound} - {int(count)}, 0L), {bound} - 1L),
        CAST(array() AS array<bigint>),
        (drawn, top) -> array_append(drawn, if(array_contains(drawn, {draw}), top, {draw})))"""
