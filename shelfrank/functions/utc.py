"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_literal(dt: datetime) -> str:
    """Format `dt` as a SQL timestamp literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return f"TIMESTAMP '{dt.isoformat()}'"


def to_utc_ntz(timestamp: str) -> str:
    """Convert `timestamp` to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    since_epoch = f"INTERVAL '0.000001' SECOND * unix_micros({timestamp})"
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch})"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of `timestamp`."""
    return f"date({to_utc_ntz(timestamp)})"


def start_of_day(date: str) -> str:
    """Return the timestamp for 00:00 UTC on `date`."""
    return f"timestamp_micros(unix_date({date}) * {MICROS_PER_DAY})"
