"""Time rules: local calendar bounds, wall clocks, epoch conversions, buckets.

Instants are ``TimestampType`` in a UTC session; local wall clocks are
``TimestampNTZType``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def local_midnight_utc(day, timezone: str = "UTC") -> Column:
    """The UTC instant of 00:00 on ``day`` in ``timezone`` (a constant, folded by Catalyst)."""
    wall = F.lit(f"{as_date(day).isoformat()} 00:00:00").cast("timestamp")
    return F.to_utc_timestamp(wall, timezone)


def local_day_bounds(start_date, end_date, timezone: str = "UTC") -> tuple[Column, Column]:
    """Half-open ``[start 00:00, end+1 00:00)`` bounds in ``timezone``, as UTC instants."""
    end_next = as_date(end_date) + dt.timedelta(days=1)
    return local_midnight_utc(start_date, timezone), local_midnight_utc(end_next, timezone)


def wall_clock(c, timezone: str) -> Column:
    """Wall-clock time of a UTC instant in ``timezone``, as ``timestamp_ntz``."""
    return F.from_utc_timestamp(_col(c), timezone).cast("timestamp_ntz")


def wall_clock_to_utc(c, timezone: str) -> Column:
    """UTC instant of a wall-clock time read in ``timezone``.

    An ambiguous time takes daylight time and a time in the spring-forward
    gap moves forward by the gap, as ``java.time`` resolves them.
    """
    return F.to_utc_timestamp(_col(c).cast("timestamp"), timezone)


def epoch_millis_to_ts(c) -> Column:
    return F.timestamp_millis(_col(c))


def epoch_nanos_to_second(c) -> Column:
    """Whole UTC second of an epoch-nanosecond count, rounded down (integer division)."""
    return F.timestamp_seconds(F.floor(_col(c).cast("decimal(20,0)") / F.lit(1_000_000_000)).cast("long"))


def time_bucket(c, width_seconds: int) -> Column:
    """Number of the UTC-aligned bucket of ``width_seconds`` holding an instant."""
    return F.floor(F.unix_seconds(_col(c)) / F.lit(int(width_seconds))).cast("long")


def utc_date(c) -> Column:
    return F.to_date(_col(c))
