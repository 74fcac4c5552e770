"""Durations, windows and the report's rounding rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounded toward minus infinity, exact for longs."""
    return (a - F.pmod(a, F.lit(b))) / F.lit(b)


def duration_seconds(start_ts: Column, end_ts: Column) -> Column:
    """Whole seconds from start to end, rounded down: 1.2 s -> 1, -0.5 s -> -1."""
    diff = F.unix_micros(end_ts) - F.unix_micros(start_ts)
    return floor_div(diff, MICROS_PER_SECOND).cast("long")


def round_two_places(x: Column) -> Column:
    """Round a double to two places with ties toward +infinity, in binary arithmetic.

    ``floor(x * 100 + 0.5) / 100``: 41/40 gives 1.02 and -1/8 gives -0.12,
    which differ from both ``round`` and ``bround``.
    """
    return F.floor(x * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)


def average_duration(total_seconds: Column, count: Column) -> Column:
    """Rounded mean duration; 0.0 for an empty group."""
    mean = F.try_divide(total_seconds.cast("double"), count.cast("double"))
    return F.coalesce(round_two_places(mean), F.lit(0.0))


def window_start(ts: Column, size_seconds: int = 60) -> Column:
    """Start of the epoch-aligned tumbling window containing ``ts``.

    Windows include their start and exclude their end.
    """
    size = size_seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def minute_of(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts)
