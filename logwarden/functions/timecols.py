"""Time columns computed from epoch arithmetic, independent of the session time zone.

Log times are epoch milliseconds; broker and publish times are Spark TIMESTAMPs
(instants).  Dates and windows are UTC, so they are derived from epoch numbers
rather than from session-zone calendar functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Largest epoch millisecond that still fits a microsecond TIMESTAMP.
_MAX_TS_MS = 9_223_372_036_854_775


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (sub-millisecond part dropped)."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def difference_ms(a: Column, b: Column) -> Column:
    """``a - b``, or the largest or smallest bigint where the difference doesn't fit."""
    return F.coalesce(F.try_subtract(a, b), F.when(b < 0, F.lit(2**63 - 1)).when(b >= 0, F.lit(-(2**63))))


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Epoch milliseconds floored to a multiple of ``width_ms`` (UTC-aligned); null below the smallest bigint."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(width_ms)))


def ms_to_timestamp(ms: Column) -> Column:
    """TIMESTAMP of epoch milliseconds; null when outside the TIMESTAMP range."""
    return F.when(ms.between(-_MAX_TS_MS, _MAX_TS_MS), F.timestamp_millis(ms))


def window_start_ms(ms: Column, width_ms: int) -> Column:
    """Start of the UTC-aligned tumbling window of ``width_ms`` holding ``ms``, as a TIMESTAMP."""
    return ms_to_timestamp(floor_ms(ms, width_ms))
