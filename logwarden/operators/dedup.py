"""Removing landed copies.

Queue landings are at-least-once: the same message (topic, partition, offset)
can be written twice.  A position names one message, so keeping one row per
position is exact.  ``dropDuplicates`` becomes a hash aggregate with a map-side
partial step: copies inside one input split collapse before the shuffle, and
the shuffle is keyed on the position, which later joins on the position reuse.
Positions are unique keys, so this shuffle has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwarden.schemas import POSITION


def once_per_position(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per position (default ``kafka_partition, kafka_offset``)."""
    return df.dropDuplicates(keys or POSITION)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows repeated in every column (e.g. repeated commit records)."""
    return df.dropDuplicates()
