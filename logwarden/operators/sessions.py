"""Sessions: a key's events with no more than a given silence between neighbours.

Time is cut into slices no wider than that silence, so all events of one key
and slice belong together.  Only the slices are then put in order per key, never
the events, so a key that sends a third of all events is no problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def slices_with_session(slices: DataFrame, key: str, gap_us: int) -> DataFrame:
    """Add ``session``, the time at which the session of each slice started.

    ``slices`` has ``key``, ``slice`` (its number) and the ``first`` and ``last``
    event time in it, in microseconds.
    """
    in_order = Window.partitionBy(key).orderBy("slice")
    silence = F.col("first") - F.lag("last").over(in_order)
    start = F.when(silence.isNull() | (silence > gap_us), F.col("first"))
    return slices.withColumn("_start", start).withColumn("session", F.last("_start", True).over(in_order)).drop("_start")


def with_session(events: DataFrame, key: str, time: str, gap_us: int) -> DataFrame:
    """Add ``session`` (the start of the session, in microseconds) to events; null where the key is null."""
    at = F.unix_micros(time)
    events = events.withColumn("slice", F.floor(at / F.lit(gap_us)))
    slices = events.filter(F.col(key).isNotNull()).groupBy(key, "slice").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    found = slices_with_session(slices, key, gap_us).select(key, "slice", "session")
    return events.join(found, [key, "slice"], "left").drop("slice")
