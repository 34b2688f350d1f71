"""Gap-based sessionization that avoids sorting each key's events.

Events are bucketed into time slots as wide as the gap. Events in one slot always share a session,
so only the slots' first and last timestamps are sorted. The time range bounds the slots per key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import time_bucket


def with_time_slot(events: DataFrame, time_col: str, gap: timedelta) -> DataFrame:
    """Add a `slot` column with each event's time bucket of width `gap`."""
    return events.withColumn("slot", time_bucket(F.col(time_col), gap))


def sessionize_slots(
    slotted_events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Return one row per key and non-empty slot, with its `aggregates` and `session` ID.

    A session's ID is its first slot. Events exactly `gap` apart are in the same session.
    """
    slots = slotted_events.groupBy(*keys, "slot").agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        *aggregates
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    within_gap = F.col("first_time") - F.lag("last_time").over(window) <= F.lit(gap)
    with_starts = slots.withColumn(
        "session", F.when(within_gap, None).otherwise(F.col("slot"))
    )
    return with_starts.withColumn("session", F.max("session").over(window))
