"""Orderings shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_rating_key() -> Column:
    """Sort key that picks a user's current rating of an item: the greatest
    rated_at (a missing rated_at is the oldest), then the greatest loaded_at,
    then the greatest rating. Compare with ``max``."""
    return F.struct(
        F.col("rated_at").isNotNull().alias("has_time"),
        F.col("rated_at").alias("rated_at"),
        F.col("loaded_at").alias("loaded_at"),
        F.col("rating").alias("rating"),
    )


def utc_day(ts: Column) -> Column:
    """The calendar date of a timestamp stored as UTC wall-clock time
    (``timestamp_ntz``), independent of the session time zone."""
    return F.to_date(ts.cast("timestamp_ntz"))


def micros_between(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def from_epoch_seconds(seconds: Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of a count of seconds since 1970."""
    return F.timestamp_add("SECOND", seconds, F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")))
