"""Interval operators: attributing events to validity intervals and counting overlaps.

`attribute_to_intervals` is an as-of join: each event row joins the interval
rows of its key (an equi-join, so it is hashed or broadcast, never a
nested loop over all pairs) and keeps the one whose [start, end) holds the
event time, chosen by a tie-break when several do.  `overlapping_pairs`
counts intersecting interval pairs per key with a sweep over start and end
events, never emitting the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attribute_to_intervals(
    events: DataFrame,
    intervals: DataFrame,
    event_key: str,
    interval_key: str,
    event_time: str,
    start: str,
    end: str,
    event_id: Sequence[str],
    pick: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Left as-of join: each event with `carry` columns of the matching interval (NULL when none).

    Several matching intervals are reduced per event by `max_by(..., pick)`;
    an event has one row per `event_id`, so the reduction groups by a unique
    key and cannot be skewed, and the event's own columns ride along.
    """
    iv = intervals.select(
        F.col(interval_key).alias("_ikey"), F.col(start).alias("_start"), F.col(end).alias("_end"),
        *[F.col(c).alias(f"_c_{c}") for c in carry], pick.alias("_pick"),
    )
    holds = (
        (events[event_key] == iv["_ikey"])
        & (iv["_start"] <= events[event_time])
        & (iv["_end"].isNull() | (events[event_time] < iv["_end"]))
    )
    joined = events.join(iv, holds, "left")
    rest = [c for c in events.columns if c not in event_id]
    best = joined.groupBy(*event_id).agg(
        *[F.first(c).alias(c) for c in rest],
        F.max_by(F.struct(*[F.col(f"_c_{c}").alias(c) for c in carry]), F.col("_pick")).alias("_best"),
    )
    return best.select(*events.columns, *[F.col(f"_best.{c}").alias(c) for c in carry])


def overlapping_pairs(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per key, the number of interval pairs whose [start, end) intersect (NULL end is open).

    Each non-empty interval emits a start event (+1) and, unless open, an end
    event (-1).  Sorting a key's events by time, with ends before starts at
    equal times because intervals are half-open, the running count before a
    start is the number of earlier intervals it overlaps; summing it over the
    starts gives the pairs.
    """
    valid = intervals.where(F.col(end).isNull() | (F.col(end) > F.col(start)))
    starts = valid.select(F.col(key).alias("_k"), F.col(start).alias("_t"), F.lit(1).alias("_kind"))
    ends = valid.where(F.col(end).isNotNull()).select(
        F.col(key).alias("_k"), F.col(end).alias("_t"), F.lit(0).alias("_kind"))
    events = starts.unionByName(ends).withColumn("_delta", F.when(F.col("_kind") == 1, 1).otherwise(-1))
    w = Window.partitionBy("_k").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    active = events.withColumn("_active", F.coalesce(F.sum("_delta").over(w), F.lit(0)))
    return active.where(F.col("_kind") == 1).groupBy(F.col("_k").alias(key)).agg(
        F.sum("_active").cast("bigint").alias("overlaps"))
