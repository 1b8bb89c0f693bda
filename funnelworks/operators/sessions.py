"""Sessionize events or time intervals using an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.numbers import sums
from funnelworks.functions.times import seconds, time_bucket


def merge_sessions(
    intervals_df: DataFrame, key: str, gap_seconds: int, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most `gap_seconds` apart, summing their `count_cols`.

    An interval has a session_start and a session_end, which are equal for a single event. The
    output has the same schema, so stored sessions can be merged with new events.

    Intervals that start in the same time bucket of `gap_seconds` always share a session, so they are
    pre-aggregated before any shuffle. The window then sees at most one row per bucket, even for a hot key.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *sums(*count_cols),
    ]
    key_window = Window.partitionBy(key).orderBy("_slot")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(
            key, time_bucket("session_start", gap_seconds).alias("_slot")
        )
        .agg(*agg_exprs)
        .withColumn(
            "_after_gap",
            F.col("session_start") - max_previous_end > seconds(gap_seconds),
        )
        .withColumn(
            "_session",
            F.count_if("_after_gap").over(
                key_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
