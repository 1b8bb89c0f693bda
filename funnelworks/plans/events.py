"""Deduplication and row IDs for the app event log, which has no primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.terms import DEVICE

# Rows that match on these columns are duplicates, regardless of when they were received.
EVENT_DEDUP_KEY = (
    DEVICE,
    "event_timestamp",
    "event_datetime",
    "event_name",
    "event_json",
)


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Return one row per event, with its occurrence count and earliest receive time."""
    return events_df.groupBy(*EVENT_DEDUP_KEY).agg(
        F.count("*").alias("copies"),
        F.min("event_receive_datetime").alias("first_received"),
    )


def with_row_ids(events_df: DataFrame) -> DataFrame:
    """Prepend a unique row_id column without a shuffle.

    An ID encodes the row's partition and its offset within it. Apply this directly to a file scan, where a
    retried task reads the same rows in the same order and so assigns the same IDs.
    """
    return events_df.select(F.monotonically_increasing_id().alias("row_id"), "*")
