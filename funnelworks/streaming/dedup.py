"""Deduplicate app events and route those outside the allowed delay to a side table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.times import WEEK, day_of, seconds
from funnelworks.operators.differences import find_new_rows
from funnelworks.plans.events import EVENT_DEDUP_KEY
from funnelworks.sources.schemas import APP_EVENTS
from funnelworks.sources.store import Transaction, Snapshot, get_partition_values
from funnelworks.streaming.job import StreamJob

EVENTS = "events"
UNTIMELY_EVENTS = "untimely_events"

MAX_DELAY_SECONDS = WEEK


def is_within_max_delay() -> Column:
    delay = F.col("event_receive_datetime") - F.col("event_datetime")
    return F.coalesce(
        delay.between(seconds(0), seconds(MAX_DELAY_SECONDS)), F.lit(False)
    )


class EventDedup(StreamJob):
    """Deduplicates each batch against the stored events in the same date partitions.

    A watermark would make lateness depend on arrival order, and one bad device clock could advance it
    by a year; without a watermark, state would grow unbounded. The stored table already records every
    accepted event, and on-time rows from a live feed only need its last week of partitions.
    """

    feeds = (APP_EVENTS,)

    def stream(self) -> DataFrame:
        return self.funnel.tables[APP_EVENTS]

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        on_time = batch.filter(is_within_max_delay()).select(
            *EVENT_DEDUP_KEY, day_of("event_datetime").alias("date")
        )
        if txn.has(EVENTS):
            new_events = find_new_rows(
                on_time, txn.read(EVENTS, get_partition_values(on_time, "date"))
            )
        else:
            new_events = on_time.distinct()
        txn.append(EVENTS, new_events, split_by="date")
        txn.merge_crowded(EVENTS)
        txn.append(UNTIMELY_EVENTS, batch.filter(~is_within_max_delay()))

    @staticmethod
    def result(store: Snapshot) -> DataFrame:
        return store.read(EVENTS).select(*EVENT_DEDUP_KEY)


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return deduplicated events received within a week of their event time. Other events go to a side table."""
    return EventDedup.replay(spark, data_dir, calendar, store_dir)
