"""Streaming click counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.sources.keyed import KeyedTable
from funnelworks.sources.schemas import TRACKER_CLICKS
from funnelworks.sources.store import Transaction, Snapshot
from funnelworks.streaming.job import StreamJob
from funnelworks.terms import CHANNEL_DAY_KEY

DAILY_CLICKS = KeyedTable("daily_clicks", key=CHANNEL_DAY_KEY)


class DailyClicks(StreamJob):
    """Aggregates clicks per day and channel and upserts the updated groups into the store."""

    feeds = (TRACKER_CLICKS,)
    output_mode = "update"

    def stream(self) -> DataFrame:
        return self.funnel.clicks.groupBy(*CHANNEL_DAY_KEY).agg(
            F.count("*").alias("clicks"), F.max("click_datetime").alias("last_click")
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        DAILY_CLICKS.upsert(txn, batch)

    @staticmethod
    def result(store: Snapshot) -> DataFrame:
        return DAILY_CLICKS.read(store)


def stream_daily_clicks(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return clicks per day, source and platform from the click feed. Late clicks count toward their event date."""
    return DailyClicks.replay(spark, data_dir, calendar, store_dir)
