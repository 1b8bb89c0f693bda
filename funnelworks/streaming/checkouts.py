"""Streaming detection of abandoned checkouts, used as a retargeting audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import sums
from funnelworks.functions.times import day_of_bucket, seconds, time_bucket
from funnelworks.operators.skew import materialize_keys
from funnelworks.scratch import materialize
from funnelworks.sources.keyed import KeyedTable
from funnelworks.sources.schemas import APP_EVENTS
from funnelworks.sources.store import Transaction, Snapshot, get_partition_values
from funnelworks.streaming.job import StreamJob
from funnelworks.terms import CHECKOUT_EVENT, DEVICE

GRACE_SECONDS = 1800

DEVICE_SLOT_KEY = (DEVICE, "slot")
ABANDONED_CHECKOUTS = KeyedTable(
    "abandoned_checkouts", key=(*DEVICE_SLOT_KEY, "day", "checkout_at"), split_by="day"
)
BOOKING_SLOTS = "booking_slots"


class AbandonedCheckouts(StreamJob):
    """Marks a checkout as abandoned immediately and retracts it once a booking matches, in either arrival order.

    Time is bucketed into slots the length of the grace period. A checkout is converted if and only if
    the last booking in its own slot, or the first in the next, falls within its grace period. Only two
    booking timestamps are therefore needed per device and slot, which avoids a many-to-many join.
    Both tables are partitioned by day, and each batch reads only the affected partitions.
    """

    feeds = (APP_EVENTS,)

    def stream(self) -> DataFrame:
        event_names = CHECKOUT_EVENT, *self.funnel.business.booking_event
        return (
            self.funnel.usable(APP_EVENTS)
            .filter(F.col(DEVICE).isNotNull() & F.col("event_name").isin(*event_names))
            .select(
                DEVICE,
                time_bucket("event_datetime", GRACE_SECONDS).alias("slot"),
                "event_datetime",
                "event_name",
            )
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        batch = materialize(batch, "checkout-events")
        is_booking = self.funnel.business.is_booking()
        new_bookings = _build_booking_slots(batch.filter(is_booking))
        checkouts = _add_day_column(batch.filter(~is_booking)).selectExpr(
            *DEVICE_SLOT_KEY,
            "day",
            "event_datetime AS checkout_at",
            "1L AS checkout_rows",
        )
        txn.append(BOOKING_SLOTS, _add_day_column(new_bookings), split_by="day")
        txn.merge_crowded(BOOKING_SLOTS)
        if not txn.has(ABANDONED_CHECKOUTS.name):
            ABANDONED_CHECKOUTS.upsert(
                txn, _unsettled(checkouts, txn.read(BOOKING_SLOTS))
            )
            return

        batch_keys = materialize_keys(
            checkouts.select(*DEVICE_SLOT_KEY).union(
                new_bookings.select(*DEVICE_SLOT_KEY)
            )
        )
        days = get_partition_values(_add_day_column(batch_keys), "day")
        existing = ABANDONED_CHECKOUTS.read(txn, matching=batch_keys, partitions=days)
        bookings = txn.read(BOOKING_SLOTS, days).join(
            batch_keys, list(DEVICE_SLOT_KEY), "semi"
        )
        ABANDONED_CHECKOUTS.swap(
            txn,
            before=existing,
            after=_unsettled(existing.unionByName(checkouts), bookings),
        )

    @staticmethod
    def result(store: Snapshot) -> DataFrame:
        return ABANDONED_CHECKOUTS.read(store).drop("slot", "day")


def _add_day_column(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_of_bucket("slot", GRACE_SECONDS))


def _build_booking_slots(bookings: DataFrame) -> DataFrame:
    booking_times = bookings.selectExpr(
        DEVICE,
        "stack(2, slot, event_datetime, NULL, slot - 1, NULL, event_datetime) AS (slot, last_own, first_next)",
    )
    return _merge_slots(booking_times)


def _merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy(*DEVICE_SLOT_KEY).agg(
        F.max("last_own").alias("last_own"), F.min("first_next").alias("first_next")
    )


def _unsettled(checkouts: DataFrame, booking_slots: DataFrame) -> DataFrame:
    checkout_at = F.col("checkout_at")
    is_converted = (F.col("last_own") >= checkout_at) | (
        F.col("first_next") - checkout_at <= seconds(GRACE_SECONDS)
    )
    return (
        checkouts.groupBy(*ABANDONED_CHECKOUTS.key)
        .agg(*sums("checkout_rows"))
        .join(_merge_slots(booking_slots), list(DEVICE_SLOT_KEY), "left")
        .filter(~is_converted.eqNullSafe(True))
        .select(*ABANDONED_CHECKOUTS.key, "checkout_rows")
    )


def stream_abandoned_checkouts(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return checkouts from the event feed with no booking from the same device in the next 30 minutes."""
    return AbandonedCheckouts.replay(spark, data_dir, calendar, store_dir)
