"""Streaming attribution: first install per device and first-touch attribution of bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.operators.skew import materialize_keys
from funnelworks.plans.bookings import attribute_to_first_install
from funnelworks.plans.inputs import classify_installs
from funnelworks.plans.installs import INSTALL_ORDER, get_first_installs
from funnelworks.scratch import materialize
from funnelworks.sources.keyed import KeyedTable
from funnelworks.sources.schemas import APP_EVENTS, INSTALLS
from funnelworks.sources.store import Transaction, Snapshot, Store
from funnelworks.sources.tables import Tables
from funnelworks.streaming.job import StreamJob, Streams
from funnelworks.terms import DEVICE

FIRST_TOUCH = KeyedTable("first_touch", key=(DEVICE,))
CREDITED_BOOKINGS = "credited_bookings"


class FirstTouch(StreamJob):
    """Tracks each device's earliest install in streaming state and upserts the devices updated by each batch."""

    feeds = (INSTALLS,)
    output_mode = "update"

    def stream(self) -> DataFrame:
        first_installs = get_first_installs(
            self.funnel.usable(INSTALLS), install_rows=F.count("*")
        )
        classified = classify_installs(first_installs, self.funnel.rules)
        return classified.select(
            DEVICE, *INSTALL_ORDER, "source", "ad_category", "install_rows"
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        FIRST_TOUCH.upsert(txn, batch)

    @staticmethod
    def result(store: Snapshot) -> DataFrame:
        return FIRST_TOUCH.read(store)


class BookingAttribution(StreamJob):
    """Joins each batch of bookings to the first install per device, which is materialized once at job startup."""

    feeds = (APP_EVENTS,)

    def __init__(
        self, streams: Streams, static_tables: Tables, store: Store, calendar: Calendar
    ) -> None:
        super().__init__(streams, static_tables, store, calendar)
        self.first_touch = materialize(self.funnel.first_touch, "first-touch")

    def stream(self) -> DataFrame:
        return self.funnel.valid_bookings

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        columns = (
            "id",
            "sphere",
            DEVICE,
            "event_datetime",
            "source",
            "ad_category",
            "first_t",
        )
        batch = materialize(batch, "bookings")
        first_touch = self.first_touch.join(
            materialize_keys(batch.select(DEVICE)), DEVICE, "semi"
        )
        txn.append(
            CREDITED_BOOKINGS,
            attribute_to_first_install(batch, first_touch).select(*columns),
        )

    @staticmethod
    def result(store: Snapshot) -> DataFrame:
        return store.read(CREDITED_BOOKINGS)


def stream_first_touch(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each device's first install from the install feed. The earliest is kept, however late it arrives."""
    return FirstTouch.replay(spark, data_dir, calendar, store_dir)


def stream_booking_attribution(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return valid bookings from the event feed, each attributed to its device's first install."""
    return BookingAttribution.replay(spark, data_dir, calendar, store_dir)
