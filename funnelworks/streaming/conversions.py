"""Join the install and event streams to find installs that convert to a booking within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.times import (
    HOUR,
    day_of_bucket,
    seconds,
    time_bucket,
    whole_seconds_between,
)
from funnelworks.operators.skew import fan_out_join, materialize_keys, null_safe_join
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.inputs import classify_installs
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import APP_EVENTS, INSTALLS
from funnelworks.sources.store import Transaction, Snapshot, get_partition_values
from funnelworks.streaming.job import StreamJob
from funnelworks.terms import DEVICE

CONVERSION_WINDOW_SECONDS = HOUR

CONVERSIONS = "install_conversions"
INSTALLS_AND_BOOKINGS = "installs_and_bookings"

DEVICE_SLOT_KEY = [DEVICE, "slot"]
INSTALL_COLUMNS = ("install_datetime", "tracker_name")
BOOKING_COLUMNS = ("id", "event_datetime")


class InstallConversions(StreamJob):
    """Stores the deduplicated rows of both feeds and joins each new row to rows in the same or adjacent time slots.

    Either side of a match can arrive arbitrarily late, so a Spark stream-stream join could never evict
    its state. The rows are stored in a table instead. Joining on device and hour limits the number of
    candidate pairs, and skewed hours are spread across tasks according to their pair count.
    The table is partitioned by day, and each batch reads only the affected partitions.
    """

    feeds = (INSTALLS, APP_EVENTS)

    def stream(self) -> DataFrame:
        df = union_by_name(
            self.funnel.usable(INSTALLS).select(DEVICE, *INSTALL_COLUMNS),
            self.funnel.valid_bookings.select(DEVICE, *BOOKING_COLUMNS),
        )
        event_time = F.coalesce("install_datetime", "event_datetime")
        return df.filter(F.col(DEVICE).isNotNull()).withColumn(
            "slot", time_bucket(event_time, CONVERSION_WINDOW_SECONDS)
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        slot = F.col("slot")
        day = day_of_bucket("slot", CONVERSION_WINDOW_SECONDS)
        batch = batch.distinct().withColumn("day", day)
        if not txn.has(INSTALLS_AND_BOOKINGS):
            txn.append(INSTALLS_AND_BOOKINGS, batch, split_by="day")
            txn.append(
                CONVERSIONS,
                self._matches(
                    (txn.read(INSTALLS_AND_BOOKINGS), txn.read(INSTALLS_AND_BOOKINGS))
                ),
            )
            return

        batch = materialize(batch, "new-rows")
        lookup_keys = batch.select(
            DEVICE, F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
        )
        candidates = txn.read(
            INSTALLS_AND_BOOKINGS, get_partition_values(lookup_keys, day)
        )
        existing = materialize(
            candidates.join(materialize_keys(lookup_keys), DEVICE_SLOT_KEY, "semi"),
            "known-rows",
        )

        txn.append(
            INSTALLS_AND_BOOKINGS,
            null_safe_join(batch, existing, batch.columns, "anti"),
            split_by="day",
        )
        new_rows = txn.read_added(INSTALLS_AND_BOOKINGS)
        txn.append(
            CONVERSIONS,
            self._matches(
                (new_rows, union_by_name(existing, new_rows)), (existing, new_rows)
            ),
        )
        txn.merge_crowded(INSTALLS_AND_BOOKINGS)

    @staticmethod
    def result(store: Snapshot) -> DataFrame:
        return store.read(CONVERSIONS)

    def _matches(self, *join_pairs: tuple[DataFrame, DataFrame]) -> DataFrame:
        """For each pair, join the installs in the first DataFrame to the bookings in the second."""
        install_side, booking_side = (
            union_by_name(
                *(
                    df.withColumn("pairing", F.lit(pair_id))
                    for pair_id, df in enumerate(side)
                )
            )
            for side in zip(*join_pairs)
        )
        installs = classify_installs(
            install_side.dropna(subset="install_datetime"), self.funnel.rules
        ).selectExpr(
            DEVICE,
            "explode(array(slot, slot + 1)) AS slot",
            "pairing",
            *INSTALL_COLUMNS,
            "source",
            "1L AS copies",
        )
        bookings = booking_side.dropna(subset="event_datetime").select(
            *DEVICE_SLOT_KEY, "pairing", *BOOKING_COLUMNS
        )
        deadline = F.col("install_datetime") + seconds(CONVERSION_WINDOW_SECONDS)
        return (
            fan_out_join(
                installs.withColumn("deadline", deadline),
                bookings,
                [*DEVICE_SLOT_KEY, "pairing"],
            )
            .filter("event_datetime BETWEEN install_datetime AND deadline")
            .select(DEVICE, *INSTALL_COLUMNS, *BOOKING_COLUMNS, "source")
            .withColumn(
                "lag_seconds",
                whole_seconds_between("install_datetime", "event_datetime"),
            )
        )


def stream_install_conversions(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return installs followed by a booking within an hour, joined across the install and event feeds."""
    return InstallConversions.replay(spark, data_dir, calendar, store_dir)
