"""In-app behaviour metrics: sessions, the booking funnel and active device counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.business import Business
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio, sum_where
from funnelworks.operators.sessions import merge_sessions
from funnelworks.operators.skew import apply_per_key, salted_join
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.events import deduplicate_events
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import APP_EVENTS
from funnelworks.terms import (
    CHECKOUT_EVENT,
    DEVICE,
    SLOT_SELECT_EVENT,
    VENUE_VIEW_EVENT,
)

SESSION_GAP_SECONDS = 1800
ACTIVITY_WINDOWS = (1, 7, 30)


def sessionize_events(
    events: DataFrame, business: Business, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Deduplicate each device's events and split them into sessions at gaps longer than `gap_seconds`."""
    event_intervals = deduplicate_events(events).select(
        DEVICE,
        F.col("event_datetime").alias("session_start"),
        F.col("event_datetime").alias("session_end"),
        F.lit(1).alias("events"),
        F.col("event_name")
        .eqNullSafe(VENUE_VIEW_EVENT)
        .cast("int")
        .alias("venue_views"),
        business.is_booking().eqNullSafe(True).cast("int").alias("bookings"),
    )
    return merge_sessions(
        event_intervals, DEVICE, gap_seconds, ["events", "venue_views", "bookings"]
    )


def app_sessions(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each device's sessions with view and booking counts, using a 30-minute inactivity timeout."""
    funnel = Funnel.open(spark, data_dir, calendar)
    events = funnel.usable(APP_EVENTS).filter(F.col(DEVICE).isNotNull())
    return apply_per_key(
        events, [DEVICE], lambda df: sessionize_events(df, funnel.business)
    )


def compute_funnel_steps(events: DataFrame, business: Business) -> DataFrame:
    """For each device and day with a venue view, flag whether slot selection, checkout and booking followed in order.

    This avoids sorting or collecting events per device. All four steps occur in order if and only if the
    first slot selection after the first view is no later than the last checkout before the last booking,
    and two aggregations are enough to find those timestamps.
    """

    def event_time_for(event_name: str, condition: Column | bool = True) -> Column:
        return F.when(
            (F.col("event_name") == event_name) & condition, F.col("event_datetime")
        )

    keys = [DEVICE, "date"]
    event_time = F.col("event_datetime")
    events = events.filter(F.col(DEVICE).isNotNull())
    booked_at = F.when(business.is_booking(), event_time)
    funnel_bounds = (
        events.filter(
            F.col("event_name").isin(VENUE_VIEW_EVENT, *business.booking_event)
        )
        .groupBy(*keys)
        .agg(
            F.min(event_time_for(VENUE_VIEW_EVENT)).alias("view"),
            F.max(booked_at).alias("booking"),
        )
        .filter(F.col("view").isNotNull())
    )
    funnel_bounds = materialize(funnel_bounds, "outer-steps")
    first_slot_at = F.min(
        event_time_for(SLOT_SELECT_EVENT, event_time >= F.col("view"))
    )
    mid_funnel_events = events.filter(
        F.col("event_name").isin(SLOT_SELECT_EVENT, CHECKOUT_EVENT)
    )
    step_flags = (
        salted_join(mid_funnel_events, funnel_bounds, keys, "inner")
        .groupBy(*keys)
        .agg(
            first_slot_at.isNotNull().alias("chose_slot"),
            (first_slot_at <= F.max(event_time_for(CHECKOUT_EVENT))).alias(
                "checked_out"
            ),
            (
                first_slot_at
                <= F.max(event_time_for(CHECKOUT_EVENT, event_time <= F.col("booking")))
            ).alias("booked"),
        )
    )
    return funnel_bounds.select(*keys).join(step_flags, keys, "left")


def in_app_step_funnel(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count devices per day and source at each funnel step: venue view, slot selection, checkout and booking."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return (
        compute_funnel_steps(funnel.events, funnel.business)
        .join(funnel.first_touch.select(DEVICE, "source"), DEVICE, "left")
        .groupBy("date", "source")
        .agg(
            F.count("*").alias("viewed"),
            *(
                F.count_if(step).alias(step)
                for step in ("chose_slot", "checked_out", "booked")
            ),
        )
    )


def active_devices(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return exact daily, weekly and monthly active device counts, plus new devices, for every report date.

    On each date, a device is counted once, using its most recent active day. Each active day therefore
    covers the interval up to the device's next one, so plain counts of those intervals replace distinct
    counts over 30 overlapping windows.
    """
    events = Funnel.open(spark, data_dir, calendar).tables[APP_EVENTS]
    max_window_days = max(ACTIVITY_WINDOWS)
    device_window = Window.partitionBy(DEVICE).orderBy("date")
    interval_counts = (
        events.select(DEVICE, APP_EVENTS.day().alias("date"))
        .filter(F.col(DEVICE).isNotNull() & (F.col("date") < calendar.run_day))
        .distinct()
        .select(
            "date",
            F.least(
                F.datediff(F.lead("date").over(device_window), "date"),
                F.lit(max_window_days),
            ).alias("length"),
            F.lag("date").over(device_window).isNull().alias("is_first"),
        )
        .groupBy("date", "length", "is_first")
        .count()
    )
    interval_days = interval_counts.withColumn(
        "idle_days", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    date_spine = spark.range(calendar.report_days, numPartitions=1).select(
        F.date_add(F.lit(calendar.report_start), F.col("id").cast("int")).alias("date")
    )
    idle_days = F.col("idle_days")
    return (
        union_by_name(
            interval_days.withColumn("date", F.date_add("date", "idle_days")),
            date_spine,
        )
        .filter(F.col("date").between(calendar.report_start, calendar.last_day))
        .groupBy("date")
        .agg(
            *(
                sum_where(idle_days < window, "count").alias(f"active_{window}d")
                for window in ACTIVITY_WINDOWS
            ),
            sum_where(F.col("is_first") & (idle_days == 0), "count").alias(
                "new_devices"
            ),
        )
        .withColumn("stickiness", ratio("active_1d", "active_30d"))
    )
