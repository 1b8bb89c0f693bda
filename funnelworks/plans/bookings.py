"""App and web bookings and their attribution to traffic sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.business import Business
from funnelworks.functions.payloads import is_valid_order_id
from funnelworks.functions.rules import WEB_ORDER_RULES, RuleBook
from funnelworks.operators.skew import salted_join
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.inputs import classify_tags
from funnelworks.terms import CHANNEL_DAY_KEY, DEVICE, MOBILE, WEB

# Values of first_t, the status that indicates how reliable a booking's attribution is.
AFTER_INSTALL = "first"
BEFORE_INSTALL = "date incorrect"
NO_INSTALL = "not_match"
UNTIMED = "none"
FROM_WEB = "first_metrika"

CONVERSION_COLUMNS = (
    "id",
    "sphere",
    "event_name",
    "event_datetime",
    "device_category",
    "source",
    "ad_category",
    "traffic_source",
    "first_t",
    "date",
    "bookings",
)


def select_bookings(
    events_df: DataFrame, business: Business, carry: Sequence[str] = ()
) -> DataFrame:
    """Filter parsed events to bookings, flagging those with a valid order id in is_valid."""
    is_valid = is_valid_order_id("id").alias("is_valid")
    return events_df.filter(business.is_booking()).select(
        DEVICE,
        "event_timestamp",
        "event_datetime",
        "date",
        "id",
        "sphere",
        is_valid,
        *carry,
    )


def attribute_to_first_install(
    events_df: DataFrame, first_touch_df: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Attribute each event to its device's first install, even one after the event, and set the status in first_t."""
    installs_df = first_touch_df.select(
        DEVICE, "install_timestamp", "install_datetime", "source", "ad_category"
    )
    attribution_status = (
        F.when(F.col("install_datetime").isNull(), NO_INSTALL)
        .when(F.col("event_timestamp") >= F.col("install_timestamp"), AFTER_INSTALL)
        .when(F.col("event_timestamp") < F.col("install_timestamp"), BEFORE_INSTALL)
        .otherwise(UNTIMED)
    )
    return salted_join(events_df, installs_df, [DEVICE], hot=hot).withColumn(
        "first_t", attribution_status
    )


def is_conversion() -> Column:
    """Return whether an attributed booking is joined to the CRM. Untimed bookings are counted but get no revenue."""
    return F.col("is_valid") & (F.col("first_t") != UNTIMED)


def count_by_timestamp(bookings_df: DataFrame) -> DataFrame:
    """Count valid bookings per device, timestamp and sphere. Groups with only invalid bookings get a count of 0."""
    return bookings_df.groupBy(
        "event_datetime",
        F.col("date").alias("event_date"),
        "sphere",
        DEVICE,
        F.lit(MOBILE).alias("device_category"),
    ).agg(F.count_if("is_valid").alias("bookings"))


def aggregate_bookings(attributed_df: DataFrame) -> DataFrame:
    """Aggregate attributed bookings to the grain that the report needs, with the row count in `events`.

    Only conversions keep their id.
    """
    order_id = F.when(is_conversion(), F.col("id")).alias("id")
    return attributed_df.groupBy(*CHANNEL_DAY_KEY, "sphere", "is_valid", order_id).agg(
        F.count("*").alias("events")
    )


def count_daily(attributed_df: DataFrame, events: Column | int = 1) -> DataFrame:
    """Count valid bookings per day, source, platform and sphere, weighting each row by `events`."""
    valid_count = F.when(F.col("is_valid"), events).otherwise(0)
    return attributed_df.groupBy(*CHANNEL_DAY_KEY, "sphere").agg(
        F.sum(valid_count).alias("bookings")
    )


def join_daily_installs(
    daily_bookings_df: DataFrame, daily_installs_df: DataFrame
) -> DataFrame:
    """Build the app funnel by joining each sphere's bookings to total installs for the same day, source and platform."""
    return daily_bookings_df.join(
        daily_installs_df, list(CHANNEL_DAY_KEY), "full"
    ).select(
        *CHANNEL_DAY_KEY,
        "sphere",
        "installs",
        F.coalesce("bookings", F.lit(0)).alias("bookings"),
    )


def count_web_orders(sessions_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Count rows that have an order id, per order, day, device category and raw traffic tags."""
    group_cols = ("id", "date", "device_category", "utm_source", "traffic_source")
    counts_df = (
        sessions_df.filter(F.col("id").isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("bookings"))
    )
    classified_df = classify_tags(counts_df, rules, source=WEB_ORDER_RULES)
    return classified_df.select(
        *group_cols, "source", F.lit(WEB).alias("ad_category"), "bookings"
    )


def combine_conversions(
    attributed_df: DataFrame, web_bookings_df: DataFrame
) -> DataFrame:
    """Union app and web conversions, without deduplicating within or across the two inputs."""
    app_df = attributed_df.filter(is_conversion()).withColumn(
        "device_category", F.lit(MOBILE)
    )
    return union_by_name(
        app_df, web_bookings_df.withColumn("first_t", F.lit(FROM_WEB))
    ).select(*CONVERSION_COLUMNS)
