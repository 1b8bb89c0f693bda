"""Queries for inspecting how the raw tables are filtered, parsed and classified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.payloads import is_valid_order_id
from funnelworks.plans.funnel import Funnel
from funnelworks.sources.schemas import (
    AD_SPEND,
    APP_EVENTS,
    CRM_ORDERS,
    INSTALLS,
    TRACKER_CLICKS,
    WEB_SESSIONS,
)
from funnelworks.terms import DEVICE

# Validated input rows.


def scan_app_events(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return app events since the report start."""
    return Funnel.open(spark, data_dir, calendar).usable(APP_EVENTS)


def scan_installs(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return installs since the lookback start."""
    return Funnel.open(spark, data_dir, calendar).usable(INSTALLS)


def scan_tracker_clicks(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return tracking-link clicks since the report start."""
    return Funnel.open(spark, data_dir, calendar).usable(TRACKER_CLICKS)


def scan_web_sessions(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return valid, typed web session rows since the report start."""
    return Funnel.open(spark, data_dir, calendar).usable(WEB_SESSIONS)


def scan_ad_spend(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return valid, typed ad spend rows for all dates."""
    return Funnel.open(spark, data_dir, calendar).usable(AD_SPEND)


def scan_crm_orders(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return valid, typed CRM records since the lookback start."""
    return Funnel.open(spark, data_dir, calendar).usable(CRM_ORDERS)


def filter_booking_events(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Filter app events to bookings, without parsing their payloads."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return funnel.usable(APP_EVENTS).filter(funnel.business.is_booking())


# Derived columns.


def extract_order_id(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each event's payload and the order id extracted from it."""
    return Funnel.open(spark, data_dir, calendar).events.select(
        DEVICE, "event_datetime", "event_json", "id"
    )


def extract_event_sphere(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each event's payload and the venue category extracted from it."""
    return Funnel.open(spark, data_dir, calendar).events.select(
        DEVICE, "event_datetime", "event_json", "sphere"
    )


def valid_order_id(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each event's extracted id and whether it is a valid order id."""
    events = Funnel.open(spark, data_dir, calendar).events
    return events.select(
        DEVICE,
        "event_datetime",
        "event_name",
        "id",
        is_valid_order_id("id").alias("is_valid"),
    )


def compute_commission(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each CRM record's commission and the columns it is derived from."""
    records = Funnel.open(spark, data_dir, calendar).crm_records
    return records.select("id", "date", "status", "basesphere", "total", "comission")


# Classification of raw values.


def _count_by_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def classify_install_source(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the source assigned to each install tracker name."""
    return _count_by_columns(
        Funnel.open(spark, data_dir, calendar).installs, "tracker_name", "source"
    )


def classify_click_source(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the source assigned to each click tracker name."""
    return _count_by_columns(
        Funnel.open(spark, data_dir, calendar).clicks, "tracker_name", "source"
    )


def classify_web_order_source(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the web order source assigned to each UTM tag and traffic type."""
    return _count_by_columns(
        Funnel.open(spark, data_dir, calendar).web_sessions,
        "utm_source",
        "traffic_source",
        "order_source",
    )


def classify_web_visit_source(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the site visit source assigned to each UTM tag and traffic type."""
    return _count_by_columns(
        Funnel.open(spark, data_dir, calendar).web_sessions,
        "utm_source",
        "traffic_source",
        "visit_source",
    )


def classify_tracker_platform(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the platform assigned to each tracker name across installs and clicks."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return _count_by_columns(
        funnel.installs.unionByName(funnel.clicks, allowMissingColumns=True),
        "tracker_name",
        "ad_category",
    )


def classify_campaign_platform(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the platform assigned to each ad campaign."""
    return _count_by_columns(
        Funnel.open(spark, data_dir, calendar).spend, "campaign", "ad_category"
    )


def lookup_crm_sphere(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the venue category for each category UUID in the CRM."""
    return _count_by_columns(
        Funnel.open(spark, data_dir, calendar).crm_records, "basesphere", "sphere"
    )
