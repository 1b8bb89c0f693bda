"""Queries for the report and its intermediate stages, each run against a directory of tables.

Use these to trace an unexpected report value back to the stage that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.business import LENIENT_BUSINESS, Business
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.operators.skew import salted_join
from funnelworks.plans import bookings, crm, events, installs, orders, report, traffic
from funnelworks.plans.facts import FactTable
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import APP_EVENTS, CRM_ORDERS, SOURCE_LABELS
from funnelworks.terms import DEVICE

EVENT_COLUMNS = (
    DEVICE,
    "event_timestamp",
    "event_datetime",
    "event_name",
    "id",
    "sphere",
)
ATTRIBUTION_COLUMNS = ("install_timestamp", "install_datetime", "source", "ad_category")


def funnel_report(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    business: Business | None = None,
) -> DataFrame:
    """Build the daily funnel report, from clicks to commission and ad cost, by source, platform and venue category.

    If `business` is omitted, use the settings stored with the tables, falling back to the defaults.
    """
    return Funnel.open(spark, data_dir, calendar, business).report


def configured_funnel_report(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    business: Business = LENIENT_BUSINESS,
) -> DataFrame:
    """Build the funnel report with custom booking event names, payload patterns, statuses and paid sources."""
    return funnel_report(spark, data_dir, calendar, business)


# The event log.


def distinct_events(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Deduplicate app events that a device sent more than once."""
    return events.deduplicate_events(
        Funnel.open(spark, data_dir, calendar).usable(APP_EVENTS)
    )


def assign_row_identity(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Assign a unique row id to every app event, including exact duplicates."""
    return events.with_row_ids(
        Funnel.open(spark, data_dir, calendar).usable(APP_EVENTS)
    )


def booking_events(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return app booking events, flagged by whether their order id is valid."""
    return Funnel.open(spark, data_dir, calendar).booking_events.drop("event_name")


def count_app_bookings(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count valid app bookings per device, timestamp and venue category."""
    return bookings.count_by_timestamp(
        Funnel.open(spark, data_dir, calendar).booking_events
    )


def app_orders(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the first booking event for each app order."""
    return orders.get_first_order_events(
        Funnel.open(spark, data_dir, calendar).valid_bookings
    )


# Installs and first-touch attribution.


def collapse_installs(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return deduplicated installs with the input row count for each."""
    return Funnel.open(spark, data_dir, calendar).distinct_installs


def install_sequence(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Number each device's distinct installs in chronological order."""
    return installs.number_by_device(
        Funnel.open(spark, data_dir, calendar).distinct_installs
    )


def first_touch_installs(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each device's first install. All of the device's bookings are attributed to its source."""
    return Funnel.open(spark, data_dir, calendar).first_touch


def daily_installs(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count installs per day, source and platform."""
    return Funnel.open(spark, data_dir, calendar).daily_installs


def attribution_status(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Attribute each app event to its device's first install; first_t indicates whether the attribution is valid."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return bookings.attribute_to_first_install(
        funnel.events, funnel.first_touch
    ).select(*EVENT_COLUMNS, *ATTRIBUTION_COLUMNS, "first_t")


def attribute_events(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each app event with its attributed install and that install's sequence number on the device."""
    attributed = attribution_status(spark, data_dir, calendar)
    return attributed.selectExpr(
        *EVENT_COLUMNS,
        "if(install_datetime IS NULL, NULL, 1L) AS number",
        *ATTRIBUTION_COLUMNS,
    )


def attribute_booking_counts(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Attribute each `count_app_bookings` row to the source and platform of its device's first install."""
    funnel = Funnel.open(spark, data_dir, calendar)
    counts = materialize(
        bookings.count_by_timestamp(funnel.booking_events), "booking-counts"
    )
    attributed = salted_join(counts, funnel.first_touch, [DEVICE])
    return attributed.select(
        "event_date", "sphere", "source", "ad_category", "bookings"
    )


def daily_app_bookings(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count valid app bookings per day, venue category and first-touch source and platform."""
    return bookings.count_daily(
        Funnel.open(spark, data_dir, calendar).attributed_bookings
    )


def merge_bookings_installs(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the app funnel by joining daily installs to daily first-touch bookings."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return bookings.join_daily_installs(
        bookings.count_daily(funnel.attributed_bookings), funnel.daily_installs
    )


# Traffic and spend.


def daily_tracker_clicks(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count tracking-link clicks per day, source and platform."""
    return Funnel.open(spark, data_dir, calendar).daily_clicks


def daily_web_visits(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sum site visits per day and source."""
    return Funnel.open(spark, data_dir, calendar).daily_visits


def union_traffic(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Union daily site visits and tracking-link clicks."""
    return Funnel.open(spark, data_dir, calendar).daily_traffic


def campaign_spend(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sum ad clicks and cost per campaign and day."""
    return traffic.aggregate_spend_by_campaign(
        Funnel.open(spark, data_dir, calendar).spend
    )


def daily_ad_spend(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sum ad clicks and cost per day, source and platform, up to and including the run day."""
    return Funnel.open(spark, data_dir, calendar).daily_spend


# Orders and the CRM.


def count_web_bookings(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count bookings recorded by web analytics per order, day and traffic source."""
    return Funnel.open(spark, data_dir, calendar).web_bookings


def union_conversions(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Union attributed app bookings and web bookings."""
    return Funnel.open(spark, data_dir, calendar).conversions


def crm_status_measures(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Derive closed and cancelled counts and amounts from CRM records."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return crm.compute_status_measures(funnel.crm_records, funnel.business)


def dedupe_crm_orders(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the CRM ledger, deduplicated to one row per order, day and status."""
    return Funnel.open(spark, data_dir, calendar).crm_ledger


def crm_status_history(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the validity interval of each order status, for point-in-time lookups."""
    return crm.compute_status_periods(
        Funnel.open(spark, data_dir, calendar).usable(CRM_ORDERS)
    )


def enrich_with_crm(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Join each conversion to every ledger row of its order, matching how the report counts them."""
    return Funnel.open(spark, data_dir, calendar).order_rows


def credited_orders(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per tracked order, with its attributed source and latest CRM state."""
    return Funnel.open(spark, data_dir, calendar).credited_orders


# The row-level fact table.


def merge_orders_app_funnel(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Join order rows with the app funnel."""
    return FactTable(
        Funnel.open(spark, data_dir, calendar), with_traffic=False, with_spend=False
    ).rows()


def merge_traffic(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Join order rows with the app funnel and daily traffic."""
    return FactTable(Funnel.open(spark, data_dir, calendar), with_spend=False).rows()


def merge_funnel_facts(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the full fact table by joining order rows with the app funnel, daily traffic and ad spend."""
    return FactTable(Funnel.open(spark, data_dir, calendar)).rows()


def enumerate_fanout_rows(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the fact table with each measure's fan-out duplicates numbered, so each value can be counted once."""
    return FactTable(Funnel.open(spark, data_dir, calendar)).numbered()


def allocate_fanout_measures(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the fact table with each repeated measure allocated across its fan-out rows, making it additive."""
    return FactTable(Funnel.open(spark, data_dir, calendar)).allocated()


def fill_unknown_dimensions(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the allocated fact table with default labels for null sources, platforms and categories."""
    return report.fill_null_dimensions(
        allocate_fanout_measures(spark, data_dir, calendar)
    )


def flag_paid_sources(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the allocated fact table with each row flagged as paid or unpaid traffic."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return report.add_paid_label(FactTable(funnel).allocated(), funnel.business)


# Final report stages.


def funnel_rollup(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the report aggregates with source codes, unrounded monetary amounts and incomplete days included."""
    return Funnel.open(spark, data_dir, calendar).rollup


def filter_completed_days(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Filter the rollup to dates before the run day."""
    return report.filter_before_run_day(
        Funnel.open(spark, data_dir, calendar).rollup, calendar.run_day
    )


def label_sources(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Replace the rollup's source codes with display names."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return report.label(funnel.rollup, funnel.tables[SOURCE_LABELS])


def cast_report_integers(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the rollup with measures rounded to integers and columns in report order."""
    return report.format_report_columns(Funnel.open(spark, data_dir, calendar).rollup)
