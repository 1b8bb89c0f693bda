"""Reconcile the report against its inputs and against previously published figures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio, sum_or_zero
from funnelworks.functions.times import month_of
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import DAILY_STAGES, Funnel
from funnelworks.plans.report import FUNNEL_MEASURES, filter_before_run_day
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import APP_EVENTS, CRM_ORDERS, WEB_SESSIONS
from funnelworks.terms import (
    CHANNEL_KEY,
    CHANNEL_DAY_KEY,
    COMMISSION_TYPE,
    MONEY_TYPE,
    REPORT_CELL_KEY,
)

RESTATED_MEASURES = ("installs", "bookings", "closed", "comission")


def report_reconciliation(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare daily report totals with input totals to measure drift from rounding and duplicate join matches."""
    funnel = Funnel.open(spark, data_dir, calendar).sharing(*DAILY_STAGES)
    inputs = union_by_name(
        funnel.daily_traffic,
        funnel.daily_spend.withColumnRenamed("clicks", "ad_clicks"),
        funnel.daily_installs,
        funnel.valid_bookings.select("date", F.lit(1).alias("bookings")),
        funnel.web_bookings,
    )
    measures = list(FUNNEL_MEASURES)
    expected = inputs.unpivot("date", measures, "measure", "expected")
    reported = filter_before_run_day(funnel.rollup, calendar.run_day).unpivot(
        "date", measures, "measure", "reported"
    )
    return (
        union_by_name(expected, reported)
        .groupBy("date", "measure")
        .agg(
            sum_or_zero("expected").cast(MONEY_TYPE).alias("expected"),
            F.sum("reported").alias("reported"),
        )
        .filter(F.col("reported").isNotNull())
        .withColumn("drift", (F.col("reported") - F.col("expected")).cast(MONEY_TYPE))
    )


def order_reconciliation(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count app, web and CRM rows per order id to find orders that the report misses or double-counts."""
    funnel = Funnel.open(spark, data_dir, calendar)
    systems = {
        "app": funnel.valid_bookings,
        "web": funnel.usable(WEB_SESSIONS),
        "crm": funnel.usable(CRM_ORDERS),
    }
    order_rows = union_by_name(
        *(
            df.select("id", "date", F.lit(name).alias("system"))
            for name, df in systems.items()
        )
    )
    app_rows = F.col("app_rows")
    web_rows = F.col("web_rows")
    finding = (
        F.when(F.col("crm_rows") == 0, "missing_in_crm")
        .when(app_rows + web_rows == 0, "untracked")
        .when((app_rows > 0) & (web_rows > 0), "both_platforms")
        .when(app_rows + web_rows > 1, "repeated")
        .otherwise("matched")
    )
    return (
        order_rows.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("date").alias("first_date"),
            *(
                F.count_if(F.col("system") == name).alias(f"{name}_rows")
                for name in systems
            ),
        )
        .withColumn("finding", finding)
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare reported monthly closed orders and commission per source with totals deduplicated by order.

    The report overcounts when an order is sent twice or cancelled after it closed, and undercounts
    when a booking has no timestamp.
    """
    funnel = Funnel.open(spark, data_dir, calendar).sharing(
        "booking_events", "web_bookings", "first_touch"
    )
    reported = funnel.order_cells.selectExpr(
        *CHANNEL_DAY_KEY, "closed AS counted", "comission AS earned"
    )
    is_closed = funnel.business.is_closed()
    return (
        funnel.in_period(union_by_name(reported, funnel.credited_orders))
        .groupBy(month_of("date").alias("month"), *CHANNEL_KEY)
        .agg(
            sum_or_zero("counted").alias("reported_closed"),
            F.count_if(is_closed).alias("closed"),
            sum_or_zero("earned").cast(COMMISSION_TYPE).alias("reported_comission"),
            sum_or_zero("comission").cast(COMMISSION_TYPE).alias("comission"),
        )
        .withColumn(
            "overstatement",
            ratio(F.col("reported_comission") - F.col("comission"), "comission"),
        )
    )


def compare_rollups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the report cells that were added, removed or changed in any of `RESTATED_MEASURES`."""
    versions = [
        rollup.select(*REPORT_CELL_KEY, F.struct(*RESTATED_MEASURES).alias(name))
        for name, rollup in (("old", old), ("new", new))
    ]
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        versions[0]
        .join(versions[1], list(REPORT_CELL_KEY), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *REPORT_CELL_KEY,
            change_type.alias("change"),
            *(
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in RESTATED_MEASURES
                for side in ("old", "new")
            ),
        )
    )


def funnel_report_restatements(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    days_ago: int = 14,
) -> DataFrame:
    """Return previously published figures that have since changed because of late-arriving data."""
    published_on = calendar.run_day - timedelta(days=days_ago)
    current = Funnel.open(spark, data_dir, calendar)
    current = current.over(
        {
            APP_EVENTS: materialize(
                current.tables[APP_EVENTS].filter(current.business.is_booking()),
                "raw-bookings",
            )
        }
    )
    previous = Funnel(
        current.tables.known_before(published_on), calendar, current.rules
    )
    return compare_rollups(
        filter_before_run_day(previous.rollup, published_on),
        filter_before_run_day(current.rollup, published_on),
    )
