"""Performance metrics by source and platform, derived from the published report."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio, sums
from funnelworks.functions.times import month_of
from funnelworks.operators.series import fill_missing_days
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.report import DIMENSIONS, MEASURES
from funnelworks.terms import CHANNEL_KEY

UNIT_RATIOS = {
    "cost_per_click": ("cost", "ad_clicks"),
    "cost_per_install": ("cost", "installs"),
    "cost_per_booking": ("cost", "bookings"),
    "install_rate": ("installs", "clicks"),
    "booking_rate": ("bookings", "clicks"),
    "close_rate": ("closed", "bookings"),
    "return_on_spend": ("comission", "cost"),
}


def unit_economics(report: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute monthly totals per channel and their ratios, excluding spend before the report start."""
    return (
        report.filter(F.col("date") >= calendar.report_start)
        .groupBy(month_of("date").alias("month"), *CHANNEL_KEY)
        .agg(
            *sums(
                "clicks",
                "ad_clicks",
                "installs",
                "bookings",
                "closed",
                "cost",
                "comission",
            )
        )
        .withColumns({name: ratio(*operands) for name, operands in UNIT_RATIOS.items()})
    )


def build_report_cube(report: DataFrame) -> DataFrame:
    """Cube the report over all its dimensions at monthly grain; a null dimension means all values.

    Daily rows are pre-aggregated by month so that the cube has far fewer rows to expand.
    """
    dimensions = ("month", *DIMENSIONS[1:])
    monthly = (
        report.withColumn("month", month_of("date"))
        .groupBy(*dimensions)
        .agg(*sums(*MEASURES))
    )
    return monthly.cube(*dimensions).agg(*sums(*MEASURES))


def rolling_trends(report: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute gap-filled daily bookings and cost per channel, with rolling sums.

    `weekly_change` compares the last seven days with the previous seven, and is null until both are in the period.
    """
    channel_window = Window.partitionBy(*CHANNEL_KEY).orderBy("date")
    month_to_date_window = Window.partitionBy(*CHANNEL_KEY, month_of("date")).orderBy(
        "date"
    )
    prev_week_bookings = F.lag("bookings_7d", 7).over(channel_window)
    has_two_weeks = F.col("date") >= calendar.report_start + timedelta(days=13)
    return (
        fill_missing_days(
            report,
            CHANNEL_KEY,
            ["bookings", "cost"],
            calendar.report_start,
            calendar.last_day,
        )
        .select(
            "date",
            *CHANNEL_KEY,
            "bookings",
            "cost",
            F.sum("bookings")
            .over(channel_window.rowsBetween(-6, 0))
            .alias("bookings_7d"),
            F.sum("cost").over(channel_window.rowsBetween(-6, 0)).alias("cost_7d"),
            F.sum("bookings")
            .over(channel_window.rowsBetween(-27, 0))
            .alias("bookings_28d"),
            F.sum("cost").over(month_to_date_window).alias("cost_month_to_date"),
        )
        .withColumn(
            "weekly_change",
            F.when(has_two_weeks, ratio("bookings_7d", prev_week_bookings) - 1),
        )
    )


def find_loss_streaks(
    report: DataFrame, calendar: Calendar, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a channel's cost exceeded its commission."""
    loss_days = (
        report.filter(F.col("date") >= calendar.report_start)
        .groupBy(*CHANNEL_KEY, "date")
        .agg(*sums("cost", "comission", "bookings"))
        .filter(F.col("cost") > F.greatest("comission", F.lit(0)))
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = F.date_sub(
        "date", F.row_number().over(Window.partitionBy(*CHANNEL_KEY).orderBy("date"))
    )
    return (
        loss_days.withColumn("streak", streak_id)
        .groupBy(*CHANNEL_KEY, "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            *sums("cost", "comission", "bookings"),
        )
        .filter(F.col("days") >= min_days)
        .withColumn("is_ongoing", F.col("last_date") == calendar.last_day)
        .drop("streak")
    )


def channel_unit_economics(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return monthly conversion rates, unit costs and return on ad spend per source and platform."""
    return unit_economics(Funnel.open(spark, data_dir, calendar).report, calendar)


def funnel_subtotals(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return all report subtotals by month, source, paid flag, platform and venue category."""
    return build_report_cube(Funnel.open(spark, data_dir, calendar).report)


def rolling_channel_trends(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return gap-filled daily bookings and cost per source and platform, with rolling sums and week-over-week change."""
    return rolling_trends(Funnel.open(spark, data_dir, calendar).report, calendar)


def loss_making_streaks(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return streaks of three or more days on which ad cost exceeded commission, per source and platform."""
    return find_loss_streaks(Funnel.open(spark, data_dir, calendar).report, calendar)
