"""Cohort analyses by acquisition source: retention, repeat bookings and payback."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio
from funnelworks.functions.times import month_of, week_of
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.terms import COMMISSION_TYPE, DEVICE, MOBILE, MONEY_TYPE

REPEAT_WINDOW_DAYS = 30


def install_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    retention_days: Sequence[int] = (1, 7, 14, 30),
) -> DataFrame:
    """Return day-N retention by weekly install cohort and source, for each N in `retention_days`.

    A device is eligible once day N is complete, and retained if it was active on exactly that day.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    active_days = (
        funnel.events.select(DEVICE, "date")
        .dropna()
        .distinct()
        .withColumn("is_active", F.lit(True))
    )
    is_eligible = F.col("date") < calendar.run_day
    return (
        funnel.in_period(funnel.first_touch)
        .withColumns(
            {
                "cohort_week": week_of("date"),
                "day_number": F.explode(F.lit(list(retention_days))),
            }
        )
        .withColumn("date", F.date_add("date", "day_number"))
        .join(active_days, [DEVICE, "date"], "left")
        .groupBy("cohort_week", "source", "day_number")
        .agg(
            F.count_if(is_eligible).alias("eligible"),
            F.count_if(is_eligible & F.col("is_active")).alias("retained"),
        )
        .withColumn("retention", ratio("retained", "eligible"))
    )


def repeat_booking_rates(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the share of each source's new app customers who order again 1 to 30 days after their first order.

    Customers whose 30-day window is still open are excluded.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    daily_orders = (
        funnel.app_orders.filter(F.col(DEVICE).isNotNull())
        .groupBy(DEVICE, "date")
        .count()
    )
    customers = (
        daily_orders.withColumn(
            "first_day", F.min("date").over(Window.partitionBy(DEVICE))
        )
        .filter(
            F.col("first_day") <= calendar.last_day - timedelta(days=REPEAT_WINDOW_DAYS)
        )
        .filter(F.datediff("date", "first_day") <= REPEAT_WINDOW_DAYS)
        .groupBy(DEVICE, "first_day")
        .agg(F.sum("count").alias("orders"), F.count("*").alias("order_days"))
    )
    return (
        customers.join(funnel.first_touch, DEVICE, "left")
        .groupBy(month_of("first_day").alias("month"), "source")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("order_days") > 1).alias("repeaters"),
            F.sum("orders").alias("orders_30d"),
        )
        .withColumn("repeat_rate", ratio("repeaters", "customers"))
    )


def cohort_payback(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare cumulative commission with app ad spend for each source's monthly cohorts, by cohort age in months.

    Only months that begin on or after the report start form cohorts, as earlier bookings are unknown.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    cohort_keys = ["cohort_month", "source"]
    is_app = F.col("ad_category") == MOBILE
    devices = (
        funnel.first_touch.filter(is_app & F.col("source").isNotNull())
        .select(
            DEVICE, "install_datetime", month_of("date").alias("cohort_month"), "source"
        )
        .filter(F.col("cohort_month").between(calendar.report_start, calendar.last_day))
    )
    devices = materialize(devices, "cohort")
    cohort_cost = (
        funnel.daily_spend.filter(is_app)
        .groupBy(month_of("date").alias("cohort_month"), "source")
        .agg(F.sum("cost").alias("cost"))
    )
    monthly_commission = (
        salted_join(funnel.app_orders, devices, [DEVICE], "inner")
        .filter(F.col("booked_at") >= F.col("install_datetime"))
        .join(funnel.crm_state.select("id", "comission"), "id")
        .groupBy(
            *cohort_keys,
            F.months_between(month_of("date"), "cohort_month")
            .cast("int")
            .alias("age_months"),
        )
        .agg(F.sum("comission").alias("comission"))
    )
    max_age_months = F.months_between(
        month_of(F.lit(calendar.last_day)), "cohort_month"
    ).cast("int")
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("age_months")
    return (
        devices.groupBy(*cohort_keys)
        .agg(F.count("*").alias("devices"))
        .join(cohort_cost, cohort_keys, "left")
        .withColumn("age_months", F.explode(F.sequence(F.lit(0), max_age_months)))
        .join(monthly_commission, [*cohort_keys, "age_months"], "left")
        .withColumn("cost", F.zeroifnull("cost").cast(MONEY_TYPE))
        .withColumn(
            "comission",
            F.zeroifnull(F.sum("comission").over(cumulative_window)).cast(
                COMMISSION_TYPE
            ),
        )
        .withColumn(
            "paid_back", F.when(F.col("cost") > 0, F.col("comission") >= F.col("cost"))
        )
    )
