"""Acquisition metrics at a finer grain than the report: by tracking link, install type and device category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio, sum_or_zero, sums
from funnelworks.functions.payloads import is_valid_order_id
from funnelworks.functions.rules import INSTALL_RULES, WEB_VISIT_RULES
from funnelworks.functions.times import day_of, month_of
from funnelworks.operators.picking import keep_first
from funnelworks.operators.skew import salted_join
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.inputs import classify_tags, classify_trackers
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import WEB_SESSIONS
from funnelworks.terms import (
    CHANNEL_KEY,
    CHANNEL_DAY_KEY,
    COMMISSION_TYPE,
    DEVICE,
    MONEY_TYPE,
)


def tracker_performance(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return clicks, installs and new devices per tracking link, with those devices' orders and commission."""
    funnel = Funnel.open(spark, data_dir, calendar)
    new_devices = materialize(
        funnel.in_period(funnel.first_touch).select(DEVICE, "tracker_name"),
        "new-devices",
    )
    orders = salted_join(
        funnel.in_period(funnel.app_orders), new_devices, [DEVICE], "inner"
    )
    funnel_steps = union_by_name(
        funnel.in_period(funnel.clicks).selectExpr("tracker_name", "true AS clicks"),
        funnel.in_period(funnel.installs).selectExpr(
            "tracker_name", "install_timestamp IS NOT NULL AS installs"
        ),
        new_devices.selectExpr("tracker_name", "true AS new_devices"),
        orders.join(funnel.crm_state, "id", "left").selectExpr(
            "tracker_name", "true AS orders", "comission"
        ),
    )
    count_cols = ("clicks", "installs", "new_devices", "orders")
    tracker_totals = funnel_steps.groupBy("tracker_name").agg(
        *(F.count_if(step).alias(step) for step in count_cols),
        sum_or_zero("comission").cast(COMMISSION_TYPE).alias("comission"),
    )
    return classify_trackers(tracker_totals, funnel.rules, INSTALL_RULES).select(
        "tracker_name",
        *CHANNEL_KEY,
        *count_cols,
        "comission",
        ratio("installs", "clicks").alias("install_rate"),
        ratio("comission", "new_devices").alias("comission_per_device"),
    )


def install_breakdown(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Break down each source's monthly installs by type and compute the cost per new device.

    The report counts every install row that has a timestamp. Each row is one of four types: a duplicate
    of another row, an install without a device id, a device's first install, or a reinstall.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    has_timestamp = F.col("install_timestamp").isNotNull()
    installs_and_spend = union_by_name(
        funnel.distinct_installs.filter(has_timestamp).select(
            day_of("install_datetime").alias("date"),
            *CHANNEL_KEY,
            "installs",
            F.isnull(DEVICE).alias("is_anonymous"),
        ),
        funnel.first_touch.filter(has_timestamp).select(
            *CHANNEL_DAY_KEY, F.lit(True).alias("is_new")
        ),
        funnel.daily_spend.select(*CHANNEL_DAY_KEY, "cost"),
    )
    return (
        funnel.in_period(installs_and_spend)
        .groupBy(month_of("date").alias("month"), *CHANNEL_KEY)
        .agg(
            *sums("installs"),
            F.sum(F.col("installs") - 1).alias("repeats"),
            F.count_if("is_anonymous").alias("anonymous"),
            F.count_if("is_new").alias("new_devices"),
            (F.count_if(~F.col("is_anonymous")) - F.count_if("is_new")).alias(
                "reinstalls"
            ),
            sum_or_zero("cost").cast(MONEY_TYPE).alias("cost"),
        )
        .filter(F.col("installs") > 0)
        .withColumn("cost_per_install", ratio("cost", "installs"))
        .withColumn("cost_per_new_device", ratio("cost", "new_devices"))
    )


def web_device_conversion(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the monthly web conversion rate (orders per visit) by source and device category.

    Orders are deduplicated by id, keeping the earliest row. Both orders and visits are classified with
    the web visit rules, so a UTM tag's orders and visits are attributed to the same source.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    sessions = funnel.in_period(funnel.usable(WEB_SESSIONS))
    dimension_cols = ("device_category", "utm_source", "traffic_source")
    orders = keep_first(
        sessions.filter(is_valid_order_id("id")), ["id"], ["date", *dimension_cols]
    )
    tag_totals = (
        union_by_name(sessions.drop("id"), orders)
        .groupBy(month_of("date").alias("month"), *dimension_cols)
        .agg(sum_or_zero("visits").alias("visits"), F.count("id").alias("orders"))
    )
    return (
        classify_tags(tag_totals, funnel.rules, source=WEB_VISIT_RULES)
        .groupBy("month", "source", "device_category")
        .agg(*sums("visits", "orders"))
        .withColumn("conversion", ratio("orders", "visits"))
    )
