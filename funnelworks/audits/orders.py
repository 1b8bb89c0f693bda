"""Audits of orders and devices that distort the report: value outliers, category mismatches and shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio, whole
from funnelworks.functions.times import HOUR, time_bucket
from funnelworks.operators.quantiles import quantile, build_ranked_histogram
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.sizing import broadcast_if_small
from funnelworks.sources.schemas import VENUE_SPHERES
from funnelworks.terms import CHANNEL_KEY, DEVICE, UNLISTED_SPHERE


def order_value_outliers(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    factor: int = 50,
) -> DataFrame:
    """Return ledger rows whose value is negative or exceeds `factor` times the median of their venue category.

    One such typo can outweigh a month of real commission, and the report still includes it after a later
    record has corrected it. typical_total is the lower median of the category's positive values, in whole units.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    ledger = funnel.crm_ledger.filter(F.col("id").isNotNull())
    orders = materialize(
        ledger.selectExpr(
            "id", "keydate AS date", "status", "sphere", "total", "comission"
        ),
        "ledger",
    )
    total = F.col("total")
    sphere_medians = (
        build_ranked_histogram(
            orders.filter(total > 0).withColumn("units", whole(total)),
            ["sphere"],
            "units",
        )
        .groupBy("sphere")
        .agg(quantile("units", 50).alias("typical_total"))
    )
    return (
        orders.join(
            broadcast_if_small(sphere_medians, bounded_by=funnel.tables[VENUE_SPHERES]),
            "sphere",
            "left",
        )
        .filter((total < 0) | (total > factor * F.col("typical_total")))
        .select(*orders.columns, "typical_total")
    )


def sphere_mismatches(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return app orders whose venue category differs between the payload and the CRM, with their commission.

    The report groups these orders by the payload category, although the CRM category sets the commission rate.
    The two flags indicate whether each category is in the lookup table; an unlisted app_sphere usually
    means a corrupt payload.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    listed_spheres = broadcast_if_small(
        funnel.tables[VENUE_SPHERES].selectExpr("sphere AS listed").distinct()
    )
    return (
        funnel.app_orders.select("id", "date", F.col("sphere").alias("app_sphere"))
        .join(
            funnel.crm_state.selectExpr("id", "sphere AS crm_sphere", "comission"), "id"
        )
        .filter(F.col("app_sphere") != F.col("crm_sphere"))
        .join(listed_spheres, F.col("app_sphere") == F.col("listed"), "left")
        .withColumns(
            {
                "app_is_listed": F.isnotnull("listed"),
                "crm_is_listed": F.col("crm_sphere") != UNLISTED_SPHERE,
            }
        )
        .drop("listed")
    )


def shared_devices(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    hours_per_day: int = 2,
) -> DataFrame:
    """Return booking devices too active to belong to one customer, with their share of their source's app orders.

    All orders taken on a front-desk tablet are attributed to the source of its first install. A frequent
    customer may order just as often, so devices are flagged by activity instead: events in more than
    `hours_per_day` distinct hours per day on average.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    high_activity_devices = (
        funnel.in_period(funnel.events)
        .groupBy(DEVICE)
        .agg(
            F.count_distinct(time_bucket("event_datetime", HOUR)).alias("active_hours")
        )
        .filter(F.col("active_hours") > hours_per_day * calendar.report_days)
    )
    device_orders = (
        funnel.app_orders.filter(F.col(DEVICE).isNotNull())
        .groupBy(DEVICE)
        .agg(F.count("*").alias("orders"))
        .join(funnel.first_touch.select(DEVICE, *CHANNEL_KEY), DEVICE, "left")
    )
    device_orders = materialize(device_orders, "customers")
    channel_totals = device_orders.groupBy(*CHANNEL_KEY).agg(
        F.sum("orders").alias("source_orders")
    )
    flagged_devices = salted_join(
        materialize(device_orders.join(high_activity_devices, DEVICE), "shared"),
        channel_totals,
        CHANNEL_KEY,
        null_safe=True,
    )
    return flagged_devices.select(
        DEVICE,
        *CHANNEL_KEY,
        "active_hours",
        "orders",
        ratio("orders", "source_orders").alias("share"),
    )
