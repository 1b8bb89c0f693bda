"""Comparison of each source's credit across attribution models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.attribution.identity import cluster_devices
from funnelworks.attribution.touches import (
    LAST_TOUCH_SECONDS,
    filter_to_ordering_devices,
    last_touches,
    allocate_credit,
)
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import sum_or_zero
from funnelworks.functions.times import WEEK
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.terms import DEVICE

MODELS = (
    "first_touch",
    "customer_first_touch",
    "last_touch",
    "linear_credit",
    "position_credit",
    "decay_credit",
)


def attribution_model_comparison(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare each source's app orders under first-touch, last-touch and multi-touch attribution.

    first_touch is the model the report uses; customer_first_touch applies it across all of a customer's
    devices. Each model excludes orders with no matching install, so totals differ between models.
    Credit for installs without a tracker name is grouped under the null source.
    """
    funnel = Funnel.open(spark, data_dir, calendar).sharing(
        "valid_bookings", "first_touch"
    )
    orders = funnel.app_orders
    installs = filter_to_ordering_devices(funnel).distinct_installs
    device_order_counts = orders.groupBy(DEVICE).count()
    last_touch_orders = last_touches(
        orders.select("id", "booked_at", DEVICE), installs, LAST_TOUCH_SECONDS
    )
    clustered_counts = device_order_counts.join(
        cluster_devices(funnel).dropna(subset="install_datetime"), DEVICE
    )
    credits = union_by_name(
        device_order_counts.join(funnel.first_touch, DEVICE).selectExpr(
            "source", "count AS first_touch"
        ),
        clustered_counts.selectExpr(
            "cluster_source AS source", "count AS customer_first_touch"
        ),
        last_touch_orders.dropna(subset="touch").selectExpr(
            "touch.source", "1L AS last_touch"
        ),
        allocate_credit(orders, installs, WEEK),
    )
    return credits.groupBy("source").agg(
        *(sum_or_zero(model).alias(model) for model in MODELS)
    )
