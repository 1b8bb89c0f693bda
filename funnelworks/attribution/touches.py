"""Rule-based last-touch and multi-touch attribution of app orders to earlier installs.

Joining orders to installs by device would produce a per-device Cartesian product, which reaches billions
of rows for a shared tablet. Instead, orders and installs are unioned into one timeline per device, and
running aggregates propagate the required values between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import sums
from funnelworks.functions.times import (
    DAY,
    HOUR,
    WEEK,
    exact_seconds_between,
    time_bucket,
)
from funnelworks.operators.asof import with_latest_event
from funnelworks.operators.picking import nulls_last_sort_key
from funnelworks.operators.running import (
    greatest,
    least,
    with_running_aggregates,
    total,
)
from funnelworks.operators.skew import salted_join
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.installs import INSTALL_ORDER
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import INSTALLS
from funnelworks.terms import DEVICE

LAST_TOUCH_SECONDS = 30 * DAY
# In the position-based model, the first and last touches each get this share; middle touches split the rest.
ENDPOINT_CREDIT_SHARE = 0.4
# Decay weights double with each half-life. Limiting an era to this many keeps them well below double overflow.
HALF_LIVES_PER_ERA = 512


def filter_to_ordering_devices(funnel: Funnel) -> Funnel:
    """Filter the funnel's installs to devices with an order. The rest are the majority and never earn credit."""
    installs = salted_join(
        funnel.usable(INSTALLS),
        funnel.app_orders.select(DEVICE).distinct(),
        [DEVICE],
        "semi",
    )
    return funnel.over({INSTALLS: materialize(installs, "installs")}).with_stages(
        app_orders=funnel.app_orders
    )


def last_touches(orders: DataFrame, installs: DataFrame, window: int) -> DataFrame:
    """Add a `touch` column to each order with its device's latest install in the `window` seconds up to booked_at."""
    touches = installs.select(
        DEVICE, "install_datetime", "tracker_name", "source", "ad_category"
    )
    return with_latest_event(
        orders, touches, [DEVICE], "booked_at", "install_datetime", window, name="touch"
    )


def last_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    window: int = LAST_TOUCH_SECONDS,
) -> DataFrame:
    """Attribute each app order to its latest install in the lookback window (30 days by default).

    The first-touch source is included for comparison.
    """
    funnel = filter_to_ordering_devices(Funnel.open(spark, data_dir, calendar))
    first_sources = funnel.first_touch.select(
        DEVICE, F.col("source").alias("first_source")
    )
    attributed_orders = last_touches(
        funnel.app_orders.select("id", "booked_at", DEVICE), funnel.installs, window
    )
    return salted_join(
        materialize(attributed_orders, "last-touches"), first_sources, [DEVICE]
    ).selectExpr(
        "id",
        "booked_at",
        "touch.install_datetime AS touch_datetime",
        "touch.source AS last_source",
        "touch.ad_category AS last_ad_category",
        "first_source",
        "touch IS NOT NULL AND touch.source IS DISTINCT FROM first_source AS is_changed",
    )


def allocate_credit(
    orders: DataFrame, installs: DataFrame, half_life: int
) -> DataFrame:
    """Split each order's credit across its device's earlier installs and sum the credit by source.

    A forward pass computes each order's touch count, total touch weight, and first and last touches.
    A backward pass then sums, for each install, the per-touch credit from all later orders.
    """
    partition_keys = [DEVICE, "origin"]
    hour = time_bucket("moment", HOUR)
    is_order = F.col("touch").isNull()
    forward_pass = with_running_aggregates(
        materialize(_build_touch_timeline(orders, installs, half_life), "timeline"),
        partition_keys,
        hour,
        ["moment", is_order],
        touches=total((~is_order).cast("int")),
        weights=total("weight"),
        first=least("touch"),
        last=greatest("touch"),
    )
    order_count = F.col("orders")
    touch_count = F.col("touches")
    middle_share = F.when(
        touch_count > 2, (1 - 2 * ENDPOINT_CREDIT_SHARE) / (touch_count - 2)
    ).otherwise(0.0)
    backward_pass = with_running_aggregates(
        materialize(forward_pass, "touch-counts"),
        partition_keys,
        -hour,
        [F.desc("moment"), is_order.desc()],
        later_orders=total(order_count),
        linear=total(order_count / touch_count),
        middle=total(order_count * middle_share),
        per_weight=total(order_count / F.col("weights")),
    )

    # Every touch gets the middle share; each order then adjusts its first and last touches to the endpoint share.
    endpoint_adjustment = order_count * (
        F.when(touch_count > 2, ENDPOINT_CREDIT_SHARE).otherwise(0.5) - middle_share
    )
    decay_credit = F.col("weight") * F.col("per_weight")
    touch_credit = _credit_struct(
        "touch", F.col("later_orders"), F.col("linear"), F.col("middle"), decay_credit
    )
    endpoint_credits = [
        _credit_struct(endpoint, F.lit(0), F.lit(0.0), endpoint_adjustment, F.lit(0.0))
        for endpoint in ("first", "last")
    ]
    return (
        backward_pass.filter(F.col("later_orders").isNotNull())
        .select(
            F.inline(
                F.when(is_order, F.array(*endpoint_credits)).otherwise(
                    F.array(touch_credit)
                )
            )
        )
        .groupBy("source")
        .agg(*sums("touches", "linear_credit", "position_credit", "decay_credit"))
    )


def _credit_struct(
    touch_col: str, touch_count: Column, linear: Column, position: Column, decay: Column
) -> Column:
    return F.struct(
        F.col(f"{touch_col}.source").alias("source"),
        touch_count.cast("bigint").alias("touches"),
        linear.alias("linear_credit"),
        position.alias("position_credit"),
        decay.alias("decay_credit"),
    )


def _build_touch_timeline(
    orders: DataFrame, installs: DataFrame, half_life: int
) -> DataFrame:
    """Build a timeline of weighted touches and per-timestamp order counts for devices that have both.

    Only weight ratios matter, so weights can be computed relative to any `origin`. A bad device clock could
    put installs centuries apart and overflow the weights, so each era (time bucket) in which a device has
    installs gets its own origin and a copy of all earlier touches. Typical devices have a single era.
    """
    touches = installs.select(
        DEVICE,
        F.col("install_datetime").alias("moment"),
        nulls_last_sort_key(INSTALL_ORDER, ["source"]).alias("touch"),
    )
    order_counts = orders.groupBy(DEVICE, F.col("booked_at").alias("moment")).agg(
        F.count("*").alias("orders")
    )
    timeline = materialize(
        union_by_name(touches, order_counts).filter(F.col(DEVICE).isNotNull()),
        "touches",
    )
    event_time = F.col("moment")
    is_touch = F.col("touch").isNotNull()
    device_origins = (
        timeline.groupBy(
            DEVICE, time_bucket(event_time, half_life * HALF_LIVES_PER_ERA)
        )
        .agg(
            F.min(F.when(is_touch, event_time)).alias("origin"),
            F.max(F.when(~is_touch, event_time)).alias("last_order"),
        )
        .groupBy(DEVICE)
        .agg(
            F.collect_list("origin").alias("origins"),
            F.max("last_order").alias("last_order"),
        )
    )
    current_origin = F.array_max(
        F.filter("origins", lambda origin: origin <= event_time)
    )
    origins = F.filter(
        "origins",
        lambda origin: (origin == current_origin)
        | (is_touch & (origin > current_origin)),
    )
    return (
        salted_join(timeline, device_origins, [DEVICE], "inner")
        .filter(event_time <= F.col("last_order"))
        .select(*timeline.columns, F.explode(origins).alias("origin"))
        .withColumn(
            "weight",
            F.when(
                is_touch,
                F.pow(2, exact_seconds_between("origin", event_time) / half_life),
            ),
        )
    )


def multi_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    half_life: int = WEEK,
) -> DataFrame:
    """Attribute app orders to sources using the linear, position-based and time-decay models."""
    funnel = filter_to_ordering_devices(Funnel.open(spark, data_dir, calendar))
    return allocate_credit(funnel.app_orders, funnel.distinct_installs, half_life)
