"""Device journeys: the sequence of channel touches leading up to a device's first booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.rules import INSTALL_RULES
from funnelworks.operators.picking import nulls_last_sort_key
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.installs import INSTALL_ORDER, install_hour
from funnelworks.scratch import materialize
from funnelworks.terms import DEVICE


def journey_touches(funnel: Funnel) -> DataFrame:
    """Return each device's distinct installs up to its first valid booking, with their channel.

    The converted column flags devices that have booked. For other devices, every install counts as a touch.
    """
    first_bookings = funnel.valid_bookings.groupBy(DEVICE).agg(
        F.min("event_datetime").alias("booked_at")
    )
    installs = materialize(
        funnel.distinct_installs.filter(F.col(DEVICE).isNotNull()), "installs"
    )
    channel = funnel.rules.channel(INSTALL_RULES, F.col("source"))
    return (
        salted_join(installs, first_bookings, [DEVICE])
        .filter("booked_at IS NULL OR install_datetime <= booked_at")
        .select(
            DEVICE,
            *INSTALL_ORDER,
            channel.alias("channel"),
            F.isnotnull("booked_at").alias("converted"),
        )
    )


def device_journeys(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each device's ordered channel path up to its first booking, and whether it converted.

    A path is a single array value, so it must be assembled in one task. Touches are pre-sorted in hourly
    buckets so that only the channel names are shuffled to that task. The attribution models operate on
    the touches directly and never build a path.
    """
    touches = journey_touches(Funnel.open(spark, data_dir, calendar))
    sorted_channels = F.sort_array(
        F.collect_list(nulls_last_sort_key(INSTALL_ORDER, ["channel"]))
    )["channel"]
    return (
        touches.groupBy(DEVICE, "converted", install_hour().alias("hour"))
        .agg(sorted_channels.alias("channels"))
        .groupBy(DEVICE, "converted")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("hour", "channels")))["channels"]
            ).alias("path")
        )
        .select(
            DEVICE, "path", F.size("path").cast("bigint").alias("touches"), "converted"
        )
    )
