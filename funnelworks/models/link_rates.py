"""Estimate the booking rate of each tracking link, including links with very few devices.

Raw rates from small samples, such as one booking from two devices, are unreliable. Each link's rate is shrunk
towards its channel's rate, more strongly when the link has few devices or the between-link variance is low. That
variance is estimated from overdispersion, using a beta-binomial model fitted by the method of moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.analytics.first_bookings import with_first_booking
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio
from funnelworks.functions.rules import INSTALL_RULES
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize


def shrink_rates(links: DataFrame) -> DataFrame:
    """Add `channel_rate` and `estimated_rate` to per-link rows with `channel`, `devices` and `bookers` columns."""
    devices = F.col("devices").cast("double")
    bookers = F.col("bookers").cast("double")
    rate = F.sum(bookers) / F.sum(devices)
    degrees_of_freedom = F.count("*") - 1
    chi_square = ratio(
        F.sum(bookers * bookers / devices) - rate * F.sum(bookers), rate * (1 - rate)
    )
    # Intraclass correlation (ICC): the share of booking variance attributable to the link.
    icc = ratio(
        chi_square - degrees_of_freedom,
        F.sum(devices) - F.sum(devices**2) / F.sum(devices) - degrees_of_freedom,
    )
    channel_stats_df = links.groupBy("channel").agg(
        rate.alias("channel_rate"),
        F.least(F.greatest(icc, F.lit(0.0)), F.lit(1.0)).alias("due_to_link"),
    )
    link_weight = F.expr("devices * due_to_link / (1 + (devices - 1) * due_to_link)")
    estimated_rate = link_weight * bookers / devices + (1 - link_weight) * F.col(
        "channel_rate"
    )
    joined_df = salted_join(links, channel_stats_df, ["channel"], "inner")
    return joined_df.select(
        *links.columns, "channel_rate", estimated_rate.alias("estimated_rate")
    )


def tracker_booking_rates(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the booking probability of a new device per tracking link, comparable across small and large links."""
    funnel = Funnel.open(spark, data_dir, calendar)
    links_df = (
        with_first_booking(funnel)
        .groupBy(
            "tracker_name",
            funnel.rules.channel(INSTALL_RULES, F.col("source")).alias("channel"),
        )
        .agg(F.count("*").alias("devices"), F.count("booked_at").alias("bookers"))
    )
    return shrink_rates(materialize(links_df, "links"))
