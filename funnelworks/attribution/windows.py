"""Sensitivity of each source's credit to the length of the attribution window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.times import DAY, seconds
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.terms import CHANNEL_KEY, DEVICE


def attribution_windows(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    windows: Sequence[int] = (1, 7, 30, 90),
) -> DataFrame:
    """Count each source's app orders within each post-install attribution window (1, 7, 30 and 90 days by default).

    The report attributes orders to the first install with no time limit, including orders that predate it.
    Ad platforms use attribution windows, so these are the figures to compare with theirs.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    install_age = F.col("booked_at") - F.col("install_datetime")
    return (
        salted_join(
            funnel.in_period(funnel.app_orders), funnel.first_touch, [DEVICE], "inner"
        )
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(install_age < seconds(0)).alias("before_install"),
            *(
                F.count_if(install_age.between(seconds(0), seconds(days * DAY))).alias(
                    f"within_{days}d"
                )
                for days in windows
            ),
        )
    )
