"""Install-to-booking conversion and time to first booking, by acquisition source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import sum_where
from funnelworks.functions.rules import INSTALL_RULES
from funnelworks.functions.times import DAY, day_of, whole_seconds_between
from funnelworks.operators.quantiles import quantile, build_ranked_histogram
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.terms import CHANNEL_KEY, DEVICE


def with_first_booking(funnel: Funnel) -> DataFrame:
    """Return devices acquired in the period, with `booked_at` set to the first valid booking since install, or null."""
    devices = materialize(
        funnel.in_period(funnel.first_touch).drop("install_timestamp"), "cohort"
    )
    bookings = materialize(
        funnel.in_period(funnel.valid_bookings).select(DEVICE, "event_datetime"),
        "bookings",
    )
    first_bookings = (
        salted_join(bookings, devices, [DEVICE], "inner")
        .filter(F.col("event_datetime") >= F.col("install_datetime"))
        .groupBy(DEVICE)
        .agg(F.min("event_datetime").alias("booked_at"))
    )
    return devices.join(first_bookings, DEVICE, "left")


def install_to_booking_lag(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count acquired and converted devices by source and platform, with percentiles of seconds to first booking."""
    devices = with_first_booking(Funnel.open(spark, data_dir, calendar))
    booking_lags = devices.withColumn(
        "lag", whole_seconds_between("install_datetime", "booked_at")
    )
    return (
        build_ranked_histogram(booking_lags, CHANNEL_KEY, "lag", devices=F.count("*"))
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.sum("devices").alias("devices"),
            F.sum("frequency").alias("bookers"),
            sum_where(F.col("lag") <= DAY, "frequency").alias("within_day"),
            quantile("lag", 50).alias("lag_p50"),
            quantile("lag", 90).alias("lag_p90"),
        )
    )


def conversion_curves(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the cumulative conversion rate of each channel's new devices by days since install.

    A naive rate would be biased against growing channels, whose devices have had less time to convert. This
    uses the Kaplan-Meier estimator: devices that have not booked yet are right-censored at the last report day.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    last_observed_date = F.coalesce(day_of("booked_at"), F.lit(calendar.last_day))
    age_window = Window.partitionBy("channel").orderBy("age_days")
    return (
        with_first_booking(funnel)
        .groupBy(
            funnel.rules.channel(INSTALL_RULES, F.col("source")).alias("channel"),
            F.datediff(last_observed_date, "date").alias("age_days"),
        )
        .agg(F.count("*").alias("leaving"), F.count("booked_at").alias("bookers"))
        .withColumn(
            "waiting",
            F.sum("leaving").over(
                Window.partitionBy("channel").orderBy(F.desc("age_days"))
            ),
        )
        .withColumn(
            "conversion",
            1 - F.product(1 - F.col("bookers") / F.col("waiting")).over(age_window),
        )
        .select("channel", "age_days", "waiting", "bookers", "conversion")
    )
