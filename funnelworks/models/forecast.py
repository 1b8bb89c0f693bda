"""Forecast daily order counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio
from funnelworks.operators.series import fill_missing_days
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.orders import deduplicate_orders, with_crm_state
from funnelworks.sizing import broadcast_if_small
from funnelworks.sources.schemas import VENUE_SPHERES, WEB_SESSIONS

# Half-life of the exponentially decaying recency weights.
HALF_LIFE_DAYS = 28
# Fraction of the historical slope used to extrapolate the trend.
TREND_DAMPING = 0.5


def forecast_orders(
    orders: DataFrame, first_day: date, last_known_day: date, last_day: date
) -> DataFrame:
    """Forecast daily orders per origin and sphere after `last_known_day`, using the history up to that day.

    The forecast is the product of the origin's trend, its weekday seasonality and the sphere's relative volume.
    Individual spheres are too sparse to estimate their own trend or seasonality. Each window partition holds
    at most one row per sphere and day.
    """
    origin_window = Window.partitionBy("origin")
    actual = F.col("actual")
    day = F.col("day")
    deseasonalized = F.col("evened_out")

    def mean(value: Column, window: WindowSpec = origin_window) -> Column:
        """Return the recency-weighted mean over the history; days after `last_known_day` have no weight."""
        return ratio(
            F.sum(value * F.col("weight")).over(window), F.sum("weight").over(window)
        )

    slope = F.zeroifnull(
        ratio(
            mean(day * deseasonalized) - mean(day) * mean(deseasonalized),
            mean(day * day) - mean(day) ** 2,
        )
    )
    trend = mean(deseasonalized) + slope * (TREND_DAMPING * day - mean(day))
    return (
        fill_missing_days(
            orders.withColumn("actual", F.lit(1)),
            ["origin", "sphere"],
            ["actual"],
            first_day,
            last_day,
        )
        .withColumn("day", F.datediff("date", F.lit(last_known_day)))
        .withColumn("weight", F.when(day <= 0, F.pow(2, day / HALF_LIFE_DAYS)))
        .withColumn(
            "size",
            ratio(mean(actual, Window.partitionBy("origin", "sphere")), mean(actual)),
        )
        .withColumn(
            "pattern",
            ratio(
                mean(actual, Window.partitionBy("origin", F.weekday("date"))),
                mean(actual),
            ),
        )
        .withColumn("evened_out", F.coalesce(ratio(actual, "pattern"), mean(actual)))
        .withColumn(
            "forecast",
            F.greatest(trend, F.lit(0.0))
            * F.coalesce("pattern", F.lit(1.0))
            * F.col("size"),
        )
        .filter((day > 0) & (F.col("size") > 0))
        .select("origin", "sphere", "date", "actual", "forecast")
    )


def bookings_forecast(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    horizon_days: int = 14,
) -> DataFrame:
    """Backtest the last `horizon_days` days, returning forecast and actual orders per origin and venue category."""
    funnel = Funnel.open(spark, data_dir, calendar)
    orders_df = with_crm_state(
        deduplicate_orders(funnel.app_orders, funnel.usable(WEB_SESSIONS)),
        funnel.crm_state,
    )
    matched_df = orders_df.join(
        broadcast_if_small(funnel.tables[VENUE_SPHERES]), "sphere", "semi"
    )
    return forecast_orders(
        matched_df,
        calendar.report_start,
        calendar.last_day - timedelta(days=horizon_days),
        calendar.last_day,
    )
