"""Linear regression of daily orders on same-day ad spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio
from funnelworks.operators.series import fill_missing_days
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.terms import CHANNEL_KEY, CHANNEL_DAY_KEY, MONEY_TYPE


def spend_response_fit(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Fit a least-squares regression of daily orders on daily cost for each source and platform with spend.

    Every complete day is an observation, including days with no spend or orders.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    period = (calendar.report_start, calendar.last_day)
    spend = funnel.daily_spend.filter(
        F.col("source").isNotNull() & F.col("date").between(*period)
    )
    orders = (
        funnel.order_credits.groupBy(*CHANNEL_DAY_KEY)
        .agg(F.count("*").alias("orders"))
        .join(spend.select(*CHANNEL_KEY).distinct(), list(CHANNEL_KEY), "semi")
    )
    cost_varies = F.min("cost") < F.max("cost")
    orders_vary = F.min("orders") < F.max("orders")
    slope = F.when(cost_varies, ratio(F.covar_pop("cost", "orders"), F.var_pop("cost")))
    return (
        fill_missing_days(
            union_by_name(spend, orders), CHANNEL_KEY, ["cost", "orders"], *period
        )
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.sum("cost").cast(MONEY_TYPE).alias("cost"),
            F.sum("orders").alias("orders"),
            slope.alias("slope"),
            (F.avg("orders") - slope * F.avg(F.col("cost").cast("double"))).alias(
                "intercept"
            ),
            F.when(
                orders_vary,
                slope * ratio(F.covar_pop("cost", "orders"), F.var_pop("orders")),
            ).alias("r_squared"),
        )
    )
