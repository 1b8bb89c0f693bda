"""CRM order status transitions and revenue maturation (the time until a day's revenue is final)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio, sum_where, sums
from funnelworks.functions.times import month_of
from funnelworks.operators.quantiles import quantile, build_ranked_histogram
from funnelworks.plans.crm import compute_status_changes
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.orders import deduplicate_orders
from funnelworks.sources.schemas import CRM_ORDERS, WEB_SESSIONS
from funnelworks.terms import COMMISSION_TYPE


def revenue_maturation(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    ages_in_days: Sequence[int] = (0, 1, 3, 7, 14, 30),
) -> DataFrame:
    """Return the share of closed orders that closed within each of `ages_in_days` of booking, by origin and category.

    Revenue is attributed to the booking date, so the report always understates its most recent days;
    this measures by how much. Only bookings old enough to have reached the maximum age are included.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    mature_orders = (
        deduplicate_orders(funnel.app_orders, funnel.usable(WEB_SESSIONS))
        .filter(F.col("date") <= calendar.last_day - timedelta(days=max(ages_in_days)))
        .select("id", "origin", F.col("date").alias("booked_on"))
    )
    is_closed_by_age = F.col("days_to_close") <= F.col("age_days")
    return (
        mature_orders.join(funnel.crm_state.filter(funnel.business.is_closed()), "id")
        .groupBy(
            "origin", "sphere", F.datediff("date", "booked_on").alias("days_to_close")
        )
        .agg(F.count("*").alias("orders"), *sums("comission"))
        .withColumn("age_days", F.explode(F.lit(list(ages_in_days))))
        .groupBy("origin", "sphere", "age_days")
        .agg(
            sum_where(is_closed_by_age, "orders").alias("closed"),
            sum_where(is_closed_by_age, "comission")
            .cast(COMMISSION_TYPE)
            .alias("comission"),
            ratio(sum_where(is_closed_by_age, "orders"), F.sum("orders")).alias(
                "closed_share"
            ),
        )
    )


def crm_status_transitions(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count CRM status transitions per month, with the median and 90th percentile of days in the prior status."""
    status_changes = compute_status_changes(
        Funnel.open(spark, data_dir, calendar).usable(CRM_ORDERS)
    ).dropna(subset="valid_to")
    transitions = status_changes.withColumns(
        {"month": month_of("valid_to"), "days": F.datediff("valid_to", "valid_from")}
    )
    keys = ["month", "status", "next_status"]
    return (
        build_ranked_histogram(transitions, keys, "days", few_values=True)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("moves"),
            quantile("days", 50).alias("days_p50"),
            quantile("days", 90).alias("days_p90"),
        )
    )
