"""Exact funnel metrics without the report's allocation, rounding or double counting, and a commission bridge."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio, sum_where
from funnelworks.functions.times import day_of
from funnelworks.operators.differences import compute_net_sums
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.crm import build_state_aggregates
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.report import label
from funnelworks.sources.schemas import SOURCE_LABELS
from funnelworks.terms import CHANNEL_KEY, CHANNEL_DAY_KEY, COMMISSION_TYPE


def exact_funnel(funnel: Funnel) -> DataFrame:
    """Aggregate the funnel to one row per complete day, source label and platform; unknown keys stay null.

    Venue category is omitted because traffic and spend are not available at that grain. No allocation
    is therefore needed, and every column reconciles with its input.
    """
    grouped_installs = funnel.distinct_installs.groupBy(
        day_of("install_datetime").alias("date"), *CHANNEL_KEY
    )
    daily_metrics = union_by_name(
        funnel.daily_traffic,
        funnel.daily_spend.withColumnRenamed("clicks", "ad_clicks"),
        grouped_installs.agg(F.count("*").alias("installs")),
        funnel.credited_orders.groupBy(*CHANNEL_DAY_KEY).agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in build_state_aggregates(funnel.business).items()
            )
        ),
    )
    return compute_net_sums(
        CHANNEL_DAY_KEY,
        label(funnel.in_period(daily_metrics), funnel.tables[SOURCE_LABELS]),
    ).fillna(0)


def exact_funnel_report(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the daily funnel by source and platform, with deduplicated installs and orders and unrounded amounts."""
    return exact_funnel(Funnel.open(spark, data_dir, calendar))


def commission_bridge(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    period_days: int = 28,
) -> DataFrame:
    """Decompose each channel's change in commission between the last `period_days` days and the preceding period.

    Commission = clicks * orders per click * commission per order. Each factor's effect is measured by
    substituting its new value for its old one, in that order. If either period has no clicks or no
    orders, the change cannot be decomposed and is reported as `other_effect`.
    """
    is_current_period = F.col("date") >= calendar.run_day - timedelta(days=period_days)
    period_factors = (
        exact_funnel(Funnel.open(spark, data_dir, calendar))
        .filter(F.col("date") >= calendar.run_day - timedelta(days=2 * period_days))
        .groupBy(*CHANNEL_KEY)
        .agg(
            _commission_factors(~is_current_period).alias("old"),
            _commission_factors(is_current_period).alias("new"),
        )
        .filter("old.comission != 0 OR new.comission != 0")
    )
    is_decomposable = (
        "isnotnull(old.conversion + new.conversion + old.value + new.value)"
    )
    return period_factors.selectExpr(
        *CHANNEL_KEY,
        "old.comission AS old_comission",
        "new.comission AS new_comission",
        f"if({is_decomposable}, (new.clicks - old.clicks) * old.conversion * old.value, 0) AS traffic_effect",
        f"if({is_decomposable}, new.clicks * (new.conversion - old.conversion) * old.value, 0) AS conversion_effect",
        f"if({is_decomposable}, new.clicks * new.conversion * (new.value - old.value), 0) AS value_effect",
        f"if({is_decomposable}, 0, double(new.comission - old.comission)) AS other_effect",
    )


def _commission_factors(in_period: Column) -> Column:
    clicks, orders, commission = (
        sum_where(in_period, measure) for measure in ("clicks", "orders", "comission")
    )
    return F.struct(
        clicks.alias("clicks"),
        ratio(orders, clicks).alias("conversion"),
        ratio(commission, orders).alias("value"),
        commission.cast(COMMISSION_TYPE).alias("comission"),
    )
