"""Ad spend breakdowns by campaign and venue category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio, sum_or_zero
from funnelworks.functions.times import month_of
from funnelworks.operators.skew import null_safe_join
from funnelworks.plans.funnel import Funnel
from funnelworks.terms import CHANNEL_DAY_KEY, MONEY_TYPE, UNKNOWN_SPHERE


def allocate_cost(daily_spend: DataFrame, orders: DataFrame) -> DataFrame:
    """Allocate daily cost across venue categories (`sphere`) by order count, using the largest-remainder method.

    The arithmetic uses integer units of 0.0001, so the allocations sum to the cost with no rounding error.
    """
    order_counts = (
        orders.fillna({"sphere": UNKNOWN_SPHERE})
        .groupBy(*CHANNEL_DAY_KEY, "sphere")
        .agg(F.count("*").alias("orders"))
    )
    channel_day_window = Window.partitionBy(*CHANNEL_DAY_KEY)
    unallocated_units = F.col("units") - F.sum("share").over(channel_day_window)
    remainder_rank = F.row_number().over(
        channel_day_window.orderBy(F.desc("remainder"), "sphere")
    )
    return (
        daily_spend.filter(F.col("cost").isNotNull())
        .join(order_counts, list(CHANNEL_DAY_KEY), "left")
        .fillna({"sphere": UNKNOWN_SPHERE, "orders": 0})
        .withColumn("units", F.expr("CAST(abs(cost) * 10000 AS decimal(25,0))"))
        .withColumn("weight", F.expr("CAST(greatest(orders, 1) AS decimal(12,0))"))
        .withColumn("weights", F.sum("weight").over(channel_day_window))
        .withColumn("remainder", F.expr("units * weight % weights"))
        .withColumn(
            "share",
            F.expr("CAST((units * weight - remainder) / weights AS decimal(25,0))"),
        )
        .withColumn(
            "share", F.col("share") + (remainder_rank <= unallocated_units).cast("int")
        )
        .selectExpr(
            *CHANNEL_DAY_KEY,
            "sphere",
            "orders",
            f"CAST(if(cost < 0, -share, share) * 0.0001 AS {MONEY_TYPE}) AS cost",
        )
    )


def exact_cost_allocation(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Allocate ad cost to venue categories by order count, so that the allocations sum exactly to the spend."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return allocate_cost(funnel.daily_spend, funnel.credited_orders)


def top_campaigns(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` campaigns by cost for each source and month, with cost per click and share of spend."""
    group_keys = ["month", "source"]
    campaigns = (
        Funnel.open(spark, data_dir, calendar)
        .spend.filter(
            (F.col("date") < calendar.run_day) & F.col("campaign").isNotNull()
        )
        .groupBy(month_of("date").alias("month"), "source", "campaign")
        .agg(
            sum_or_zero("cost").cast(MONEY_TYPE).alias("cost"),
            sum_or_zero("clicks").alias("clicks"),
        )
    )
    # Filtering directly on the rank lets each task shuffle only its local top N (WindowGroupLimit). Adding a
    # windowed sum would disable that optimization, so the totals are aggregated separately.
    cost_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("cost"), "campaign")
    )
    top_ranked = campaigns.withColumn("place", cost_rank).filter(
        F.col("place") <= top_n
    )
    source_totals = campaigns.groupBy(*group_keys).agg(
        F.sum("cost").alias("source_cost")
    )
    return null_safe_join(top_ranked, source_totals, group_keys).select(
        *group_keys,
        "place",
        "campaign",
        "cost",
        "clicks",
        ratio("cost", "clicks").alias("cost_per_click"),
        ratio("cost", "source_cost").alias("cost_share"),
    )
