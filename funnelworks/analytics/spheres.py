"""Order outcome and cross-sell metrics by venue category (sphere)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio, sums
from funnelworks.functions.times import month_of
from funnelworks.operators.quantiles import median, build_ranked_histogram
from funnelworks.plans.crm import build_state_aggregates
from funnelworks.plans.funnel import Funnel
from funnelworks.sizing import broadcast_if_small
from funnelworks.sources.schemas import VENUE_SPHERES
from funnelworks.terms import COMMISSION_TYPE, DEVICE, MONEY_TYPE


def sphere_order_outcomes(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate cancellations, revenue and days to close for all CRM orders by month, category and entry channel."""
    group_keys = ["month", "sphere", "sourcetype"]
    funnel = Funnel.open(spark, data_dir, calendar)
    orders = funnel.crm_state.withColumns(
        {
            "month": month_of("first_date"),
            "days_to_close": F.when(
                funnel.business.is_closed(), F.datediff("date", "first_date")
            ),
        }
    )
    finished_count = F.sum("closed") + F.sum("cancel")
    return (
        build_ranked_histogram(
            orders,
            group_keys,
            "days_to_close",
            few_values=True,
            **build_state_aggregates(funnel.business),
        )
        .groupBy(*group_keys)
        .agg(
            *sums("orders", "closed", "cancel"),
            (F.sum("orders") - finished_count).alias("still_open"),
            ratio(F.sum("cancel"), finished_count).alias("cancel_rate"),
            F.sum("closed_total").cast(MONEY_TYPE).alias("closed_total"),
            F.sum("comission").cast(COMMISSION_TYPE).alias("comission"),
            median("days_to_close").alias("median_days_to_close"),
        )
    )


def sphere_cross_sell(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the app customers who booked each pair of venue categories, with confidence and lift.

    Customers are pre-aggregated by basket (their distinct set of listed categories). Pairs are generated
    from those few baskets, so the pair count is bounded by the lookup table rather than the data volume.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    baskets = (
        funnel.app_orders.filter(F.col(DEVICE).isNotNull())
        .join(broadcast_if_small(funnel.tables[VENUE_SPHERES]), "sphere", "semi")
        .groupBy(DEVICE)
        .agg(F.sort_array(F.collect_set("sphere")).alias("basket"))
        .groupBy("basket")
        .count()
    )
    # Null acts as an "any category" wildcard, so the pairs also include per-category and overall customer counts.
    basket_with_wildcard = F.array_append("basket", F.lit(None).cast("string"))
    pair_counts = (
        baskets.withColumn("sphere", F.explode(basket_with_wildcard))
        .withColumn("other_sphere", F.explode(basket_with_wildcard))
        .groupBy("sphere", "other_sphere")
        .agg(F.sum("count").alias("shared"))
    )
    base_rate = F.max(F.when(F.isnull("sphere"), F.col("confidence"))).over(
        Window.partitionBy("other_sphere")
    )
    return (
        pair_counts.withColumn(
            "customers", F.max("shared").over(Window.partitionBy("sphere"))
        )
        .withColumn("confidence", ratio("shared", "customers"))
        .withColumn("lift", ratio("confidence", base_rate))
        .select("sphere", "other_sphere", "customers", "shared", "confidence", "lift")
        .filter(F.col("sphere") != F.col("other_sphere"))
    )
