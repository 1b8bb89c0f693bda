"""Approximate aggregations using sketches: bounded-size, mergeable summaries built in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.rules import INSTALL_RULES
from funnelworks.functions.times import month_of, week_of
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import TRACKER_CLICKS
from funnelworks.sources.store import Store
from funnelworks.terms import DEVICE

DAILY_REACH = "daily_reach"

# Sketch sizes and their error bounds.
REACH_LOG2_REGISTERS = 14  # HyperLogLog: standard error of 0.8%
OVERLAP_LOG2_ENTRIES = 18  # Theta: standard error of at most 0.2% of the union
QUANTILE_SKETCH_SIZE = 4096  # KLL: rank error of about 0.0007
TRACKED_LINKS = (
    4096  # Frequent items: overcounts by at most 0.05% of all clicks, never undercounts
)

# Large sketches are pre-aggregated into this many groups so that no single task has to merge them all.
MERGE_GROUPS = 64


def daily_reach_sketches(funnel: Funnel) -> DataFrame:
    """Build one HyperLogLog sketch of active devices per complete day and acquisition source."""
    active_days = (
        funnel.events.filter(F.col("date") < funnel.calendar.run_day)
        .select(DEVICE, "date")
        .dropna()
        .distinct()
    )
    return (
        active_days.join(funnel.first_touch.select(DEVICE, "source"), DEVICE, "left")
        .groupBy("date", "source")
        .agg(F.hll_sketch_agg(F.xxhash64(DEVICE), REACH_LOG2_REGISTERS).alias("sketch"))
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per day, week and month by merging the daily sketches."""
    periods = F.stack(
        F.lit(3),
        F.lit("day"),
        "date",
        F.lit("week"),
        week_of("date"),
        F.lit("month"),
        month_of("date"),
    )
    return (
        sketches.select(periods.alias("grain", "period_start"), "source", "sketch")
        .groupBy("grain", "period_start", "source")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"))
    )


def approx_channel_reach(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Persist daily sketches and use them to estimate active devices per acquisition source by day, week and month."""
    store = Store.at(spark, store_dir)
    with store.commit() as txn:
        txn.replace(
            DAILY_REACH, daily_reach_sketches(Funnel.open(spark, data_dir, calendar))
        )
    return reach_by_period(store.read(DAILY_REACH))


def approx_channel_overlap(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate, per pair of sources, the devices with installs attributed to both, which may have been paid for twice.

    Only sources defined by the install rules are paired, and the self-join is on sketches rather than device rows.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    sources = funnel.rules.sources(INSTALL_RULES)
    source_sketches = (
        funnel.installs.filter(
            F.col(DEVICE).isNotNull() & F.col("source").isin(sources)
        )
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("source", "merge_group")
        .agg(
            F.theta_sketch_agg(F.xxhash64(DEVICE), OVERLAP_LOG2_ENTRIES).alias("sketch")
        )
        .groupBy("source")
        .agg(F.theta_union_agg("sketch", OVERLAP_LOG2_ENTRIES).alias("sketch"))
    )
    source_sketches = materialize(source_sketches, "audiences")
    return (
        source_sketches.toDF("source_a", "a")
        .withColumn("source_b", F.explode(F.lit(sources).cast("array<string>")))
        .filter(F.col("source_a") < F.col("source_b"))
        .join(source_sketches.toDF("source_b", "b"), "source_b")
        .select(
            "source_a",
            "source_b",
            F.theta_sketch_estimate("a").alias("devices_a"),
            F.theta_sketch_estimate("b").alias("devices_b"),
            F.theta_sketch_estimate(
                F.theta_union("a", "b", OVERLAP_LOG2_ENTRIES)
            ).alias("devices_either"),
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias(
                "devices_both"
            ),
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of closed order values per category, by month and overall.

    The sketch stores integer units of 0.0001, so every estimate exactly matches a value in the data.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    closed_orders = funnel.crm_state.filter(
        funnel.business.is_closed() & F.col("total").isNotNull()
    ).select(
        "sphere",
        month_of("date").alias("month"),
        (F.col("total") * 10_000).cast("bigint").alias("units"),
    )
    sketches = closed_orders.groupingSets(
        [["sphere", "month"], ["sphere"]], "sphere", "month"
    ).agg(
        F.count("*").alias("orders"),
        F.kll_sketch_agg_bigint("units", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    return sketches.selectExpr(
        "sphere",
        "month",
        "orders",
        *(
            f"CAST(kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) * 0.0001 AS decimal(18,4)) AS p{percentile}"
            for percentile in (50, 90, 99)
        ),
    )


def approx_top_trackers(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find tracking links with at least 1% of a week's clicks, without shuffling the long tail of tracker names."""
    # At most 100 links can reach 1%; k=125 leaves headroom for links that pass only because they are overcounted.
    top_trackers = F.expr(f"approx_top_k(tracker_name, 125, {TRACKED_LINKS})")
    return (
        Funnel.open(spark, data_dir, calendar)
        .usable(TRACKER_CLICKS)
        .filter(F.col("tracker_name").isNotNull())
        .groupBy(week_of("click_datetime").alias("week_start"))
        .agg(top_trackers.alias("leaders"), F.count("*").alias("week_clicks"))
        .select(
            "week_start",
            F.inline("leaders").alias("tracker_name", "clicks"),
            "week_clicks",
        )
        .filter(F.col("clicks") * 100 >= F.col("week_clicks"))
    )
