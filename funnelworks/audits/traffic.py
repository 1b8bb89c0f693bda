"""Detect suspicious traffic: click flooding and daily spikes or drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import sum_or_zero, sums
from funnelworks.functions.rules import CLICK_RULES
from funnelworks.functions.times import day_of
from funnelworks.operators.quantiles import median, build_ranked_histogram
from funnelworks.operators.series import to_daily_series
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.inputs import classify_trackers
from funnelworks.sources.schemas import TRACKER_CLICKS
from funnelworks.terms import CHANNEL_DAY_KEY

BURST_CLICKS = 20
BURST_FACTOR = 5

BASELINE_DAYS = 28
# Anomaly threshold in median absolute deviations (MAD). MIN_MAD avoids false positives on low-variance series.
MAD_THRESHOLD = 3
MIN_MAD = 2


def find_bursts(
    click_rows: DataFrame, min_clicks: int = BURST_CLICKS, factor: int = BURST_FACTOR
) -> DataFrame:
    """Find minutes in which a link's clicks reach both `min_clicks` and `factor` times its median per active minute."""
    minute_start = F.expr(
        "click_datetime - make_dt_interval(0, 0, 0, extract(SECOND FROM click_datetime))"
    )
    clicks_per_minute = (
        click_rows.filter(F.col("tracker_name").isNotNull())
        .groupBy("tracker_name", minute_start.alias("minute_start"))
        .agg(F.count("*").alias("clicks"))
    )
    # n clicks produce at most sqrt(2n) distinct per-minute counts, so the histogram stays small.
    baselines = (
        build_ranked_histogram(
            clicks_per_minute, ["tracker_name"], "clicks", few_values=True
        )
        .groupBy("tracker_name")
        .agg(median("clicks").alias("usual_clicks"))
    )
    clicks = F.col("clicks")
    candidates = clicks_per_minute.filter(clicks >= min_clicks)
    return candidates.join(baselines, "tracker_name").filter(
        clicks >= factor * F.col("usual_clicks")
    )


def click_bursts(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find minutes in which a tracking link's click count is both high and far above its median."""
    return find_bursts(Funnel.open(spark, data_dir, calendar).usable(TRACKER_CLICKS))


def flood_adjusted_clicks(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return daily clicks per source and platform, both raw and with burst minutes capped at the link's median."""
    funnel = Funnel.open(spark, data_dir, calendar)
    bursts = find_bursts(funnel.usable(TRACKER_CLICKS)).withColumns(
        {
            "date": day_of("minute_start"),
            "flood_clicks": F.col("clicks") - F.ceil("usual_clicks"),
        }
    )
    return (
        union_by_name(
            funnel.daily_clicks,
            classify_trackers(bursts.drop("clicks"), funnel.rules, CLICK_RULES),
        )
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(*sums("clicks"), sum_or_zero("flood_clicks").alias("flood_clicks"))
        .withColumn("adjusted_clicks", F.col("clicks") - F.col("flood_clicks"))
    )


def find_anomalies(daily_traffic: DataFrame, calendar: Calendar) -> DataFrame:
    """Find days whose clicks deviate from the trailing median of their source and platform.

    `spread` is the median absolute deviation, so an earlier outlier does not mask the next one.
    """
    keys = ("source", "ad_category")
    tolerance = MAD_THRESHOLD * MIN_MAD
    series = to_daily_series(
        daily_traffic, keys, ["clicks"], calendar.report_start, calendar.last_day
    )
    # Prune early: most series come from low-volume links whose entire range is within the tolerance.
    candidates = series.filter(
        F.array_max("clicks") - F.array_min("clicks") > tolerance
    )
    deviation = F.abs(F.col("clicks") - F.col("baseline"))
    return (
        candidates.withColumnRenamed("clicks", "series")
        .select(*keys, "series", F.posexplode("series").alias("day", "clicks"))
        .filter(F.col("day") >= BASELINE_DAYS)
        .withColumn(
            "before",
            F.slice(
                "series",
                F.greatest(F.col("day") - BASELINE_DAYS + 1, F.lit(1)),
                BASELINE_DAYS,
            ),
        )
        .withColumn("baseline", _array_median(F.col("before")))
        .filter(deviation > tolerance)
        .withColumn(
            "spread",
            _array_median(
                F.transform("before", lambda value: F.abs(value - F.col("baseline")))
            ),
        )
        .filter(deviation > MAD_THRESHOLD * F.col("spread"))
        .select(
            F.date_add(F.lit(calendar.report_start), "day").alias("date"),
            *keys,
            "clicks",
            "baseline",
            "spread",
            F.when(F.col("clicks") > F.col("baseline"), "spike")
            .otherwise("drop")
            .alias("direction"),
        )
    )


def traffic_anomalies(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find days on which a source's traffic spikes or drops, e.g. because of a broken tag or a stopped campaign."""
    return find_anomalies(
        Funnel.open(spark, data_dir, calendar).daily_traffic, calendar
    )


def _array_median(values: Column) -> Column:
    """Return the median of an array of exactly `BASELINE_DAYS` values."""
    sorted_values = F.sort_array(values)
    return (
        sorted_values[(BASELINE_DAYS - 1) // 2] + sorted_values[BASELINE_DAYS // 2]
    ) / 2
