"""Top-of-funnel metrics: visits, clicks and ad spend.

Rows are aggregated by raw tracker name or tag before classification, so the rules run once per value and day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.numbers import sums
from funnelworks.functions.rules import CLICK_RULES, WEB_VISIT_RULES, RuleBook
from funnelworks.functions.times import day_of
from funnelworks.plans.inputs import classify_tags, classify_trackers
from funnelworks.terms import CHANNEL_DAY_KEY, MONEY_TYPE, WEB


def sum_visits(sessions: DataFrame, rules: RuleBook) -> DataFrame:
    """Sum site visits per day and source, reported as clicks on the web platform."""
    tag_counts = sessions.groupBy("date", "utm_source", "traffic_source").agg(
        F.sum("visits").alias("clicks")
    )
    classified = classify_tags(tag_counts, rules, source=WEB_VISIT_RULES).withColumn(
        "ad_category", F.lit(WEB)
    )
    return classified.groupBy(*CHANNEL_DAY_KEY).agg(*sums("clicks"))


def count_clicks(clicks: DataFrame, rules: RuleBook) -> DataFrame:
    """Count tracking-link clicks per day, source and platform. Repeated clicks are not deduplicated."""
    date_col = day_of("click_datetime").alias("date")
    tracker_counts = clicks.groupBy(date_col, "tracker_name").agg(
        F.count("*").alias("clicks")
    )
    return (
        classify_trackers(tracker_counts, rules, CLICK_RULES)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(*sums("clicks"))
    )


def aggregate_spend_by_campaign(spend: DataFrame) -> DataFrame:
    """Sum ad clicks and cost per day and campaign, including spend planned for future dates."""
    return spend.groupBy("date", "source", "campaign", "ad_category").agg(
        *_spend_aggregations()
    )


def aggregate_spend_by_channel(spend: DataFrame, run_day: date) -> DataFrame:
    """Sum ad clicks and cost per day, source and platform, excluding spend planned for after the run day."""
    return (
        spend.filter(F.col("date") <= run_day)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(*_spend_aggregations())
    )


def _spend_aggregations() -> list[Column]:
    return [
        F.sum("clicks").alias("clicks"),
        F.sum("cost").cast(MONEY_TYPE).alias("cost"),
    ]
