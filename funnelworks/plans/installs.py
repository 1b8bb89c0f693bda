"""Install deduplication, per-device ordering, first installs and daily counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.numbers import sums
from funnelworks.functions.rules import INSTALL_RULES, RuleBook
from funnelworks.functions.times import HOUR, day_of, time_bucket
from funnelworks.operators.picking import keep_first
from funnelworks.operators.running import number_rows
from funnelworks.plans.inputs import classify_trackers
from funnelworks.terms import CHANNEL_DAY_KEY, DEVICE

# Sort columns for a device's installs, each ascending with nulls last.
INSTALL_ORDER = ("install_timestamp", "install_datetime", "tracker_name")


def install_order() -> list[Column]:
    return [F.asc_nulls_last(column) for column in INSTALL_ORDER]


def install_hour() -> Column:
    """Return an hourly bucket that partitions a device's installs while preserving `INSTALL_ORDER`."""
    null_timestamp_offset = 2**63 // HOUR + 1
    fallback_bucket = null_timestamp_offset + time_bucket("install_datetime", HOUR)
    return F.coalesce(F.expr(f"install_timestamp div {HOUR}"), fallback_bucket)


def deduplicate_installs(installs: DataFrame, rules: RuleBook) -> DataFrame:
    """Deduplicate and classify installs. The `installs` column is the input row count, or 0 if the timestamp is null."""
    deduplicated = installs.groupBy(DEVICE, *INSTALL_ORDER).agg(
        F.count("install_timestamp").alias("installs")
    )
    classified = classify_trackers(deduplicated, rules, INSTALL_RULES)
    return classified.select(
        DEVICE, *INSTALL_ORDER, "source", "ad_category", "installs"
    )


def number_by_device(distinct_installs: DataFrame) -> DataFrame:
    """Number each device's distinct installs from 1. Installs with a null device id share one sequence."""
    numbered = number_rows(
        distinct_installs, [DEVICE], install_hour(), install_order(), "number"
    )
    return numbered.select(
        DEVICE, "number", *INSTALL_ORDER, "source", "ad_category", "installs"
    )


def get_first_installs(installs: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the time and tracker of each device's first install, plus any `aggregations` over all its installs."""
    return keep_first(
        installs.filter(F.col(DEVICE).isNotNull()),
        [DEVICE],
        INSTALL_ORDER,
        **aggregations,
    )


def count_daily(installs: DataFrame, rules: RuleBook, start_date: date) -> DataFrame:
    """Count installs per day, source and platform. Each reinstall is counted under its own tracker."""
    tracker_counts = (
        installs.groupBy(day_of("install_datetime").alias("date"), "tracker_name")
        .agg(F.count("install_timestamp").alias("installs"))
        .filter(F.col("date") >= start_date)
    )
    return (
        classify_trackers(tracker_counts, rules, INSTALL_RULES)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(*sums("installs"))
    )
