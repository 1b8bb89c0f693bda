"""Aggregate and format allocated facts into the published report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.business import Business
from funnelworks.functions.channels import paid_label
from funnelworks.functions.numbers import sum_or_zero, whole
from funnelworks.plans.blend import DAILY_MEASURES
from funnelworks.plans.crm import OUTCOME_TYPES
from funnelworks.sizing import broadcast_if_small
from funnelworks.terms import REPORT_CELL_KEY, UNKNOWN_CHANNEL, UNKNOWN_SPHERE

DIMENSIONS = ("date", "source", "ad_no_ad", "ad_category", "spheres")
FUNNEL_MEASURES = ("clicks", "ad_clicks", "installs", "bookings", "cost")
MONEY_MEASURES = ("closed_total", "cancel_total", "total", "comission")
MEASURES = (*FUNNEL_MEASURES, "cancel", "closed", *MONEY_MEASURES)


def fill_null_dimensions(facts: DataFrame) -> DataFrame:
    """Fill null dimensions with default labels. This must run after the fact joins, where null keys do not match."""
    return facts.fillna(
        {
            "source": UNKNOWN_CHANNEL,
            "ad_category": UNKNOWN_CHANNEL,
            "spheres": UNKNOWN_SPHERE,
        }
    )


def add_paid_label(df: DataFrame, business: Business) -> DataFrame:
    return df.withColumn("ad_no_ad", paid_label("source", business.paid_sources))


def aggregate_report(allocated_cells: DataFrame, business: Business) -> DataFrame:
    """Aggregate allocated cells to one row per day, source code, platform and sphere, treating null measures as 0."""
    daily_sums = [
        whole(F.expr(f"coalesce(sum({measure} * fact_rows), 0)")).alias(measure)
        for measure in DAILY_MEASURES
    ]
    bookings = whole(
        F.expr(
            "coalesce(sum(ym_bookings), 0) + coalesce(sum(am_bookings * fact_rows), 0)"
        )
    )
    outcome_sums = [
        sum_or_zero(measure).cast(data_type).alias(measure)
        for measure, data_type in OUTCOME_TYPES.items()
    ]
    totals = (
        fill_null_dimensions(allocated_cells)
        .groupBy(*REPORT_CELL_KEY)
        .agg(*daily_sums, bookings.alias("bookings"), *outcome_sums)
    )
    return add_paid_label(totals, business).select(
        *DIMENSIONS, *FUNNEL_MEASURES, *OUTCOME_TYPES
    )


def filter_before_run_day(df: DataFrame, run_day: date) -> DataFrame:
    return df.filter(F.col("date") < run_day)


def label(rollup: DataFrame, source_labels: DataFrame) -> DataFrame:
    """Replace source codes with their display names.

    Rows are not re-aggregated, so a raw source that already equals a label remains a separate row.
    """
    labelled = rollup.join(broadcast_if_small(source_labels), "source", "left")
    return labelled.withColumn("source", F.coalesce("label", "source")).select(
        *rollup.columns
    )


def format_report_columns(rollup: DataFrame) -> DataFrame:
    """Round the monetary columns and select all columns in the published order."""
    return rollup.withColumns(
        {measure: whole(measure) for measure in MONEY_MEASURES}
    ).select(*DIMENSIONS, *MEASURES)
