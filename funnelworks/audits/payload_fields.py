"""Inventory of app payload fields, used to detect schema drift before it breaks the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.strict_json import extract_leaf_paths
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize


def payload_field_inventory(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """List each JSON path and type per event name, with its share of payloads and its first and last seen dates.

    Payloads are parsed map-side, so only counts are shuffled. Events without a payload are excluded.
    """
    events = Funnel.open(spark, data_dir, calendar).events.filter(
        F.col("event_json").isNotNull()
    )
    # Append a null sentinel leaf to each payload, so the null path holds the total payload count per event name.
    leaves = events.select(
        "event_name",
        "date",
        F.inline(F.array_append(extract_leaf_paths(F.col("event_json")), None)),
    )
    agg_exprs = (
        F.count("*").alias("events"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    field_counts = materialize(
        leaves.groupBy("event_name", "path", "value_type").agg(*agg_exprs),
        "payload-fields",
    )

    payload_counts = field_counts.filter("path IS NULL").selectExpr(
        "event_name", "events AS payloads"
    )
    return salted_join(
        field_counts.filter("path IS NOT NULL"),
        payload_counts,
        ["event_name"],
        null_safe=True,
    ).selectExpr(
        "event_name",
        "path",
        "value_type",
        "events",
        "events / payloads AS share",
        "first_date",
        "last_date",
    )
