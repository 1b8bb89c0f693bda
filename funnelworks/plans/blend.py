"""Combine orders, app bookings, installs, traffic and spend into one fact table, and allocate repeated measures.

The fact table has one row per order row, and each of them repeats the clicks, installs and cost of
its day, source and platform. A high-volume channel would heavily skew joins and windows at that grain.
However, all rows in a report cell get the same daily measures and the same allocations, so processing
is done on *cells*: one row per cell, with the number of fact rows that it represents. The report
is aggregated directly from the cells. Only `facts` expands them back to individual rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.numbers import equal_share
from funnelworks.operators.stacking import union_by_name
from funnelworks.sizing import get_shuffle_partitions
from funnelworks.terms import CHANNEL_DAY_KEY, REPORT_CELL_KEY

# Measures available only at the grain of day, source and platform.
DAILY_MEASURES = ("clicks", "ad_clicks", "installs", "cost")

# Values of the `side` column, which identifies each input, in join order.
ORDERS, APP_BOOKINGS, INSTALLS, TRAFFIC, SPEND = range(5)


def build_fact_cells(
    order_cells_df: DataFrame,
    app_bookings_df: DataFrame,
    installs_df: DataFrame,
    traffic_df: DataFrame | None = None,
    spend_df: DataFrame | None = None,
) -> DataFrame:
    """Build the cells of the fact table, each with its row count in fact_rows.

    Orders and app bookings in the same cell are merged into one row. Installs are attached to the rows
    that have app bookings, and traffic and spend to all rows of their day, source and platform. Unmatched
    input rows are kept as separate rows, and null dimensions never match. This is equivalent to a
    chain of full outer joins, but a union of the inputs needs only one shuffle.
    """
    input_dfs = [
        order_cells_df.selectExpr("*", f"{ORDERS} AS side"),
        app_bookings_df.selectExpr(
            *CHANNEL_DAY_KEY,
            "sphere AS spheres",
            "bookings AS am_bookings",
            f"{APP_BOOKINGS} AS side",
        ),
        installs_df.selectExpr(*CHANNEL_DAY_KEY, "installs", f"{INSTALLS} AS side"),
    ]
    if traffic_df is not None:
        input_dfs.append(
            traffic_df.selectExpr(*CHANNEL_DAY_KEY, "clicks", f"{TRAFFIC} AS side")
        )
    if spend_df is not None:
        input_dfs.append(
            spend_df.selectExpr(
                *CHANNEL_DAY_KEY, "clicks AS ad_clicks", "cost", f"{SPEND} AS side"
            )
        )
    # Use a fixed partition count: cells are small in bytes, but their decimal columns are slow to process.
    combined_df = union_by_name(*input_dfs).repartition(
        get_shuffle_partitions(installs_df.sparkSession), *CHANNEL_DAY_KEY
    )
    return _attach_daily_measures(_merge_orders_and_bookings(combined_df))


def _merge_orders_and_bookings(combined_df: DataFrame) -> DataFrame:
    keys_not_null = " AND ".join(
        f"{dimension} IS NOT NULL" for dimension in REPORT_CELL_KEY
    )
    measures = [
        column
        for column in combined_df.columns
        if column not in (*REPORT_CELL_KEY, "side")
    ]
    return combined_df.groupBy(
        *REPORT_CELL_KEY,
        F.expr(f"if(side = {APP_BOOKINGS} AND {keys_not_null}, {ORDERS}, side)").alias(
            "side"
        ),
    ).agg(*(F.expr(f"max({measure}) AS {measure}") for measure in measures))


def _attach_daily_measures(cells_df: DataFrame) -> DataFrame:
    # A row with a null source or platform must not match any other, so it gets its own window partition.
    isolation_key = F.expr(
        "if(source IS NULL OR ad_category IS NULL, struct(side, spheres), NULL)"
    )
    channel_day_window = Window.partitionBy(*CHANNEL_DAY_KEY, "_alone")
    keep_condition = f"""
        CASE WHEN side < {INSTALLS} THEN true
             WHEN side = {INSTALLS} THEN _app_cells = 0
             ELSE side = _first_side END"""
    return (
        cells_df.withColumn("_alone", isolation_key)
        .withColumns(
            {
                **{
                    measure: F.max(measure).over(channel_day_window)
                    for measure in DAILY_MEASURES
                    if measure in cells_df.columns
                },
                "_app_cells": F.count("am_bookings").over(channel_day_window),
                "_first_side": F.min("side").over(channel_day_window),
            }
        )
        .filter(keep_condition)
        .withColumns(
            {
                "installs": F.expr(
                    f"if(side = {INSTALLS} OR am_bookings IS NOT NULL, installs, NULL)"
                ),
                "am_bookings": F.expr(f"if(side = {INSTALLS}, 0, am_bookings)"),
                "fact_rows": F.expr("coalesce(order_rows, 1)"),
            }
        )
        .drop("_alone", "_app_cells", "_first_side")
    )


def allocate_measures(cells_df: DataFrame) -> DataFrame:
    """Replace each repeated measure with its equal share per fact row, to two decimal places.

    Rounding remainders are not redistributed, so the shares may sum to slightly more or less than the total.
    """
    channel_day_window = Window.partitionBy(*CHANNEL_DAY_KEY)
    allocations = {
        measure: equal_share(
            measure,
            F.expr(f"sum(if({measure} IS NULL, NULL, fact_rows))").over(
                channel_day_window
            ),
        )
        for measure in DAILY_MEASURES
    }
    return cells_df.withColumns(
        {**allocations, "am_bookings": equal_share("am_bookings", F.col("fact_rows"))}
    )
