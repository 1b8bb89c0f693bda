"""Join bookings to their CRM outcomes.

The report joins every conversion to every ledger row of its order, so some orders are counted
several times. Each joined row is an *order row*. A placeholder id can cause a large fan-out, so these
rows are pre-aggregated (`order_groups`) and only expanded for queries that need row-level output
(`order_rows`). The analyses count each order once (`attribute_unique_orders`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.numbers import sums
from funnelworks.functions.payloads import is_valid_order_id
from funnelworks.operators.picking import keep_first
from funnelworks.operators.skew import fan_out_join, salted_join
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.crm import OUTCOME_TYPES
from funnelworks.terms import CHANNEL_KEY, CHANNEL_DAY_KEY, DEVICE, REPORT_CELL_KEY

APP_ORIGIN = "app"
WEB_ORIGIN = "web"

# Join key between an order group and its ledger rows.
ORDER_SPHERE_KEY = ("id", "crm_sphere")


def conversion_groups(
    app_booking_counts: DataFrame, web_bookings: DataFrame
) -> DataFrame:
    """Union app and web conversions, with each row representing `copies` identical conversions.

    Bookings that are not conversions get 0 copies rather than being filtered out, which lets Spark
    reuse the shuffle of `app_booking_counts` for the daily booking count.
    """
    return union_by_name(
        app_booking_counts.selectExpr(
            "id", *CHANNEL_DAY_KEY, "sphere", "if(id IS NULL, 0, events) AS copies"
        ),
        web_bookings.selectExpr("*", "1L AS copies"),
    )


def select_joinable_outcomes(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with a non-null id, renaming sphere to avoid a column name collision in the join."""
    return ledger.filter(F.col("id").isNotNull()).withColumnRenamed(
        "sphere", "crm_sphere"
    )


def order_groups(
    conversions: DataFrame, outcomes: DataFrame, hot_keys_df: DataFrame
) -> DataFrame:
    """Join each conversion group to the count and sums of its order's ledger rows, per CRM category.

    Aggregating before the join makes an order with M conversions and N ledger rows cost M + N rather than M * N.
    """
    # An order has only one ledger row per day and status, so the aggregation can share the join's shuffle on id.
    ledger_totals = (
        outcomes.repartition("id")
        .groupBy(*ORDER_SPHERE_KEY)
        .agg(F.count("*").alias("ledger_rows"), *sums(*OUTCOME_TYPES))
    )
    return salted_join(conversions, ledger_totals, ["id"], hot=hot_keys_df).withColumns(
        {
            "spheres": _resolve_sphere(),
            "rows_per_copy": F.coalesce("ledger_rows", F.lit(1)),
        }
    )


def order_cells(groups: DataFrame) -> DataFrame:
    """Compute the count and measure totals of `order_rows` per report cell."""
    # Cast the operands to narrower decimals, since a product that exceeds precision 38 would lose scale.
    outcome_sums = [
        F.expr(
            f"sum(copies * {measure})"
            if data_type == "bigint"
            else f"CAST(sum(CAST(copies AS decimal(12,0)) * CAST({measure} AS decimal(25,8))) AS {data_type})"
        ).alias(measure)
        for measure, data_type in OUTCOME_TYPES.items()
    ]
    return (
        groups.groupBy(*REPORT_CELL_KEY)
        .agg(
            F.expr("sum(copies * rows_per_copy) AS order_rows"),
            F.expr("sum(bookings * rows_per_copy) AS ym_bookings"),
            *outcome_sums,
        )
        .filter(F.col("order_rows") > 0)
    )


def order_rows(
    conversions: DataFrame, outcomes: DataFrame, hot_keys_df: DataFrame
) -> DataFrame:
    """Return one row per conversion and matching ledger row, keeping conversions with no CRM match."""
    joined = fan_out_join(
        conversions.filter(F.col("copies") > 0), outcomes, ["id"], hot_keys_df
    )
    return joined.select(
        "id",
        *CHANNEL_DAY_KEY,
        _resolve_sphere().alias("spheres"),
        "bookings",
        *OUTCOME_TYPES,
    )


def _resolve_sphere() -> Column:
    return F.coalesce("sphere", "crm_sphere")


def get_first_order_events(valid_bookings: DataFrame) -> DataFrame:
    """Return the first event for each app order, with the order's event count and distinct device count."""
    return keep_first(
        valid_bookings.withColumnRenamed("event_datetime", "booked_at"),
        ["id"],
        ["booked_at", DEVICE, "sphere"],
        ["date"],
        reports=F.count("*"),
        devices=F.count_distinct(DEVICE),
    ).select("id", "booked_at", "date", DEVICE, "sphere", "reports", "devices")


def deduplicate_orders(
    app_orders: DataFrame, web_bookings: DataFrame, details: Sequence[str] = ()
) -> DataFrame:
    """Return one row per order, with its origin, date, `details` columns and sphere.

    App rows take precedence over web rows. Among web rows, the earliest is kept, with ties broken by `details`.
    """
    app_df = app_orders.select(
        "id", F.lit(APP_ORIGIN).alias("origin"), "date", *details, "sphere"
    )
    web_df = web_bookings.filter(is_valid_order_id("id")).select(
        "id", F.lit(WEB_ORIGIN).alias("origin"), "date", *details
    )
    return keep_first(
        union_by_name(app_df, web_df), ["id"], ["origin", "date", *details], ["sphere"]
    )


def attribute_unique_orders(
    app_orders: DataFrame, first_touch: DataFrame, web_bookings: DataFrame
) -> DataFrame:
    """Attribute each order to a source and platform, deduplicating with `deduplicate_orders`."""
    attributed = salted_join(
        app_orders, first_touch.select(DEVICE, *CHANNEL_KEY), [DEVICE]
    )
    return deduplicate_orders(attributed, web_bookings, details=CHANNEL_KEY)


def with_crm_state(orders: DataFrame, crm_state: DataFrame) -> DataFrame:
    """Add each order's latest status, total and commission. The CRM sphere takes precedence over the app's."""
    outcomes = crm_state.select(
        "id", F.col("sphere").alias("crm_sphere"), "status", "total", "comission"
    )
    joined = orders.join(outcomes, "id", "left")
    return joined.withColumn("sphere", F.coalesce("crm_sphere", "sphere")).drop(
        "crm_sphere"
    )
