"""Two views of CRM records: the ledger that the report aggregates, and the state of each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.business import Business
from funnelworks.functions.numbers import sum_where
from funnelworks.operators.picking import keep_first, keep_last
from funnelworks.terms import COMMISSION_TYPE, MONEY_TYPE

# Order outcome measures from the CRM and their data types.
OUTCOME_TYPES = {
    "closed": "bigint",
    "cancel": "bigint",
    "closed_total": MONEY_TYPE,
    "cancel_total": MONEY_TYPE,
    "total": MONEY_TYPE,
    "comission": COMMISSION_TYPE,
}

LEDGER_KEY = ("id", "keydate", "status")
ENTRY_DETAILS = ("sourcetype", "basesphere", "sphere")

# An order's latest record is the one that sorts last by these columns.
RECENCY_ORDER = ("date", "status", "total", "basesphere", "sourcetype")
STATE_COLUMNS = (
    "id",
    "date",
    "status",
    "basesphere",
    "sphere",
    "total",
    "sourcetype",
    "comission",
    "first_date",
)


def compute_status_measures(records_df: DataFrame, business: Business) -> DataFrame:
    """Compute closed and cancelled counts and amounts per group of matching records.

    Commission is a grouping key and is not summed: a duplicate record doubles the count and the
    amount, but its commission is counted once.
    """
    return _with_outcomes(_aggregate_matching_records(records_df), business).select(
        *LEDGER_KEY, *ENTRY_DETAILS, *OUTCOME_TYPES
    )


def ledger(records_df: DataFrame, business: Business) -> DataFrame:
    """Return one `compute_status_measures` row per order, day and status: the first by entry channel and category."""
    sort_cols = ("sourcetype", "basesphere", "comission")
    deduped_df = keep_first(
        _aggregate_matching_records(records_df),
        LEDGER_KEY,
        sort_cols,
        carry=("sphere", "entries", "total"),
    )
    return _with_outcomes(deduped_df, business).select(
        *LEDGER_KEY, "sphere", *OUTCOME_TYPES
    )


def _aggregate_matching_records(records_df: DataFrame) -> DataFrame:
    return (
        records_df.withColumnRenamed("date", "keydate")
        .groupBy(*LEDGER_KEY, *ENTRY_DETAILS, "comission")
        .agg(
            F.count("id").alias("entries"),
            F.sum("total").cast(MONEY_TYPE).alias("total"),
        )
    )


def _with_outcomes(grouped_df: DataFrame, business: Business) -> DataFrame:
    def measure_or_zero(condition: Column, measure: str) -> Column:
        return F.when(condition, F.col(measure)).otherwise(0)

    return grouped_df.withColumns(
        {
            "closed": measure_or_zero(business.is_closed(), "entries"),
            "cancel": measure_or_zero(business.is_cancelled(), "entries"),
            "closed_total": measure_or_zero(business.is_closed(), "total"),
            "cancel_total": measure_or_zero(business.is_cancelled(), "total"),
        }
    )


def get_current_state(records_df: DataFrame) -> DataFrame:
    """Return the latest record for each order, with the date it first appeared in the CRM as first_date."""
    return merge_states(
        records_df.filter(F.col("id").isNotNull()).withColumn(
            "first_date", F.col("date")
        )
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into the latest one per order. Row order and duplicates do not affect the result."""
    latest_df = keep_last(
        states,
        ["id"],
        RECENCY_ORDER,
        ["sphere", "comission"],
        first_date=F.min("first_date"),
    )
    return latest_df.select(*STATE_COLUMNS)


def build_state_aggregates(business: Business) -> dict[str, Column]:
    """Build aggregates over order states: total, closed and cancelled counts, and closed revenue and commission."""
    is_closed = business.is_closed()
    return {
        "orders": F.count("*"),
        "closed": F.count_if(is_closed),
        "cancel": F.count_if(business.is_cancelled()),
        "closed_total": sum_where(is_closed, "total").cast(MONEY_TYPE),
        "comission": sum_where(is_closed, "comission").cast(COMMISSION_TYPE),
    }


def compute_status_changes(records_df: DataFrame) -> DataFrame:
    """Return one row per period in which an order's status was unchanged, with the previous and next statuses.

    Records are first aggregated to one per order and day, so window partitions are bounded by the number of days.
    """
    order_window = Window.partitionBy("id").orderBy("valid_from")
    return (
        records_df.dropna(subset=["id", "status"])
        .groupBy("id", F.col("date").alias("valid_from"))
        .agg(F.max("status").alias("status"))
        .withColumn("previous_status", F.lag("status").over(order_window))
        .filter(~F.col("status").eqNullSafe(F.col("previous_status")))
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(order_window),
                "next_status": F.lead("status").over(order_window),
            }
        )
    )


def compute_status_periods(records_df: DataFrame) -> DataFrame:
    """Return each order's SCD Type 2 status history; valid_to is exclusive, and null for the current status."""
    return compute_status_changes(records_df).select(
        "id",
        "valid_from",
        "valid_to",
        "status",
        "previous_status",
        F.isnull("valid_to").alias("is_current"),
    )
