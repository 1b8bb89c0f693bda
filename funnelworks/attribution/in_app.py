"""In-app attribution of orders to venue checkouts and push notification opens.

Neither bookings nor the CRM record the venue or push campaign, so each order is attributed to its
device's latest matching event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.payloads import payload_text
from funnelworks.functions.times import DAY
from funnelworks.operators.asof import with_latest_event
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.crm import build_state_aggregates
from funnelworks.plans.events import EVENT_DEDUP_KEY
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import APP_EVENTS
from funnelworks.terms import CHECKOUT_EVENT, DEVICE, PUSH_OPEN_EVENT, VENUE_VIEW_EVENT

CHECKOUT_SECONDS = 1800


def venue_revenue(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    window: int = CHECKOUT_SECONDS,
) -> DataFrame:
    """Aggregate views, viewers and checkouts per venue, with the attributed orders, cancellations and commission.

    An order is attributed to the venue of its device's latest checkout in the preceding `window` seconds
    (30 minutes by default). Unmatched orders and events without a venue are grouped under the null venue,
    so every order from a completed day is counted exactly once.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    venue_events = _deduplicate_events(
        funnel,
        [VENUE_VIEW_EVENT, CHECKOUT_EVENT],
        venue=payload_text("event_json", "venue"),
    )
    is_view = F.col("event_name") == VENUE_VIEW_EVENT
    event_counts = venue_events.groupBy("venue").agg(
        F.count_if(is_view).alias("views"),
        F.count_distinct(F.when(is_view, F.col(DEVICE))).alias("viewers"),
        F.count_if(~is_view).alias("checkouts"),
    )
    orders = funnel.app_orders.filter(F.col("date") < calendar.run_day)
    attributed_orders = _attribute_orders_to_events(
        orders, venue_events.filter(~is_view), window
    ).select("id", "event.venue")
    return _join_order_outcomes(funnel, event_counts, attributed_orders)


def push_campaign_results(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    window: int = DAY,
) -> DataFrame:
    """Aggregate daily opens per push campaign, with the attributed orders and commission.

    An order is attributed to its device's latest open in the preceding `window` seconds (24 hours by default).
    It is reported on the date of that open, even if it was booked the next day.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    opens = _deduplicate_events(
        funnel, [PUSH_OPEN_EVENT], campaign=payload_text("event_json", "push")
    )
    grouped_opens = opens.groupBy("date", "campaign")
    open_counts = grouped_opens.agg(
        F.count("*").alias("opens"), F.count_distinct(DEVICE).alias("devices")
    )
    attributed_orders = _attribute_orders_to_events(
        funnel.app_orders, opens, window
    ).filter("event IS NOT NULL")
    results = _join_order_outcomes(
        funnel,
        open_counts,
        attributed_orders.select("id", "event.date", "event.campaign"),
    )
    return results.drop("cancel", "closed_total")


def _deduplicate_events(
    funnel: Funnel, event_names: list[str], **payload_columns: Column
) -> DataFrame:
    """Deduplicate the named events from completed days and replace their payload with `payload_columns`."""
    events = funnel.usable(APP_EVENTS).filter(
        APP_EVENTS.day() < funnel.calendar.run_day
    )
    distinct_events = (
        events.filter(F.col("event_name").isin(event_names))
        .select(*EVENT_DEDUP_KEY)
        .distinct()
    )
    enriched_events = distinct_events.withColumns(
        {"date": APP_EVENTS.day(), **payload_columns}
    )
    return materialize(enriched_events.drop("event_timestamp", "event_json"), "events")


def _attribute_orders_to_events(
    orders: DataFrame, events: DataFrame, window: int
) -> DataFrame:
    orders = orders.select("id", "booked_at", DEVICE)
    return with_latest_event(
        orders, events, [DEVICE], "booked_at", "event_datetime", window, name="event"
    )


def _join_order_outcomes(
    funnel: Funnel, event_counts: DataFrame, orders: DataFrame
) -> DataFrame:
    """Combine `event_counts` with the aggregated CRM outcomes of `orders`, like a null-safe full outer join.

    `orders` must contain only an id and the grouping keys of `event_counts`.
    """
    group_keys = [column for column in orders.columns if column != "id"]
    outcome_aggs = [
        agg.alias(name) for name, agg in build_state_aggregates(funnel.business).items()
    ]
    order_states = funnel.crm_state.select("id", "status", "total", "comission")
    combined = union_by_name(
        event_counts,
        orders.join(order_states, "id", "left").groupBy(*group_keys).agg(*outcome_aggs),
    )
    sum_exprs = [
        f"CAST(coalesce(sum({name}), 0) AS {dtype}) AS {name}"
        for name, dtype in combined.dtypes
        if name not in group_keys
    ]
    return combined.groupBy(*group_keys).agg(*map(F.expr, sum_exprs))
