"""Enrich validated input rows with their date, source, platform, venue category or commission.

These transformations are stateless and row-level, so the batch and streaming jobs share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.business import Business
from funnelworks.functions.channels import campaign_platform, tracker_platform
from funnelworks.functions.payloads import payload_order_id, payload_sphere
from funnelworks.functions.rules import (
    CLICK_RULES,
    INSTALL_RULES,
    WEB_ORDER_RULES,
    WEB_VISIT_RULES,
    RuleBook,
)
from funnelworks.functions.times import day_of
from funnelworks.sizing import broadcast_if_small
from funnelworks.terms import COMMISSION_TYPE, UNLISTED_SPHERE


def parse_events(events: DataFrame, business: Business) -> DataFrame:
    """Add each event's date, and extract the order id and sphere from its payload."""
    return events.withColumns(
        {
            "date": day_of("event_datetime"),
            "id": payload_order_id("event_json", business.order_id_pattern),
            "sphere": payload_sphere("event_json", business.sphere_pattern),
        }
    )


def classify_installs(installs: DataFrame, rules: RuleBook) -> DataFrame:
    """Add each install's date, source and ad_category."""
    return classify_trackers(
        installs.withColumn("date", day_of("install_datetime")), rules, INSTALL_RULES
    )


def classify_clicks(clicks: DataFrame, rules: RuleBook) -> DataFrame:
    """Add each click's date, source and ad_category, using the click rule set."""
    return classify_trackers(
        clicks.withColumn("date", day_of("click_datetime")), rules, CLICK_RULES
    )


def classify_trackers(df: DataFrame, rules: RuleBook, rule_set: str) -> DataFrame:
    """Derive source and ad_category from tracker_name. If no rule matches, source defaults to the tracker name."""
    classified = rules.classify(
        df, "tracker_name", F.col("tracker_name"), source=rule_set
    )
    return classified.withColumn("ad_category", tracker_platform("tracker_name"))


def classify_web_sessions(sessions: DataFrame, rules: RuleBook) -> DataFrame:
    """Add order_source and visit_source, the sources that a row's order and visits are attributed to."""
    return classify_tags(
        sessions, rules, order_source=WEB_ORDER_RULES, visit_source=WEB_VISIT_RULES
    )


def classify_tags(df: DataFrame, rules: RuleBook, **rule_sets: str) -> DataFrame:
    """Add one source column per keyword argument by applying the named rule set to utm_source.

    If no rule matches, the source defaults to utm_source, or to traffic_source for untagged traffic.
    """
    return rules.classify(
        df, "utm_source", F.coalesce("utm_source", "traffic_source"), **rule_sets
    )


def classify_spend(spend: DataFrame) -> DataFrame:
    """Add the platform that each campaign advertises."""
    return spend.withColumn("ad_category", campaign_platform("campaign"))


def enrich_crm_records(
    records: DataFrame, sphere_lookup: DataFrame, business: Business
) -> DataFrame:
    """Add each record's venue category and commission. Only closed orders in a category with a rate earn commission."""
    earns_commission = business.is_closed() & F.col("rate").isNotNull()
    return records.join(broadcast_if_small(sphere_lookup), "basesphere", "left").select(
        *records.columns,
        F.coalesce("sphere", F.lit(UNLISTED_SPHERE)).alias("sphere"),
        F.when(earns_commission, F.col("total") * F.col("rate"))
        .otherwise(0)
        .cast(COMMISSION_TYPE)
        .alias("comission"),
    )
