"""Accuracy audit of literal string extraction from booking payloads, compared with JSON parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.strict_json import classify_extraction
from funnelworks.plans.funnel import Funnel

# The standard payload, {"<sphere>":{"id":"<digits>"}}, for which literal extraction and JSON parsing always agree.
STANDARD_PAYLOAD_PATTERN = r'\A\{"(?!id")[^"\\\x00-\x1f]*+":\{"id":"[0-9]++"\}\}\z'


def payload_parse_audit(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count daily booking events by whether literal extraction returns a correct, missing or incorrect order id.

    Only non-standard payloads need to be parsed as JSON.
    """
    payload = F.col("event_json")
    outcome = F.coalesce(
        classify_extraction(
            F.when(~payload.rlike(STANDARD_PAYLOAD_PATTERN), payload), F.col("id")
        ),
        F.when(payload.isNull(), "no_payload").otherwise("agree"),
    )
    funnel = Funnel.open(spark, data_dir, calendar)
    bookings = funnel.events.filter(funnel.business.is_booking())
    return (
        bookings.withColumn("outcome", outcome)
        .groupBy("date", "outcome")
        .agg(F.count("*").alias("events"))
    )
