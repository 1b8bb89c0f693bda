"""Classify trackers and campaigns by platform, and sources as paid or unpaid."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.terms import (
    MOBILE,
    PAID_LABEL,
    PAID_SOURCES,
    UNPAID_LABEL,
    WEB,
    WEB_QR,
)

# Patterns that identify QR code trackers and app campaigns. Both are case-insensitive substring
# matches, so a campaign named "studios" also counts as an app campaign.
QR_PATTERN = "(?i)qr"
APP_CAMPAIGN_PATTERN = "(?i)ios|android"


def tracker_platform(tracker_col: str) -> Column:
    return F.when(F.col(tracker_col).rlike(QR_PATTERN), WEB_QR).otherwise(MOBILE)


def campaign_platform(campaign_col: str) -> Column:
    return F.when(F.col(campaign_col).rlike(APP_CAMPAIGN_PATTERN), MOBILE).otherwise(
        WEB
    )


def paid_label(source_col: str, paid_sources: Collection[str] = PAID_SOURCES) -> Column:
    return F.when(F.col(source_col).isin(list(paid_sources)), PAID_LABEL).otherwise(
        UNPAID_LABEL
    )
