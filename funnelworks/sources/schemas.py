"""Input schemas for the six raw tables (logs and exports) and three lookup tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.config import Calendar
from funnelworks.functions.text_formats import (
    AMOUNT,
    CODE,
    DAY,
    WHOLE_NUMBER,
    TextFormat,
)
from funnelworks.functions.times import day_of, to_utc_ntz

# Source types that can be cast to each declared type. Databases have typed dates and numbers where exports have strings.
ACCEPTED_TYPES = {
    "bigint": r"(tiny|small)?int",
    "string": r"(tiny|small|big)?int|decimal\(\d+,[0-4]\)|date|timestamp_ntz",
}


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The expected schema and date semantics of an input table.

    columns: the data type of each required column.
    dated_by: the column that provides a row's event date.
    starts_at: the `Calendar` field holding the earliest date to include, if any.
    received_at: the arrival timestamp column, if any.
    text_formats: the expected format of each date or numeric column stored as a string.
    """

    name: str
    columns: Mapping[str, str]
    dated_by: str | None = None
    starts_at: str | None = None
    received_at: str | None = None
    text_formats: Mapping[str, TextFormat] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def first_day(self, calendar: Calendar) -> date | None:
        return getattr(calendar, self.starts_at) if self.starts_at else None

    def day(self) -> Column:
        """Return the event date of a raw row."""
        return (
            DAY.convert(self.dated_by)
            if self.dated_by in self.text_formats
            else day_of(self.dated_by)
        )

    def arrival_day(self) -> Column:
        """Return the arrival date of a raw row, or its event date if the table has no arrival timestamp."""
        return day_of(self.received_at) if self.received_at else self.day()

    def arrived_before(self, cutoff_date: date) -> Column:
        """Return a predicate for raw rows that arrived before `cutoff_date`. Rows with malformed dates never match."""
        is_earlier = self.arrival_day() < cutoff_date
        return (
            is_earlier & DAY.fits(self.dated_by)
            if self.dated_by in self.text_formats
            else is_earlier
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns. Raise `InputError` if one is missing or cannot be cast losslessly."""
        if df.dtypes == list(self.columns.items()):
            return df
        actual_types = {**dict.fromkeys(self.columns, "missing"), **dict(df.dtypes)}
        cast_exprs = {
            column: _cast_losslessly(column, actual_types[column], dtype)
            for column, dtype in self.columns.items()
        }
        errors = [
            f"{column} is {actual_types[column]}, expected {dtype}"
            for column, dtype in self.columns.items()
            if cast_exprs[column] is None
        ]
        if errors:
            raise InputError(f"{self.name}: " + "; ".join(errors))
        return df.select(*(expr.alias(column) for column, expr in cast_exprs.items()))


def _cast_losslessly(column: str, source_type: str, target_type: str) -> Column | None:
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return to_utc_ntz(column)
    if source_type == target_type or re.fullmatch(
        ACCEPTED_TYPES.get(target_type, ""), source_type
    ):
        return F.col(column).cast(target_type)
    return None


APP_EVENTS = TableSpec(
    "app_events",
    {
        "appmetrica_device_id": "string",
        "event_timestamp": "bigint",
        "event_datetime": "timestamp_ntz",
        "event_name": "string",
        "event_json": "string",
        "event_receive_datetime": "timestamp_ntz",
    },
    dated_by="event_datetime",
    starts_at="report_start",
    received_at="event_receive_datetime",
)
INSTALLS = TableSpec(
    "installs",
    {
        "appmetrica_device_id": "string",
        "install_timestamp": "bigint",
        "install_datetime": "timestamp_ntz",
        "tracker_name": "string",
        "install_receive_datetime": "timestamp_ntz",
    },
    dated_by="install_datetime",
    starts_at="lookback_start",
    received_at="install_receive_datetime",
)
TRACKER_CLICKS = TableSpec(
    "tracker_clicks",
    {"click_datetime": "timestamp_ntz", "tracker_name": "string"},
    dated_by="click_datetime",
    starts_at="report_start",
)
WEB_SESSIONS = TableSpec(
    "web_sessions",
    dict.fromkeys(
        ("date", "id", "device_category", "utm_source", "traffic_source", "visits"),
        "string",
    ),
    dated_by="date",
    starts_at="report_start",
    text_formats={"date": DAY, "visits": WHOLE_NUMBER},
)
AD_SPEND = TableSpec(
    "ad_spend",
    dict.fromkeys(("date", "source", "campaign", "clicks", "cost"), "string"),
    dated_by="date",
    text_formats={"date": DAY, "clicks": WHOLE_NUMBER, "cost": AMOUNT},
)
CRM_ORDERS = TableSpec(
    "crm_orders",
    dict.fromkeys(
        ("id", "date", "status", "basesphere", "total", "sourcetype"), "string"
    ),
    dated_by="date",
    starts_at="lookback_start",
    text_formats={"date": DAY, "status": CODE, "total": AMOUNT},
)
SOURCE_RULES = TableSpec(
    "source_rules",
    {
        "rule_id": "bigint",
        "rule_set": "string",
        "pattern": "string",
        "also_pattern": "string",
        "unless_pattern": "string",
        "match_case": "boolean",
        "source": "string",
    },
)
VENUE_SPHERES = TableSpec(
    "venue_spheres",
    {"basesphere": "string", "sphere": "string", "rate": "decimal(6,4)"},
)
SOURCE_LABELS = TableSpec("source_labels", {"source": "string", "label": "string"})

RAW_TABLES = (APP_EVENTS, INSTALLS, TRACKER_CLICKS, WEB_SESSIONS, AD_SPEND, CRM_ORDERS)
LOOKUP_TABLES = (SOURCE_RULES, VENUE_SPHERES, SOURCE_LABELS)
