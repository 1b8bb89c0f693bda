"""Per-business configuration that identifies bookings, order statuses and paid sources."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from funnelworks.functions.payloads import ORDER_ID_PATTERN, SPHERE_PATTERN
from funnelworks.sources.folders import Folder
from funnelworks.sources.schemas import InputError
from funnelworks.terms import (
    BOOKING_EVENT,
    CANCELLED_STATUS,
    CLOSED_STATUS,
    PAID_SOURCES,
)

SETTINGS_FILE = "business.json"
# Element type of each setting that accepts either a single value or a list.
LIST_SETTING_TYPES = {
    "booking_event": str,
    "closed_status": int,
    "cancelled_status": int,
    "paid_sources": str,
}


@dataclass(frozen=True)
class Business:
    """Settings shared by all queries. All but the patterns accept a value or a list and are normalized to tuples.

    booking_event: the exact event_name of a booking.
    order_id_pattern, sphere_pattern: Java regular expressions whose first group extracts the value from a payload.
    closed_status, cancelled_status: CRM status codes; any other code is an open order.
    paid_sources: the source codes that the report counts as advertising.
    """

    booking_event: str | Sequence[str] = BOOKING_EVENT
    order_id_pattern: str = ORDER_ID_PATTERN
    sphere_pattern: str = SPHERE_PATTERN
    closed_status: int | Sequence[int] = CLOSED_STATUS
    cancelled_status: int | Sequence[int] = CANCELLED_STATUS
    paid_sources: str | Sequence[str] = PAID_SOURCES

    def __post_init__(self) -> None:
        for name, expected_type in LIST_SETTING_TYPES.items():
            raw_value = getattr(self, name)
            values = (
                raw_value
                if isinstance(raw_value, list | tuple | set | frozenset)
                else [raw_value]
            )
            if any(type(value) is not expected_type for value in values):
                raise ValueError(
                    f"{name} must be one {expected_type.__name__} or a list of them, not {raw_value!r}"
                )
            object.__setattr__(self, name, tuple(sorted(set(values))))
        if overlap := set(self.closed_status) & set(self.cancelled_status):
            raise ValueError(
                f"status {min(overlap)} cannot be both closed and cancelled"
            )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Business:
        """Load settings from a JSON file, using the defaults for any missing keys."""
        folder, file_name = posixpath.split(path)
        if not Folder(spark, path).exists():
            raise InputError(f"there is no file {path}")
        try:
            return cls(
                **json.loads(
                    Folder(spark, f"{folder}/." if folder else ".").read_text(file_name)
                )
            )
        except (TypeError, ValueError) as error:
            raise InputError(f"{file_name}: {error}") from error

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Business:
        """The settings in a `business.json` beside the tables, or else the defaults."""
        settings_file = Folder(spark, data_dir).child(SETTINGS_FILE)
        return (
            cls.from_file(spark, settings_file.path)
            if settings_file.exists()
            else cls()
        )

    def is_booking(self) -> Column:
        return F.col("event_name").isin(*self.booking_event)

    def is_closed(self) -> Column:
        return F.col("status").isin(*self.closed_status)

    def is_cancelled(self) -> Column:
        return F.col("status").isin(*self.cancelled_status)


# Alternative settings for the same tables: payloads are parsed leniently and orders count as final earlier.
LENIENT_BUSINESS = Business(
    booking_event=(BOOKING_EVENT, BOOKING_EVENT.lower()),
    order_id_pattern=r'"id": ?"?([0-9]+)',
    sphere_pattern=r'"([^"]+)": ?[{]',
    closed_status=(6, 10),
    cancelled_status=(3, 11),
    paid_sources=("yandex", "mytarget", "vk_ads", "tg_ads"),
)
