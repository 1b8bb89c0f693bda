"""Backfill a date range of the stored report, for example after correcting the source rules."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks.config import DEFAULT_CALENDAR, Calendar, days_between
from funnelworks.jobs.publish import REPORT, deliver_report, publish_report
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import short_lived_scratch
from funnelworks.sources.schemas import InputError
from funnelworks.sources.store import Store
from funnelworks.terms import SPONSORED_POST_SOURCES


def backfill_report(
    funnel: Funnel, store: Store, first_day: date, last_day: date
) -> None:
    """Recompute and overwrite the report partitions from `first_day` to `last_day` using `funnel` and its rules.

    Other partitions are left untouched. Installs and CRM records from outside the range
    still apply to the bookings inside it.
    """
    if last_day < first_day:
        raise ValueError("last_day must not be before first_day")
    if not store.has(REPORT):
        raise InputError(f"{store.path} holds no report to backfill")
    days = days_between(first_day, last_day)
    with short_lived_scratch(), store.commit(refreshed_under=None) as txn:
        # Each stage has two consumers. Share web_bookings first, because booking_tally's hot keys are sampled from it.
        backfill_funnel = (
            funnel.on_days(days).sharing("web_bookings").sharing("booking_tally")
        )
        txn.replace_partitions(REPORT, backfill_funnel.report, "date", days)
    deliver_report(store)


def funnel_report_backfill(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
    first_day: date = date(2022, 12, 1),
    last_day: date = date(2022, 12, 31),
    promoted: Collection[str] = SPONSORED_POST_SOURCES,
) -> DataFrame:
    """Backfill a date range, giving priority to the rules of the `promoted` sources, and return the stored report.

    If the store has no report yet, one is first published using the original rules.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    store = Store.at(spark, store_dir)
    if not store.has(REPORT):
        publish_report(funnel, store)
    backfill_report(
        funnel.under(funnel.rules.promote(promoted)), store, first_day, last_day
    )
    return store.read(REPORT)
