"""Incrementally refresh a stored report.

Any historical row may have been inserted, updated or deleted, so no assumption is made about which rows are new.
Each run scans the tables once, without joins, to compute a row count and checksum per day, and compares them
with the stored values. Only rows from changed days are classified and shuffled, and only the devices and
orders affected by those rows are joined again (see `plans.digests`).

If all tables arrive as file feeds, `streaming.report` can be used to read only the new files.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Mapping
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar, days_between
from funnelworks.jobs.publish import REPORT, deliver_report
from funnelworks.jobs.quarantine import QUARANTINE, record_rejected_rows
from funnelworks.jobs.totals import (
    DIGEST,
    TOTALS,
    apply_total_deltas,
    week_number,
    week_numbers,
)
from funnelworks.operators.differences import compute_net_sums
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans import digests
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize, short_lived_scratch
from funnelworks.sources import schemas
from funnelworks.sources.store import Transaction, Store

log = logging.getLogger(__name__)

CHECKSUMS = "checksums"
CHECKSUM_KEY = ("table_name", "arrival", "day")

# The digest stage populated by each table, and the source tables of each daily total.
DIGEST_STAGE_BY_TABLE = {
    schemas.APP_EVENTS: "booking_events",
    schemas.INSTALLS: "first_touch",
    schemas.WEB_SESSIONS: "web_bookings",
    schemas.CRM_ORDERS: "crm_records",
}
DAILY_TABLES = {
    "daily_installs": (schemas.INSTALLS,),
    "daily_traffic": (schemas.TRACKER_CLICKS, schemas.WEB_SESSIONS),
    "daily_spend": (schemas.AD_SPEND,),
}
# Tables whose rows can fail validation. They are read for the quarantine as well as for the digest or totals.
VALIDATED_TABLES = tuple(spec for spec in schemas.RAW_TABLES if spec.text_formats)
# A write costs as much as several reads, so only materialize changed days up to this fraction of the report's days.
MAX_MATERIALIZED_SHARE = 0.25


def refresh_report(funnel: Funnel, store: Store) -> None:
    """Update the stored report to match `funnel.report`, quarantine rejected rows, and deliver the report.

    All tables and the run's completion record are committed atomically, so an interrupted run can simply be
    retried. A change to the rules, lookups or settings triggers a full recompute.
    """
    _commit_run(funnel, store)
    deliver_report(store)


def _commit_run(funnel: Funnel, store: Store) -> None:
    finished_runs = sorted(
        {*store.progress.get("finished_runs", []), str(funnel.calendar.run_day)}
    )
    config_checksum = _config_checksum(funnel)
    with short_lived_scratch(), store.commit(
        finished_runs=finished_runs, refreshed_under=config_checksum
    ) as txn:
        if store.progress.get("refreshed_under") != config_checksum:
            txn.drop(CHECKSUMS, DIGEST, TOTALS, REPORT)
        funnel = _materialize_booking_events(funnel)
        checksums_df = materialize(_daily_checksums(funnel), "checksums")
        stored_df = txn.read(CHECKSUMS) if txn.has(CHECKSUMS) else None
        checksum_diffs = (
            compute_net_sums(CHECKSUM_KEY, checksums_df, stored_df)
            .filter("row_count != 0 OR checksum != 0")
            .collect()
        )
        log.info(
            "%d days of the raw tables have changed",
            len({(row.table_name, row.day) for row in checksum_diffs}),
        )
        if checksum_diffs or stored_df is None:
            txn.replace(CHECKSUMS, checksums_df)
            day_filters = (
                {}
                if stored_df is None
                else _changed_day_filters(funnel.calendar, checksum_diffs)
            )
            funnel = _materialize_filtered_tables(funnel, day_filters)
            record_rejected_rows(funnel, txn, day_filters)

        days_by_stage = {
            stage: _distinct_changed_days(checksum_diffs, "day", specs)
            for stage, specs in DAILY_TABLES.items()
        }
        changed_tables = {
            spec: funnel.tables[spec].filter(
                _day_in_filter(spec.day(), days_by_stage[stage])
            )
            for stage, specs in DAILY_TABLES.items()
            for spec in specs
        }
        deltas_df = union_by_name(
            _update_digest(funnel, txn, checksum_diffs),
            digests.compute_daily_totals(funnel.over(changed_tables)),
        )
        apply_total_deltas(funnel, txn, deltas_df, recounted_days=days_by_stage)


def _materialize_booking_events(funnel: Funnel) -> Funnel:
    """Materialize the booking events in one scan, since the checksums and the digest need no other app events."""
    bookings_df = funnel.tables[schemas.APP_EVENTS].filter(funnel.business.is_booking())
    return funnel.over({schemas.APP_EVENTS: materialize(bookings_df, "booking-log")})


def _daily_checksums(funnel: Funnel) -> DataFrame:
    """Return the row count and sum of row hashes per table, arrival day and event day."""
    hashed_dfs = []
    for spec in schemas.RAW_TABLES:
        row_hash = F.xxhash64(*spec.columns, *map(F.isnull, spec.columns)).cast(
            "decimal(20,0)"
        )
        columns = (
            F.lit(spec.name),
            digests.get_arrival_day(spec),
            F.unix_date(spec.day()),
            row_hash,
        )
        hashed_dfs.append(
            funnel.tables[spec].select(*columns).toDF(*CHECKSUM_KEY, "content")
        )
    grouped = union_by_name(*hashed_dfs).groupBy(*CHECKSUM_KEY)
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum("content").alias("checksum")
    )


def _config_checksum(funnel: Funnel) -> str:
    lookups = [
        sorted(map(repr, funnel.tables[spec].collect()))
        for spec in schemas.LOOKUP_TABLES
    ]
    config = (
        funnel.rules.rules,
        lookups,
        funnel.business,
        funnel.calendar.report_start,
        funnel.calendar.lookback_start,
    )
    return hashlib.sha256(repr(config).encode()).hexdigest()


def _changed_day_filters(
    calendar: Calendar, checksum_diffs: list[Row]
) -> dict[schemas.TableSpec, Column]:
    """Return a filter on the days to reprocess for each validated table that has few enough of them."""
    filters = {}
    for spec in VALIDATED_TABLES:
        stage_specs = next(
            (specs for specs in DAILY_TABLES.values() if spec in specs), [spec]
        )
        days = _distinct_changed_days(checksum_diffs, "day", stage_specs)
        if len(days) <= MAX_MATERIALIZED_SHARE * calendar.report_days:
            filters[spec] = _day_in_filter(spec.day(), days)
            if any(
                row.table_name == spec.name and row.day is None
                for row in checksum_diffs
            ):
                filters[spec] |= F.isnull(spec.day())
    return filters


def _materialize_filtered_tables(
    funnel: Funnel, filters: Mapping[schemas.TableSpec, Column]
) -> Funnel:
    """Return a funnel over the filtered tables, materialized in one scan for reuse by all downstream readers."""
    if not filters:
        return funnel
    filtered_dfs = (
        funnel.tables[spec]
        .filter(filters[spec])
        .withColumn("table_name", F.lit(spec.name))
        for spec in filters
    )
    materialized_df = materialize(union_by_name(*filtered_dfs), "changed-days")
    return funnel.over(
        {
            spec: materialized_df.filter(F.col("table_name") == spec.name).select(
                *spec.columns
            )
            for spec in filters
        }
    )


def _update_digest(
    funnel: Funnel, txn: Transaction, checksum_diffs: list[Row]
) -> DataFrame:
    """Overwrite the changed arrival days in the stored digest and return the deltas to the booking totals."""
    arrival_days = {
        spec: _distinct_changed_days(checksum_diffs, "arrival", [spec])
        for spec in DIGEST_STAGE_BY_TABLE
    }
    changed_funnel = funnel.over(
        {
            spec: funnel.tables[spec].filter(_arrival_day_filter(spec, days))
            for spec, days in arrival_days.items()
        }
    )
    added_df = materialize(
        digests.build_digest(changed_funnel).withColumn(
            "week", week_number(F.col("arrival"))
        ),
        "digest",
    )
    weeks = week_numbers(set().union(*arrival_days.values()))
    if not txn.has(DIGEST):
        txn.replace(DIGEST, added_df, split_by="week")
        return digests.compute_booking_deltas(funnel, None, added_df)

    stage, arrival = F.col("stage"), F.col("arrival")
    is_stale = reduce(
        or_,
        (
            (stage == DIGEST_STAGE_BY_TABLE[spec]) & arrival.isin(days)
            for spec, days in arrival_days.items()
        ),
    )
    unchanged_df = txn.read(DIGEST).filter(~is_stale)
    affected_weeks_df = txn.read(DIGEST, weeks)
    txn.replace_partitions(
        DIGEST,
        union_by_name(affected_weeks_df.filter(~is_stale), added_df),
        "week",
        weeks,
    )
    return digests.compute_booking_deltas(
        funnel,
        digests.index_digest(unchanged_df, carry=["stage"]),
        added_df,
        lost=affected_weeks_df.filter(is_stale),
    )


def _distinct_changed_days(
    checksum_diffs: list[Row], column: str, specs: Collection[schemas.TableSpec]
) -> list[int]:
    table_names = {spec.name for spec in specs}
    return sorted(
        {row[column] for row in checksum_diffs if row.table_name in table_names}
        - {None}
    )


def _arrival_day_filter(spec: schemas.TableSpec, days: list[int]) -> Column:
    arrived_on_days = _day_in_filter(spec.arrival_day(), days)
    return (
        arrived_on_days
        | (F.isnull(spec.received_at) & _day_in_filter(spec.day(), days))
        if spec.received_at
        else arrived_on_days
    )


def _day_in_filter(day: Column, days: list[int]) -> Column:
    """Build a predicate matching the sorted `days`. The lower bound is redundant but enables predicate pushdown."""
    return (
        (day >= F.date_from_unix_date(F.lit(days[0]))) & F.unix_date(day).isin(days)
        if days
        else F.lit(False)
    )


def funnel_report_refresh(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
    runs: int = 3,
) -> DataFrame:
    """Backfill the latest daily runs, each using the data available as of its run day, and return the report."""
    return _run_catch_up_refreshes(
        Funnel.open(spark, data_dir, calendar), Store.at(spark, store_dir), runs
    ).read(REPORT)


def daily_quarantine(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
    runs: int = 3,
) -> DataFrame:
    """Return each distinct row still in quarantine, with its rejection reason, occurrence count and first-seen run."""
    store = _run_catch_up_refreshes(
        Funnel.open(spark, data_dir, calendar), Store.at(spark, store_dir), runs
    )
    return store.read(QUARANTINE).filter("cleared_run IS NULL").drop("cleared_run")


def _run_catch_up_refreshes(funnel: Funnel, store: Store, runs: int) -> Store:
    calendar = funnel.calendar
    last_finished_run = max(
        store.progress.get("finished_runs", []), default=str(calendar.report_start)
    )
    for run_day in days_between(
        calendar.run_day - timedelta(days=runs - 1), calendar.last_day
    ):
        if str(run_day) > last_finished_run:
            _commit_run(funnel.as_of(run_day), store)
    refresh_report(funnel, store)
    return store
