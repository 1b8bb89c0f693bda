"""Batch-by-batch tests of the streaming jobs: late data, corrections, and failure recovery."""

from __future__ import annotations

import json
import random
import uuid
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from funnelworks import DEFAULT_CALENDAR, Store, Tables
from funnelworks.jobs.quarantine import QUARANTINE
from funnelworks.sources.feeds import read_feed
from funnelworks.sources.folders import Folder
from funnelworks.sources.schemas import CRM_ORDERS, TRACKER_CLICKS, InputError
from funnelworks.streaming.attribution import BookingAttribution, FirstTouch
from funnelworks.streaming.checkouts import AbandonedCheckouts
from funnelworks.streaming.conversions import InstallConversions
from funnelworks.streaming.dedup import UNTIMELY_EVENTS, EventDedup
from funnelworks.streaming.report import FunnelReport, stream_funnel_report
from funnelworks.streaming.revenue import OrderRevenue
from funnelworks.streaming.sessions import AppSessions
from funnelworks.streaming.traffic import DailyClicks, stream_daily_clicks
from funnelworks.terms import DEVICE, UNKNOWN_CHANNEL
from tests.building import (
    HALLS,
    ROOMS,
    at,
    booking,
    crm_record,
    event,
    install,
    write_rows,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def feed(spark, tmp_path, empty_dir):
    """Return a function that appends rows to the feeds, restarts a job on the same store, and returns its result."""

    def run_job(job, calendar=DEFAULT_CALENDAR, **rows_by_feed) -> DataFrame:
        for spec in job.feeds:
            (tmp_path / spec.name).mkdir(exist_ok=True)
            if spec.name in rows_by_feed:
                write_rows(
                    tmp_path / spec.name / f"{uuid.uuid4()}.parquet",
                    spec,
                    rows_by_feed[spec.name],
                )
        store = Store(spark, tmp_path / "store")
        streams = {
            spec: read_feed(spark, str(tmp_path / spec.name), spec)
            for spec in job.feeds
        }
        job(
            streams, Tables.from_folder(spark, empty_dir), store, calendar
        ).start().awaitTermination()
        return job.result(store)

    return run_job


@pytest.mark.parametrize(
    "published", [False, True], ids=["before its commit", "after its commit"]
)
def test_interrupted_batch_is_counted_exactly_once(feed, monkeypatch, published):
    click_rows = [(at("2022-11-01 10:00"), "MyTarget")]
    feed(DailyClicks, tracker_clicks=click_rows)
    original_publish = Folder.publish_text

    def failing_publish(folder, name, text):
        if published:
            original_publish(folder, name, text)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", failing_publish)
        feed(DailyClicks, tracker_clicks=click_rows * 10)
    assert collect_rows(
        feed(DailyClicks, tracker_clicks=click_rows * 100).select("source", "clicks")
    ) == [("mytarget", 111)]


def build_batch_rows(batch_number: int) -> dict[str, list[tuple]]:
    device_id = f"d{batch_number}"
    day = f"2022-11-0{batch_number}"
    order_id = f"10000000000{batch_number}"
    return {
        "installs": [install(device_id, f"{day} 09:30", "MyTarget")],
        "app_events": [
            booking(device_id, f"{day} 10:00", ROOMS, order_id),
            event(device_id, f"{day} 12:00", "checkout_start"),
        ],
        "crm_orders": [crm_record(order_id, day, 10, ROOMS, 1000)],
    }


@pytest.mark.parametrize(
    ("job", "figure", "per_batch"),
    [
        (FirstTouch, "sum(install_rows)", 1),
        (BookingAttribution, "count(*)", 1),
        (InstallConversions, "sum(lag_seconds)", 1800),
        (EventDedup, "count(*)", 2),
        (AppSessions, "sum(event_rows)", 2),
        (AbandonedCheckouts, "sum(checkout_rows)", 1),
        (OrderRevenue, "sum(comission)", 124),
        (FunnelReport, "sum(comission + installs + bookings)", 126),
    ],
)
def test_job_recovers_from_failure_before_and_after_commit(
    feed, monkeypatch, job, figure, per_batch
):
    original_publish = Folder.publish_text

    def failing_publish(folder, name, text):
        if json.loads(text)["progress"]["batch"] == 0:
            original_publish(folder, name, text)
        raise InterruptedError("stopped")

    for batch_number in (1, 2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "publish_text", failing_publish)
            feed(job, **build_batch_rows(batch_number))
    assert collect_rows(feed(job).selectExpr(figure)) == [(2 * per_batch,)]


def test_store_cannot_be_shared_between_jobs(feed):
    feed(DailyClicks, tracker_clicks=[(at("2022-11-01 10:00"), "MyTarget")])
    with pytest.raises(InputError, match="belongs to the streaming job DailyClicks"):
        feed(FirstTouch)


def test_store_rejects_batches_from_different_checkpoint(spark, tmp_path, feed):
    with Store(spark, tmp_path / "store").commit(
        job="DailyClicks", query_id="an earlier query", batch=5
    ):
        pass
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        feed(DailyClicks, tracker_clicks=[(at("2022-11-01 10:00"), "MyTarget")])


def test_first_touch_is_replaced_by_earlier_install_but_not_by_reinstall(feed):
    feed(
        FirstTouch,
        installs=[
            install(device_id, "2022-11-05 10:00", "unknown") for device_id in "ab"
        ],
    )
    result_df = feed(
        FirstTouch,
        installs=[
            install("a", "2022-02-01 10:00", None),
            install("b", "2022-12-01 10:00", None),
        ],
    )
    assert_same_rows(
        result_df.select(DEVICE, "source", "install_rows"),
        [("a", None, 2), ("b", "organic", 2)],
    )


def test_conversion_is_emitted_once_when_install_arrives_after_booking(feed):
    bookings = [
        booking("a", "2022-11-01 11:30:00", ROOMS, "100000000001"),
        booking("a", "2022-11-01 11:30:01", ROOMS, "100000000002"),
    ]
    assert feed(
        InstallConversions,
        app_events=[*bookings, booking("z", "2024-01-01", ROOMS, "100000000003")],
    ).isEmpty()
    result_df = feed(
        InstallConversions,
        app_events=bookings,
        installs=[install("a", "2022-11-01 10:30", "unknown")] * 2,
    )
    assert collect_rows(result_df.select("id", "source", "lag_seconds")) == [
        ("100000000001", "organic", 3600)
    ]


def test_deduplicates_across_batches_and_quarantines_late_events(spark, tmp_path, feed):
    original_event = event(None, "2022-11-01 10:00", "search", None)
    late_event = event(
        None, "2022-11-01 10:00", "search", None, received="2022-11-08 10:00:01"
    )
    feed(
        EventDedup,
        app_events=[original_event, late_event, event("z", "2024-01-01", "search")],
    )
    result_df = feed(
        EventDedup,
        app_events=[
            event(None, "2022-11-01 10:00", "search", None, received="2022-11-08 10:00")
        ],
    )
    assert_same_rows(result_df.select(DEVICE), [(None,), ("z",)])
    assert collect_rows(Store(spark, tmp_path / "store").read(UNTIMELY_EVENTS)) == [
        late_event
    ]


def test_late_event_merges_two_stored_sessions(feed):
    timestamps = ("2022-11-01 23:40", "2022-11-02 00:40", "2022-11-02 03:00")
    assert (
        feed(
            AppSessions, app_events=[event("a", ts, "search") for ts in timestamps]
        ).count()
        == 3
    )
    result_df = feed(
        AppSessions,
        app_events=[
            event("a", "2022-11-02 00:10", None),
            event("a", timestamps[2], "search"),
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("a", at(timestamps[0]), at(timestamps[1]), 3),
            ("a", at(timestamps[2]), at(timestamps[2]), 2),
        ],
    )


def test_late_event_extends_session_ending_on_later_day(feed):
    start = at("2022-11-01 23:10")
    timestamps = [str(start + timedelta(minutes=30 * step)) for step in range(200)]
    times_by_device = {"overnight": timestamps[:3], "tablet": timestamps}
    feed(
        AppSessions,
        app_events=[
            event(device_id, ts, "search")
            for device_id in times_by_device
            for ts in times_by_device[device_id]
        ],
    )
    result_df = feed(
        AppSessions,
        app_events=[
            event(device_id, "2022-11-01 22:40", "search")
            for device_id in times_by_device
        ],
    )
    expected = [
        (device_id, at("2022-11-01 22:40"), at(times[-1]), len(times) + 1)
        for device_id, times in times_by_device.items()
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("job", "rows_per_day"),
    [(AppSessions, 2), (AbandonedCheckouts, 1), (InstallConversions, 1)],
)
def test_late_row_does_not_scan_intervening_date_partitions(
    feed, tmp_path, job, rows_per_day
):
    feed(job, **build_batch_rows(5))
    original_contents = {
        path: path.read_bytes()
        for path in (tmp_path / "store" / "versions").rglob("*.parquet")
    }
    # Deliberately corrupt the stored files so that the batch fails if it reads any of them.
    for path in original_contents:
        path.write_bytes(b"unreadable")
    late_rows = build_batch_rows(1)
    on_time_rows = build_batch_rows(9)
    feed(job, **{table: late_rows[table] + on_time_rows[table] for table in late_rows})
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert feed(job).count() == 3 * rows_per_day


def test_booking_completes_checkouts_regardless_of_arrival_order(feed):
    def build_checkouts(*times):
        return [event("a", f"2022-11-01 {time}", "checkout_start") for time in times]

    assert (
        feed(
            AbandonedCheckouts, app_events=build_checkouts("09:39:59", "09:40", "10:05")
        ).count()
        == 3
    )
    assert (
        feed(
            AbandonedCheckouts,
            app_events=[booking("a", "2022-11-01 10:10", ROOMS, "1")],
        ).count()
        == 1
    )
    result_df = feed(
        AbandonedCheckouts,
        app_events=build_checkouts("09:39:59", "09:50", "10:10", "10:10:01"),
    )
    assert_same_rows(
        result_df,
        [("a", at("2022-11-01 09:39:59"), 2), ("a", at("2022-11-01 10:10:01"), 1)],
    )


def test_order_update_retracts_previous_revenue(spark, tmp_path, feed):
    closed_order = crm_record("1", "2022-11-01", 10, ROOMS, 1000)
    assert collect_rows(feed(OrderRevenue, crm_orders=[closed_order])) == [
        (date(2022, 11, 1), ROOMS, 1, 1, 0, 1000, Decimal(124))
    ]
    next_batch = [
        closed_order,
        crm_record("1", "2022-11-03", 11, HALLS, 1000),
        crm_record("1", "2022-11-04", 10, ROOMS, "1e3"),
    ]
    assert collect_rows(feed(OrderRevenue, crm_orders=next_batch)) == [
        (date(2022, 11, 3), HALLS, 1, 0, 1, 0, 0)
    ]
    assert collect_rows(
        Store(spark, tmp_path / "store").read(QUARANTINE).select("total")
    ) == [("1e3",)]
    assert sorted(
        path.name for path in (tmp_path / "store" / "versions").iterdir()
    ) == [QUARANTINE, "revenue"]


def test_order_state_uses_native_operators_and_skips_duplicates(
    spark, tmp_path, empty_dir
):
    orders = [
        crm_record(str(order_id), "2022-11-01", 10, ROOMS, 1)
        for order_id in range(1, 101)
    ]
    placeholder_records = [
        crm_record("0", "2022-11-01", 10, ROOMS, total) for total in range(1, 1001)
    ]
    for file_stem in ("first", "again"):
        write_rows(
            tmp_path / "feed" / f"{file_stem}.parquet",
            CRM_ORDERS,
            orders + placeholder_records,
        )
    streams = {
        CRM_ORDERS: read_feed(
            spark, str(tmp_path / "feed"), CRM_ORDERS, files_per_batch=1
        )
    }
    store = Store(spark, tmp_path / "store")
    query = OrderRevenue(
        streams, Tables.from_folder(spark, empty_dir), store, DEFAULT_CALENDAR
    ).start()
    query.awaitTermination()
    first_batch_ops, second_batch_ops = (
        progress.stateOperators for progress in query.recentProgress
    )
    assert {op.operatorName: op.numRowsUpdated for op in first_batch_ops} == {
        "dedupe": 101,
        "stateStoreSave": 101,
    }
    assert [op.numRowsUpdated for op in second_batch_ops] == [0, 0]
    assert collect_rows(
        OrderRevenue.result(store).select("orders", "closed_total")
    ) == [(101, 1100)]


def test_report_is_updated_by_late_rows_and_extended_by_later_run_day(feed):
    def select_metrics(df):
        return df.selectExpr("day(date)", "source", "bookings", "comission")

    early_calendar = replace(DEFAULT_CALENDAR, run_day=date(2022, 11, 3))
    bookings = [
        booking(f"d{day}", f"2022-11-0{day} 10:00", ROOMS, f"10000000000{day}")
        for day in (1, 2, 3)
    ]
    report_df = feed(FunnelReport, early_calendar, app_events=bookings)
    assert_same_rows(
        select_metrics(report_df),
        [(1, UNKNOWN_CHANNEL, 1, 0), (2, UNKNOWN_CHANNEL, 1, 0)],
    )
    report_df = feed(
        FunnelReport,
        installs=[install("d1", "2022-06-01 10:00", "unknown")],
        crm_orders=[crm_record("100000000002", "2022-12-01", 10, ROOMS, 1000)],
    )
    assert_same_rows(
        select_metrics(report_df),
        [(1, "Сами", 1, 0), (2, UNKNOWN_CHANNEL, 1, 124), (3, UNKNOWN_CHANNEL, 1, 0)],
    )


def test_run_day_advances_with_wall_clock_after_job_start(
    spark, tmp_path, empty_dir, monkeypatch
):
    (tmp_path / "feed").mkdir()
    streams = {TRACKER_CLICKS: read_feed(spark, str(tmp_path / "feed"), TRACKER_CLICKS)}
    job = DailyClicks(
        streams,
        Tables.from_folder(spark, empty_dir),
        Store(spark, tmp_path / "store"),
        DEFAULT_CALENDAR,
    )
    monkeypatch.setattr("funnelworks.streaming.job.today", lambda: date(2030, 1, 1))
    job.start(every="1 hour").stop()
    monkeypatch.setattr("funnelworks.streaming.job.today", lambda: date(2030, 1, 3))
    assert job.calendar_now().run_day == date(2023, 3, 3)


def test_multi_file_table_is_replayed_in_place_exactly_once(spark, tmp_path, empty_dir):
    (tmp_path / "source_rules.parquet").write_bytes(
        (Path(empty_dir) / "source_rules.parquet").read_bytes()
    )
    for file_index in range(7):
        write_rows(
            tmp_path / "tracker_clicks.parquet" / f"{file_index}.parquet",
            TRACKER_CLICKS,
            [(at("2022-11-01"), "")],
        )
    for _ in range(2):
        result_df = stream_daily_clicks(
            spark, str(tmp_path), store_dir=str(tmp_path / "store")
        )
    assert collect_rows(result_df.select("clicks")) == [(7,)]
    assert Store(spark, tmp_path / "store").progress["batch"] == 2
    assert not (tmp_path / "store" / "_feeds").exists()
