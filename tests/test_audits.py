"""Test audits against hand-computed results. The malformed payloads are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

from funnelworks import DEFAULT_CALENDAR
from funnelworks.audits.orders import shared_devices
from funnelworks.audits.payloads import payload_parse_audit
from funnelworks.audits.reconciliation import revenue_reconciliation
from funnelworks.audits.spend import unmatched_spend
from funnelworks.audits.traffic import click_bursts, traffic_anomalies
from funnelworks.config import days_between
from funnelworks.terms import BOOKING_EVENT
from tests.building import ROOMS, at, booking, crm_record, event, install, write_tables
from tests.comparing import assert_same_rows

PAYLOAD_OUTCOMES = [
    (None, "no_payload"),
    ('{"A":{"id":"123"}}', "agree"),
    (' {"id":"123"}\n', "agree"),
    ('{"n":1e999,"id":"123"}', "agree"),
    ('{"deep":' + "[" * 50_000 + "]" * 50_000 + ',"id":"123"}', "agree"),
    ("", "not_json"),
    ('{"A":{"id":"123', "not_json"),
    ('{"A":{"id":"123"}} x', "not_json"),
    ('{"A":{"id":"123",}}', "not_json"),
    ("{'id':'123'}", "not_json"),
    ('{"A\n":{"id":"123"}}', "not_json"),
    ('{"A\\x":{"id":"123"}}', "not_json"),
    ('{"id":0123}', "not_json"),
    ('{"id":"123","n":NaN}', "not_json"),
    ("[" * 50_000 + "]" * 49_999, "not_json"),
    ("null", "no_id"),
    ('[["id","123"]]', "no_id"),
    ("{}", "no_id"),
    ('{"ID":"123"}', "no_id"),
    ('{"id":{"id":"123"}}', "no_id"),
    ('{"A":{"id":"123"},"id":null}', "no_id"),
    ('{"A":1,"B":{"id":"123"}}', "no_id"),
    ('{"A":{"order":{"id":"123"}}}', "no_id"),
    ('{"id":-123}', "no_id"),
    ('{"id":1.0}', "no_id"),
    ('{"id":true}', "no_id"),
    ('{"A":{"id":123}}', "missed"),
    ('{"id":' + "9" * 5000 + "}", "missed"),
    ('{"A": {"id": "123"}}', "missed"),
    ('{"id":""}', "missed"),
    ('{"A":{"id":"123","pay":"card"}}', "garbled"),
    ('{"id":"t1","id":"123"}', "garbled"),
    ('{"\\u0069d":"1\\u0032"}', "garbled"),
]


def test_payload_audit_classifies_with_strict_json_parsing(spark, tmp_path):
    cases = [
        (date(2022, 11, 1) + timedelta(days=offset), *case)
        for offset, case in enumerate(PAYLOAD_OUTCOMES)
    ]
    events = [event("d", str(day), BOOKING_EVENT, payload) for day, payload, _ in cases]
    data_dir = write_tables(
        tmp_path, app_events=[*events, *events, event("d", "2022-11-01", "search", "")]
    )
    assert_same_rows(
        payload_parse_audit(spark, data_dir),
        [(day, outcome, 2) for day, _, outcome in cases],
    )


def test_click_burst_requires_absolute_and_relative_thresholds(spark, tmp_path):
    clicks_per_minute = {"quiet": [1, 1, 2, 19, 20, 1], "busy": [10, 10, 49]}
    clicks = [
        (at(f"2022-11-01 10:0{minute}:59.5"), tracker)
        for tracker, counts in clicks_per_minute.items()
        for minute, count in enumerate(counts)
        for _ in range(count)
    ]
    bursts_df = click_bursts(spark, write_tables(tmp_path, tracker_clicks=clicks))
    assert_same_rows(bursts_df, [("quiet", at("2022-11-01 10:04"), 20, 1.5)])


def test_traffic_anomalies_flag_missing_day_as_drop_and_high_volume_as_spike(
    spark, tmp_path
):
    visits = dict.fromkeys(
        days_between(DEFAULT_CALENDAR.report_start, DEFAULT_CALENDAR.last_day), 100
    )
    visits.update(
        {date(2022, 11, 21): 500, date(2022, 12, 1): 106, date(2022, 12, 2): 107}
    )
    del visits[date(2023, 2, 28)]
    sessions = [
        (str(day), None, "tv", None, None, str(count)) for day, count in visits.items()
    ]
    assert_same_rows(
        traffic_anomalies(spark, write_tables(tmp_path, web_sessions=sessions)),
        [
            (date(2022, 12, 2), None, "web", 107, 100.0, 0.0, "spike"),
            (date(2023, 2, 28), None, "web", 0, 100.0, 0.0, "drop"),
        ],
    )


def test_unmatched_spend_suggests_likely_source_for_misspelled_names(spark, tmp_path):
    spend = [
        ("2022-11-01", source, "ios", "1", "5")
        for source in ("mytarget", " My-Target", "БАННЕРЫ", "radio")
    ]
    data_dir = write_tables(
        tmp_path, ad_spend=spend, tracker_clicks=[(at("2022-11-01"), "MyTarget")]
    )
    assert_same_rows(
        unmatched_spend(spark, data_dir).select(
            "source", "unmatched_cost", "likely_source"
        ),
        [(" My-Target", 5, "mytarget"), ("БАННЕРЫ", 5, "mytarget"), ("radio", 5, None)],
    )


def test_duplicate_booking_and_late_cancellation_overstate_commission(spark, tmp_path):
    duplicate_id, cancelled_id = "1" * 12, "2" * 12
    records = [
        (duplicate_id, "2022-11-02", 10),
        (cancelled_id, "2022-11-02", 10),
        (cancelled_id, "2022-11-05", 11),
    ]
    data_dir = write_tables(
        tmp_path,
        app_events=[
            booking("d", "2022-11-01", ROOMS, order)
            for order in (duplicate_id, duplicate_id, cancelled_id)
        ],
        crm_orders=[crm_record(*record, ROOMS, 1000) for record in records],
    )
    assert_same_rows(
        revenue_reconciliation(spark, data_dir),
        [(date(2022, 11, 1), None, None, 3, 1, 372, 124, 2.0)],
    )


def test_shared_device_is_distinguished_from_frequent_customer_by_active_hours(
    spark, tmp_path
):
    days = days_between(DEFAULT_CALENDAR.report_start, DEFAULT_CALENDAR.last_day)
    device_hours = [
        ("tablet", 10),
        ("tablet", 11),
        ("tablet", 12),
        ("keen", 10),
        ("keen", 10),
        ("keen", 11),
    ]
    events = [
        event(device, f"{day} {hour}:00", "search")
        for device, hour in device_hours
        for day in days
    ]
    buyers = ["tablet", "keen", "keen", "keen", None]
    events += [
        booking(device, "2022-11-01 10:00", ROOMS, f"{order:012d}")
        for order, device in enumerate(buyers)
    ]
    installs = [
        install(device, "2022-06-01", "unknown") for device in ("tablet", "keen")
    ]
    shared_df = shared_devices(
        spark, write_tables(tmp_path, app_events=events, installs=installs)
    )
    assert_same_rows(
        shared_df, [("tablet", "organic", "mobile", 3 * len(days), 1, 0.25)]
    )
