"""Tests for the batch write jobs: stored output, idempotency and recovery from interruption."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelworks import DEFAULT_CALENDAR, Funnel, Store
from funnelworks.jobs.backfill import backfill_report
from funnelworks.jobs.crm_state import ORDER_STATES, merge_records
from funnelworks.jobs.ledger_export import crm_orders_by_date
from funnelworks.jobs.loads import load_ad_spend
from funnelworks.jobs.publish import (
    REPORT,
    deliver_report,
    read_delivered_report,
    publish_from_landing,
    publish_report,
)
from funnelworks.jobs.quarantine import QUARANTINE
from funnelworks.jobs.refresh import funnel_report_refresh, refresh_report
from funnelworks.plans import digests
from funnelworks.sources.folders import Folder
from funnelworks.sources.landing import read_landing
from funnelworks.sources.schemas import AD_SPEND, APP_EVENTS, RAW_TABLES, InputError
from tests.building import HALLS, ROOMS, at, booking, crm_record, write_tables
from tests.comparing import assert_same_rows, collect_rows


def stop(*_):
    raise InterruptedError("stopped before publishing")


def get_folders_by_day(store: Store) -> dict[str, str]:
    return {path.rpartition("=")[2]: path for path in store.paths(REPORT)}


def test_load_rejects_malformed_rows_and_is_idempotent(spark, tmp_path):
    valid_row = (" 2022-11-01", "yandex", "studios", "7.0", None)
    malformed_row = ("2023-02-30", "yandex ", None, "7", "740,00")
    data_dir = write_tables(
        tmp_path,
        ad_spend=[
            valid_row,
            valid_row,
            malformed_row,
            (None, "yandex", "undated", "1", "1"),
        ],
    )
    for _ in range(2):
        loaded_df = load_ad_spend(spark, data_dir, store_dir=str(tmp_path / "store"))
    store = Store(spark, tmp_path / "store")
    assert (
        collect_rows(loaded_df)
        == [(date(2022, 11, 1), "yandex", "studios", 7, None, "mobile")] * 2
    )
    assert [Path(path).name for path in store.paths("ad_spend")] == ["date=2022-11-01"]
    assert collect_rows(store.read("ad_spend_rejected")) == [
        ("ad_spend", "cost,date", *malformed_row)
    ]


@pytest.fixture
def landing(tmp_path) -> Path:
    """Create landing directories with one booking and synthetic spend rows that cover CSV dialect edge cases."""
    record = dict(
        zip(
            APP_EVENTS.columns,
            booking("18446744073709551615", "2022-11-01 10:00", ROOMS, "012345678901"),
        )
    )
    file_contents = {spec.name: ",".join(spec.columns) + "\n" for spec in RAW_TABLES}
    file_contents["app_events"] = (
        json.dumps({"event_name": "search"})
        + "\n"
        + json.dumps(record, default=str)
        + "\n"
    )
    file_contents["ad_spend"] = (
        "cost,note,date,source,campaign,clicks\n"
        '5,x,2022-11-02," a,""b""\n🎸 ",,1\n'
        '6,x,2022-11-02,"",\\N,\n'
        'n/a,x,2022-11-02,yandex,"",1\n'
    )
    for table, text in file_contents.items():
        (tmp_path / "landing" / table).mkdir(parents=True)
        (tmp_path / "landing" / table / "export.txt").write_text(text, encoding="utf-8")
    return tmp_path / "landing"


def test_read_landing_preserves_values_and_maps_columns_by_name(spark, landing):
    assert collect_rows(read_landing(spark, str(landing))[AD_SPEND]) == [
        ("2022-11-02", ' a,"b"\n🎸 ', None, "1", "5"),
        ("2022-11-02", "", "\\N", None, "6"),
        ("2022-11-02", "yandex", "", "1", "n/a"),
    ]


def test_publishes_report_from_landing_files(spark, landing, empty_dir, tmp_path):
    report_df = publish_from_landing(
        spark, str(landing), empty_dir, store_dir=str(tmp_path / "store")
    )
    assert_same_rows(report_df.select("bookings", "cost"), [(1, 0), (0, 5), (0, 6)])
    quarantine_df = (
        Store(spark, tmp_path / "store")
        .read(QUARANTINE)
        .select("table_name", "reason", "cost")
    )
    assert collect_rows(quarantine_df) == [("ad_spend", "cost", "n/a")]


@pytest.mark.parametrize(
    ("table", "text", "complaint"),
    [
        ("tracker_clicks", "click_datetime\n", "tracker_clicks lack tracker_name"),
        (
            "app_events",
            '{"appmetrica_device_id": "d1"}\n',
            "app_events lack event_timestamp",
        ),
    ],
)
def test_missing_column_fails_job_before_writing(
    spark, landing, empty_dir, tmp_path, table, text, complaint
):
    (landing / table / "export.txt").write_text(text)
    with pytest.raises(InputError, match=complaint):
        publish_from_landing(
            spark, str(landing), empty_dir, store_dir=str(tmp_path / "store")
        )
    assert not (tmp_path / "store").exists()


def test_error_lists_missing_landing_directories(spark, tmp_path):
    (tmp_path / "app_events").mkdir()
    with pytest.raises(InputError, match="no folder for installs, tracker_clicks"):
        read_landing(spark, str(tmp_path))


def test_refresh_counts_each_received_booking_once(spark, tmp_path):
    def make_booking(order_id: int, received: str) -> tuple:
        return booking(
            "d", "2022-11-01 10:00", ROOMS, f"{order_id:012d}", received=received
        )

    events = [
        make_booking(1, "2022-11-01 10:00"),
        make_booking(2, "2022-11-03 09:00"),
        (*make_booking(3, "")[:-1], None),
    ]
    late = make_booking(4, "2022-11-03 18:00")
    backdated = make_booking(5, "2022-11-02 10:00")
    store = Store(spark, tmp_path / "store")
    for day, rows in [
        (3, events),
        (4, [*events, late]),
        (5, [*events, late, backdated]),
    ]:
        calendar = replace(DEFAULT_CALENDAR, run_day=date(2022, 11, day))
        refresh_report(
            Funnel.open(
                spark, write_tables(tmp_path / str(day), app_events=rows), calendar
            ),
            store,
        )
        assert collect_rows(store.read(REPORT).select("bookings")) == [(len(rows),)]


def test_refresh_applies_corrected_booking_and_rejoins_only_affected_orders(
    spark, tmp_path, monkeypatch
):
    def make_funnel(sphere: str, order_id: int) -> Funnel:
        bookings = [
            ("a", "2022-11-01 10:00", sphere, f"{order_id:012d}"),
            ("b", "2022-11-02 10:00", ROOMS, f"{3:012d}"),
        ]
        rows = {
            "app_events": [booking(*values) for values in bookings],
            "crm_orders": [
                crm_record(f"{number:012d}", "2022-11-01", 10, HALLS, 1000)
                for number in (2, 3)
            ],
            "ad_spend": [("2022-11-01", "yandex", "campaign", "1", "n/a")],
        }
        return Funnel.open(spark, write_tables(tmp_path / str(order_id), **rows))

    store = Store(spark, tmp_path / "store")
    joined_ids = set()
    original_booking_totals = digests._booking_totals

    def booking_totals_spy(funnel: Funnel, digest):
        joined_ids.update(int(row.id) for row in digest.collect())
        return original_booking_totals(funnel, digest)

    refresh_report(make_funnel(ROOMS, 1), store)
    monkeypatch.setattr(digests, "_booking_totals", booking_totals_spy)
    refresh_report(make_funnel(HALLS, 2), store)
    metrics_df = read_delivered_report(store).selectExpr(
        "day(date)", "spheres", "bookings", "comission"
    )
    assert_same_rows(metrics_df, [(1, HALLS, 1, 125), (2, ROOMS, 1, 125)])
    assert joined_ids == {1, 2}
    assert collect_rows(store.read(QUARANTINE).select("table_name", "cost")) == [
        ("ad_spend", "n/a")
    ]


def test_backfill_overwrites_only_target_partitions_and_is_idempotent(spark, tmp_path):
    clicks = [(at(f"2022-11-0{day} 10:00"), "vk_posev") for day in (1, 2, 3)]
    funnel = Funnel.open(spark, write_tables(tmp_path, tracker_clicks=clicks))
    corrected_funnel = funnel.under(funnel.rules.promote(["vk_posev"]))
    store = Store(spark, tmp_path / "store")
    day = date(2022, 11, 2)
    with pytest.raises(ValueError, match="no report"):
        backfill_report(corrected_funnel, store, day, day)

    publish_report(funnel, store)
    paths_before = get_folders_by_day(store)
    for _ in range(2):
        backfill_report(corrected_funnel, store, day, day)
    assert {
        day
        for day, path in get_folders_by_day(store).items()
        if paths_before[day] != path
    } == {"2022-11-02"}
    sources_df = spark.read.parquet(f"{store.path}/report").selectExpr(
        "day(date)", "source"
    )
    assert_same_rows(sources_df, [(1, "vk_ads"), (2, "vk_posev"), (3, "vk_ads")])


@pytest.mark.parametrize("stopped_step", ["publish_text", "exchange", "rename"])
def test_interrupted_publish_leaves_complete_report_in_output_directory(
    spark, tmp_path, monkeypatch, stopped_step
):
    def make_funnel(*days: int) -> Funnel:
        clicks = [(at(f"2022-11-0{day} 10:00"), "vk_posev") for day in days]
        return Funnel.open(
            spark, write_tables(tmp_path / str(len(days)), tracker_clicks=clicks)
        )

    def read_delivered_rows() -> list[tuple]:
        return sorted(
            collect_rows(
                spark.read.parquet(f"{store.path}/report").selectExpr(
                    "day(date)", "clicks"
                )
            )
        )

    original_step = getattr(Folder, stopped_step)

    def interrupt_on_new_report(folder: Folder, *args: str) -> None:
        (stop if folder.child("date=2022-11-02").exists() else original_step)(
            folder, *args
        )

    store = Store(spark, tmp_path / "store")
    publish_report(make_funnel(1), store)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "exchange", lambda *_: False)
        patch.setattr(Folder, stopped_step, interrupt_on_new_report)
        publish_report(make_funnel(1, 2), store)
    assert read_delivered_rows() == [(1, 1)]
    deliver_report(store)
    assert read_delivered_rows() == [(1, 1), (2, 1)]


def test_crm_merge_handles_late_and_duplicate_batches(spark, tmp_path):
    newer = [
        crm_record("1", "2022-11-05", 11, ROOMS, 1000),
        crm_record("2", "2022-11-05", 1, ROOMS, 500),
    ]
    older = [crm_record("1", "2022-11-01", 10, ROOMS, 1000)]
    store = Store(spark, tmp_path / "store")
    for batch_id, batch in enumerate([newer, older, older]):
        merge_records(
            Funnel.open(
                spark, write_tables(tmp_path / str(batch_id), crm_orders=batch)
            ).crm_records,
            store,
        )
    states_df = ORDER_STATES.read(store).selectExpr(
        "id", "status", "day(date)", "day(first_date)", "comission"
    )
    assert_same_rows(states_df, [("1", 11, 5, 1, 0), ("2", 1, 5, 5, 0)])
