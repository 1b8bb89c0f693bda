"""Test the CLI and the query catalog."""

from __future__ import annotations

from pathlib import Path

import pytest

from funnelworks import Store, catalog, plain_sql
from funnelworks.cli import main
from funnelworks.jobs.publish import REPORT
from funnelworks.sources.schemas import TRACKER_CLICKS
from funnelworks.streaming.traffic import DailyClicks
from funnelworks.terms import UNPAID_LABEL
from tests.building import (
    ROOMS,
    at,
    booking,
    crm_record,
    install,
    write_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows

CLICKS = [(at(f"2022-11-0{day} 10:00"), "vk_posev") for day in (1, 2, 3)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command against a small dataset and a temporary store."""
    orders = [crm_record("1", "2022-11-01", 10, ROOMS, 1000)]
    data_dir = write_tables(tmp_path / "data", tracker_clicks=CLICKS, crm_orders=orders)
    return lambda *args: main(
        [*args, "--data", data_dir, "--store", str(tmp_path / "store")]
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "name", [name for name in catalog.queries() if name not in plain_sql.names()]
)
def test_queries_without_plain_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert catalog.queries()[name](spark, empty_dir).collect() == []


def test_query_applies_date_options_and_writes_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, tracker_clicks=CLICKS)
    out_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "union_traffic",
                "--data",
                data_dir,
                "--report-start",
                "2022-11-03",
                "--out",
                out_dir,
            ]
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(out_dir).selectExpr("day(date)", "clicks")
    ) == [(3, 1)]


def test_refresh_then_backfill(spark, tmp_path, run, capsys):
    assert run("refresh", "--run-day", "2022-11-03") == 0
    assert (
        main(
            [
                "deliver",
                "--table",
                "backfilled_report",
                "--store",
                str(tmp_path / "store"),
            ]
        )
        == 0
    )
    assert (
        run(
            "backfill",
            "--first-day",
            "2022-11-02",
            "--last-day",
            "2022-11-02",
            "--promote",
            "vk_posev",
        )
        == 0
    )
    report_df = Store(spark, tmp_path / "store").read(REPORT)
    assert_same_rows(
        report_df.selectExpr("day(date)", "source"), [(1, "vk_ads"), (2, "vk_posev")]
    )
    assert_same_rows(spark.table("backfilled_report"), report_df)

    assert main(["paths", REPORT, "--store", str(tmp_path / "store")]) == 0
    assert [Path(line).name for line in capsys.readouterr().out.splitlines()] == [
        "date=2022-11-01",
        "date=2022-11-02",
    ]


def test_release_reads_settings_file_and_is_blocked_when_clicks_are_missing(
    spark, tmp_path, run, capsys
):
    (tmp_path / "settings.json").write_text('{"paid_sources": []}')
    assert (
        run(
            "release",
            "--run-day",
            "2022-11-03",
            "--business",
            str(tmp_path / "settings.json"),
        )
        == 0
    )
    assert run("release", "--run-day", "2022-11-10") == 1
    assert "held: tracker_clicks has 0 rows" in capsys.readouterr().err
    assert (
        collect_rows(Store(spark, tmp_path / "store").read(REPORT).select("ad_no_ad"))
        == [(UNPAID_LABEL,)] * 2
    )


def test_export_conversions_and_erase_devices(spark, tmp_path, capsys):
    rows = {
        "installs": [install("a", "2022-06-01", "MyTarget")],
        "app_events": [booking("a", "2022-11-01", ROOMS, "100000000001")],
    }
    data_args = ["--data", write_tables(tmp_path, **rows)]
    store_args = ["--store", str(tmp_path / "store")]
    assert main(["export-conversions", *data_args, *store_args]) == 0
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/store/feed").select("source", "action")
    ) == [("mytarget", "add")]
    assert main(["load-devices", "--delivery", "first", *data_args, *store_args]) == 0
    assert (
        main(["erase", "--devices", f"{tmp_path}/installs.parquet", *store_args]) == 0
    )
    assert len(capsys.readouterr().out.splitlines()) == 3
    assert Store(spark, tmp_path / "store").read("app_events").isEmpty()


def test_publish_builds_report_from_loaded_tables(spark, tmp_path, run, empty_dir):
    assert run("load", "--table", "tracker_clicks") == 0
    args = [
        "publish",
        "--data",
        empty_dir,
        "--store",
        str(tmp_path / "mart"),
        "--loaded",
    ]
    assert [main([*args, str(tmp_path / name)]) for name in ("nowhere", "store")] == [
        1,
        0,
    ]
    assert (
        collect_rows(
            Store(spark, tmp_path / "mart").read(REPORT).select("source", "clicks")
        )
        == [("vk_ads", 1)] * 3
    )


@pytest.mark.parametrize("split_by", [None, "parity"])
def test_compaction_preserves_rows_and_reduces_directory_count(
    spark, tmp_path, split_by
):
    for number in range(4):
        with Store(spark, tmp_path).commit() as txn:
            txn.append(
                "numbers",
                spark.range(number, number + 1).selectExpr("id", "id % 2 AS parity"),
                split_by,
            )
    assert main(["compact", "numbers", "--store", str(tmp_path)]) == 0
    store = Store(spark, tmp_path)
    assert len(store.paths("numbers")) == (2 if split_by else 1)
    assert_same_rows(store.read("numbers"), [(0, 0), (1, 1), (2, 0), (3, 1)])


def test_crm_jobs_share_a_store(spark, tmp_path, run):
    assert [
        run("load", "--table", "crm_orders"),
        run("merge-crm"),
        run("export-ledger"),
    ] == [0, 0, 0]
    store = Store(spark, tmp_path / "store")
    assert [
        store.read(table).count() for table in ("crm_orders", "order_states", "ledger")
    ] == [1, 1, 1]


def test_stream_processes_available_input_and_stops(spark, tmp_path, run):
    write_rows(
        tmp_path / "feeds" / "tracker_clicks" / "1.parquet", TRACKER_CLICKS, CLICKS
    )
    assert run("stream", "daily-clicks", "--feeds", str(tmp_path / "feeds")) == 0
    assert DailyClicks.result(Store(spark, tmp_path / "store")).count() == 3


def test_check_reports_missing_days_and_malformed_tables(spark, awkward_dir, capsys):
    assert (
        main(
            [
                "check",
                "--data",
                awkward_dir,
                "--run-day",
                "2023-03-01",
                "--max-rejected-share",
                "0.9",
            ]
        )
        == 0
    )
    assert main(["check", "--data", awkward_dir, "--run-day", "2023-03-05"]) == 1
    stderr = capsys.readouterr().err
    assert "installs has no rows for 2023-03-04" in stderr
    assert (
        "of ad_spend is malformed" in stderr
        and "of installs is malformed" not in stderr
    )


def test_invalid_input_prints_error_and_exits_nonzero(tmp_path, run, capsys):
    assert run("publish", "--landing", str(tmp_path / "nowhere")) == 1
    assert "has no folder for app_events" in capsys.readouterr().err
    assert main(["query", "daily_ad_spend", "--data", str(tmp_path / "nowhere")]) == 1
    assert "cannot read ad_spend" in capsys.readouterr().err
