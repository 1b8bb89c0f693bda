"""Test report publishing: feed quality checks, crash safety and the quarantine of rejected rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from pathlib import Path

import duckdb
import pytest

from funnelworks import DEFAULT_CALENDAR, Funnel, Store
from funnelworks.jobs.publish import (
    REPORT,
    deliver_report,
    publish_report,
    register_table,
    list_retired_reports,
)
from funnelworks.jobs.quarantine import QUARANTINE, record_rejected_rows
from funnelworks.jobs.release import (
    FEED_CHECKS,
    ReportBlockedError,
    check_feeds,
    release_report,
)
from funnelworks.jobs.report_table import COPY_PREFIX, ReportTable
from funnelworks.sources.folders import Folder
from funnelworks.sources.schemas import InputError
from tests.building import write_tables
from tests.comparing import assert_same_rows


def read_dashboard_rows(store: Store, columns: str) -> list[tuple]:
    """Read all Parquet files under the fixed report path, as an external tool would."""
    return sorted(
        duckdb.sql(
            f"SELECT {columns} FROM '{store.path}/{REPORT}/**/*.parquet'"
        ).fetchall()
    )


def commit_report(store: Store, days: range) -> None:
    columns = "make_date(2022, 11, id) AS date", f"{len(days)} AS cost"
    df = store.spark.range(days.start, days.stop).selectExpr(*columns)
    with store.commit() as txn:
        txn.replace(REPORT, df, split_by="date")


def test_delivery_is_atomic_at_every_step(spark, tmp_path, monkeypatch):
    store, snapshots = Store(spark, tmp_path), []
    commit_report(store, range(1, 3))
    deliver_report(store)

    def with_snapshots(func):
        # A killed process runs no cleanup handlers, so it leaves exactly the state between two file operations.
        def wrapper(*args):
            snapshots.append(read_dashboard_rows(store, "day(date), cost"))
            result = func(*args)
            snapshots.append(read_dashboard_rows(store, "day(date), cost"))
            return result

        return wrapper

    for method_name in ("exists", "publish_text", "rename", "exchange"):
        monkeypatch.setattr(
            Folder, method_name, with_snapshots(getattr(Folder, method_name))
        )
    commit_report(store, range(2, 5))
    deliver_report(store)
    old = [(1, 2), (2, 2)]
    new = [(2, 3), (3, 3), (4, 3)]
    assert (
        snapshots == [old] * (len(snapshots) - 1) + [new]
        and len(list_retired_reports(store)) == 1
    )


def test_delivery_without_atomic_swap_recovers_from_crash_between_renames(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "exchange", lambda *_: False)
    store = Store(spark, tmp_path)
    for days in (range(1, 3), range(2, 3)):
        commit_report(store, days)
        deliver_report(store)
    assert read_dashboard_rows(store, "day(date), cost") == [(2, 1)]
    Path(tmp_path, REPORT).rename(tmp_path / "as a kill would leave it")
    deliver_report(store)
    assert read_dashboard_rows(store, "day(date), cost") == [(2, 1)]


@pytest.fixture
def table_name(spark) -> Iterator[str]:
    yield "shown_report"
    spark.sql("DROP TABLE IF EXISTS shown_report")


def read_catalog_rows(spark, name: str) -> list[tuple]:
    """Read the catalog table from a separate Spark session, as a dashboard would."""
    return sorted(
        spark.newSession().table(name).selectExpr("day(date)", "cost").collect()
    )


def test_catalog_table_stays_consistent_without_atomic_swap(
    spark, tmp_path, table_name, monkeypatch
):
    store = Store(spark, tmp_path / "it's a store")
    snapshots = []
    commit_report(store, range(1, 3))
    register_table(store, table_name)
    deliver_report(store)

    def with_snapshots(func):
        def wrapper(*args, **kwargs):
            snapshots.append(read_catalog_rows(spark, table_name))
            return func(*args, **kwargs)

        return wrapper

    commit_report(store, range(2, 5))
    monkeypatch.setattr(Folder, "exchange", lambda *_: False)
    monkeypatch.setattr(Folder, "rename", with_snapshots(Folder.rename))
    monkeypatch.setattr(ReportTable, "_run", with_snapshots(ReportTable._run))
    deliver_report(Store(spark, store.path))
    old = [(1, 2), (2, 2)]
    new = [(2, 3), (3, 3), (4, 3)]
    assert snapshots == [old, old, new, new, new]


def test_interrupted_table_switch_is_retried_and_orphaned_directory_is_listed(
    spark, tmp_path, table_name, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError("stopped before the catalog was told")

    store = Store(spark, tmp_path)
    commit_report(store, range(1, 2))
    register_table(store, table_name)
    commit_report(store, range(0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "uri", raise_interrupted)
        deliver_report(store)
    assert read_catalog_rows(spark, table_name) == [(1, 1)]

    for _ in range(2):
        deliver_report(store)
    unused_paths = [path for path in list_retired_reports(store) if COPY_PREFIX in path]
    assert read_catalog_rows(spark, table_name) == [] and len(unused_paths) == 2
    assert not any(
        path in file
        for path in unused_paths
        for file in spark.table(table_name).inputFiles()
    )


def test_register_table_rejects_conflicting_registrations(spark, tmp_path, table_name):
    owner_store = Store(spark, tmp_path / "owner")
    other_store = Store(spark, tmp_path / "other")
    commit_report(owner_store, range(1, 2))
    commit_report(other_store, range(2, 3))
    register_table(owner_store, table_name)
    with pytest.raises(InputError, match="does not belong"):
        register_table(other_store, table_name)
    with pytest.raises(InputError, match=f"as the table {table_name} already"):
        register_table(owner_store, "second_name")
    deliver_report(other_store)
    assert read_catalog_rows(spark, table_name) == [(1, 1)]


@pytest.fixture
def funnel_of(spark, tmp_path_factory):
    def make_funnel(run_day: int, **rows_by_table: list[tuple]) -> Funnel:
        calendar = replace(DEFAULT_CALENDAR, run_day=date(2022, 12, run_day))
        return Funnel.open(
            spark,
            write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table),
            calendar,
        )

    return make_funnel


def spend(day: int, row_count: int, cost: str = "1") -> list[tuple]:
    return [(f"2022-12-{day:02d}", "yandex", "search", "1", cost)] * row_count


def test_low_volume_feed_blocks_report_until_rows_arrive(spark, tmp_path, funnel_of):
    # The same weekday had 0, 0, 12 and 20 rows in the previous four weeks, so 25% of the baseline is two rows.
    history = [
        *spend(16, 12),
        *spend(23, 20),
        *spend(29, 50),
        *spend(30, 5, cost="n/a"),
    ]
    store = Store(spark, tmp_path)
    release_report(funnel_of(30, ad_spend=history), store, publish=publish_report)

    low_volume_funnel = funnel_of(31, ad_spend=history + spend(30, 1))
    with pytest.raises(
        ReportBlockedError, match="ad_spend has 1 rows, usually 8"
    ) as exc_info:
        release_report(low_volume_funnel, store)
    assert [check.table_name for check in exc_info.value.failed] == ["ad_spend"]
    assert read_dashboard_rows(store, "day(date), cost") == [
        (16, 12),
        (23, 20),
        (29, 50),
    ]
    assert all(
        check.passed for check in check_feeds(low_volume_funnel, least_share=0.125)
    )

    release_report(funnel_of(31, ad_spend=history + spend(30, 2)), store)
    assert read_dashboard_rows(store, "day(date), cost")[-1] == (30, 2)
    checks_df = store.read(FEED_CHECKS)
    spend_checks_df = checks_df.filter("table_name = 'ad_spend'").selectExpr(
        "day(run_day)", "attempt", "row_count", "passed"
    )
    assert checks_df.count() == 18
    assert_same_rows(
        spend_checks_df, [(30, 1, 50, True), (31, 2, 1, False), (31, 3, 2, True)]
    )


def test_quarantine_tracks_first_seen_and_cleared_runs(spark, tmp_path, funnel_of):
    store = Store(spark, tmp_path)
    row_with_two_errors = ("14.12.2022", None, "", "1e3", None)

    def run_quarantine(run_day: int, rows: list[tuple]):
        with store.commit() as txn:
            record_rejected_rows(
                funnel_of(run_day, ad_spend=[*rows, *spend(1, 1)]), txn
            )
        return store.read(QUARANTINE).selectExpr(
            "cost", "reason", "day(first_run)", "copies", "day(cleared_run)"
        )

    assert_same_rows(run_quarantine(2, spend(1, 2, "")), [("", "cost", 2, 2, None)])
    for _ in range(2):
        quarantine_df = run_quarantine(3, [*spend(1, 3, ""), row_with_two_errors])
        assert_same_rows(
            quarantine_df, [("", "cost", 2, 3, None), (None, "clicks,date", 3, 1, None)]
        )
    for run_day in (4, 5):
        quarantine_df = run_quarantine(run_day, spend(1, 1, ""))
        assert_same_rows(
            quarantine_df, [("", "cost", 2, 1, None), (None, "clicks,date", 3, 1, 4)]
        )
    assert_same_rows(
        run_quarantine(6, [row_with_two_errors] * 2),
        [("", "cost", 2, 1, 6), (None, "clicks,date", 3, 2, None)],
    )
