"""Test incremental exports of the conversion feed to ad platforms."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnelworks import DEFAULT_CALENDAR, Funnel
from funnelworks.jobs.conversion_feed import ConversionFeed, paid_conversions
from funnelworks.sources.folders import Folder
from funnelworks.sources.schemas import InputError
from tests.building import ROOMS, booking, crm_record, install, write_tables
from tests.comparing import assert_same_rows

ORDERS = {
    name: f"1{name:_<11}"
    for name in (
        "steady",
        "closed",
        "cancelled",
        "recredited",
        "revived",
        "free",
        "today",
    )
}


@pytest.fixture
def funnel_on(spark, tmp_path):
    """Return a function that builds the funnel as of a November run day. Each device is named after its order."""
    rows = {
        "app_events": [
            booking(
                name,
                "2022-11-05 10:00" if name == "today" else "2022-11-01 10:00",
                ROOMS,
                order,
                "2022-11-01",
            )
            for name, order in ORDERS.items()
        ],
        "installs": [
            *(
                install(name, "2022-06-01", "unknown" if name == "free" else "MyTarget")
                for name in ORDERS
            ),
            install("recredited", "2022-05-01", "Яндекс.Директ", received="2022-11-06"),
        ],
        "crm_orders": [
            crm_record(ORDERS["closed"], "2022-11-06", 10, ROOMS, 1000),
            crm_record(ORDERS["cancelled"], "2022-11-02", 1, ROOMS, 500),
            crm_record(ORDERS["cancelled"], "2022-11-06", 11, ROOMS, 700),
            crm_record(ORDERS["revived"], "2022-11-06", 11, ROOMS, 100),
            crm_record(ORDERS["revived"], "2022-11-08", 1, ROOMS, 100),
        ],
    }
    funnel = Funnel.open(
        spark,
        write_tables(tmp_path, **rows),
        replace(DEFAULT_CALENDAR, run_day=date(2022, 12, 1)),
    )
    return lambda day: funnel.as_of(date(2022, 11, day))


def read_parquet_bytes(directory: Path) -> dict[Path, bytes]:
    return {
        path.relative_to(directory): path.read_bytes()
        for path in directory.rglob("*.parquet")
    }


def test_each_run_exports_only_changed_conversions(spark, tmp_path, funnel_on):
    feed = ConversionFeed(spark, tmp_path / "out")
    feed.export(funnel_on(5))
    first_run_files = read_parquet_bytes(tmp_path / "out" / "feed")
    assert {str(path.parent) for path in first_run_files} == {
        "run_day=2022-11-05/source=mytarget"
    }
    for day in (7, 8, 9):
        feed.export(funnel_on(day))

    df = feed.rows().selectExpr(
        "day(run_day)",
        "source",
        "btrim(id, '1_')",
        "action",
        "status",
        "total",
        "comission",
    )
    assert_same_rows(
        df,
        [
            *(
                (5, "mytarget", name, "add", None, None, None)
                for name in ("steady", "closed", "recredited", "revived")
            ),
            (5, "mytarget", "cancelled", "add", 1, 500, 0),
            (7, "mytarget", "today", "add", None, None, None),
            (7, "mytarget", "closed", "restate", 10, 1000, 124),
            (7, "mytarget", "cancelled", "retract", 1, 500, 0),
            (7, "mytarget", "recredited", "retract", None, None, None),
            (7, "yandex", "recredited", "add", None, None, None),
            (7, "mytarget", "revived", "retract", None, None, None),
            (9, "mytarget", "revived", "add", 1, 100, 0),
        ],
    )
    assert [day.day for day in feed.run_days()] == [5, 7, 8, 9]
    assert (
        first_run_files.items() <= read_parquet_bytes(tmp_path / "out" / "feed").items()
    )
    assert_same_rows(feed.standing(), paid_conversions(funnel_on(9)))


def test_interrupted_or_repeated_run_exports_no_duplicates(
    spark, tmp_path, funnel_on, monkeypatch
):
    def fail_rename(*_):
        raise InterruptedError("stopped before the folder got its name")

    feed = ConversionFeed(spark, tmp_path / "out")
    funnel = funnel_on(5)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", fail_rename)
        feed.export(funnel)
    assert not feed.run_days() and not read_parquet_bytes(tmp_path / "out" / "feed")

    feed.export(funnel)
    exported_files = read_parquet_bytes(tmp_path / "out" / "feed")
    feed.export(Funnel(funnel_on(9).tables, funnel.calendar))
    assert (
        read_parquet_bytes(tmp_path / "out" / "feed") == exported_files
        and feed.rows().count() == 5
    )
    with pytest.raises(InputError, match="has reached 2022-11-05"):
        feed.export(funnel_on(4))


@pytest.mark.parametrize("copied_files", [0, 1, 2])
def test_run_interrupted_during_file_copy_is_completed_by_next_run(
    spark, tmp_path, funnel_on, monkeypatch, copied_files
):
    def copy_partially_then_fail(staging_dir: Folder, target_dir: Folder) -> None:
        staged_files.update(read_parquet_bytes(Path(staging_dir.path)))
        for name in sorted(staged_files)[:copied_files]:
            (target_dir.path / name).parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(staging_dir.path / name, target_dir.path / name)
        raise InterruptedError("stopped as an object store's rename may be")

    feed = ConversionFeed(spark, tmp_path / "out")
    run_dir = tmp_path / "out/feed/run_day=2022-11-07"
    staged_files = {}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "finish_move", copy_partially_then_fail)
        feed.export(funnel_on(7))
    assert len(staged_files) == 2 and not (run_dir / "_READY").exists()

    feed.export(funnel_on(9))
    assert read_parquet_bytes(run_dir) == staged_files and (run_dir / "_READY").exists()
    assert_same_rows(
        feed.rows().groupBy(F.day("run_day"), "action").count(),
        [(7, "add", 4), (9, "add", 1)],
    )
