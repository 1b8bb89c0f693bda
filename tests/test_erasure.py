"""Test erasure of device data from stored tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelworks import Funnel, Store
from funnelworks.jobs import erasure
from funnelworks.jobs.erasure import ERASURES, FIRST_TOUCH, DeviceTables
from funnelworks.jobs.loads import load_installs
from funnelworks.sources import store as stores
from funnelworks.sources.literals import create_small_df
from funnelworks.terms import DEVICE
from tests.building import event, install, write_tables
from tests.comparing import assert_same_rows

ROWS = {
    "app_events": [
        *(
            event(device, "2022-11-01 10:00", "search")
            for device in ("gone", "gone", "stays", "stays", "GONE", None)
        ),
        event("stays", "2022-11-02 10:00", "search"),
    ],
    "installs": [
        install(device, "2022-06-01", "unknown")
        for device in ("gone", "stays", "moves", None)
    ],
}


@pytest.fixture
def tables(spark, tmp_path) -> DeviceTables:
    tables = DeviceTables(Store(spark, tmp_path / "store"))
    tables.load(
        Funnel.open(spark, write_tables(tmp_path / "first", **ROWS)), delivery="first"
    )
    return tables


def create_erasure_requests(spark, *devices: str | None):
    return create_small_df(spark, [(device,) for device in devices], f"{DEVICE} string")


def find_folders_with_device(tables: DeviceTables, device: str) -> set[str]:
    table_dirs = [
        Path(tables.store.path, "versions", table) for table in erasure.DEVICE_TABLES
    ]
    files = [file for table_dir in table_dirs for file in table_dir.rglob("*.parquet")]
    return {
        str(file.parent)
        for file in files
        if device in pq.ParquetFile(file).read()[DEVICE].to_pylist()
    }


def test_erased_device_is_purged_from_all_files_and_excluded_from_later_loads(
    spark, tmp_path, tables, as_if_large
):
    store = tables.store
    unaffected_partition = tables.store.paths("app_events")[-1]
    for _ in range(2):
        assert (
            tables.erase(
                create_erasure_requests(spark, "gone", "gone", "unknown", None)
            )
            == []
        )
    assert not find_folders_with_device(
        tables, "gone"
    ) and unaffected_partition in store.paths("app_events")
    assert_same_rows(
        store.read("app_events").select(DEVICE), [*[("stays",)] * 3, ("GONE",), (None,)]
    )
    removed = {"app_events": 2, "installs": 1, FIRST_TOUCH: 1}
    assert_same_rows(
        store.read(ERASURES),
        [row for name, n in removed.items() for row in ((1, name, n), (2, name, 0))],
    )

    late_installs = [
        install(device, "2022-05-01", "MyTarget")
        for device in ("gone", "unknown", "moves", "new")
    ]
    data_dir = write_tables(
        tmp_path / "second",
        installs=[*late_installs, install("stays", "2022-07-01", "MyTarget")],
    )
    for _ in range(2):
        tables.load(Funnel.open(spark, data_dir), delivery="second")
    assert store.read("installs").count() == 6
    first_touch_df = store.read(FIRST_TOUCH).selectExpr(DEVICE, "month(date)", "source")
    assert_same_rows(
        first_touch_df,
        [("stays", 6, "organic"), ("moves", 5, "mytarget"), ("new", 5, "mytarget")],
    )
    assert load_installs(spark, data_dir, store_dir=store.path).count() == 3
    assert not find_folders_with_device(tables, "gone") | find_folders_with_device(
        tables, "unknown"
    )


def test_interrupted_erasure_resumes_and_reports_orphaned_folders(
    spark, tables, monkeypatch
):
    original_erase_from = erasure._erase_from

    def fail_on_first_touch(txn, table):
        if table == FIRST_TOUCH:
            raise InterruptedError("stopped")
        return original_erase_from(txn, table)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "_erase_from", fail_on_first_touch)
        tables.erase(create_erasure_requests(spark, "gone"))
    next_run = DeviceTables(Store(spark, tables.store.path))
    assert next_run.store.read("app_events").count() == 7

    orphans = next_run.erase(create_erasure_requests(spark, "GONE"))
    assert_same_rows(
        next_run.store.read("app_events").select(DEVICE), [*[("stays",)] * 3, (None,)]
    )
    assert (
        set()
        < find_folders_with_device(tables, "gone")
        | find_folders_with_device(tables, "GONE")
        <= set(orphans)
    )
    assert not set(orphans) & {
        path for table in erasure.DEVICE_TABLES for path in next_run.store.paths(table)
    }


def test_erasure_reports_orphaned_folders_from_interrupted_initial_load(
    spark, tmp_path, monkeypatch
):
    def fail_merge(*_):
        raise InterruptedError("stopped")

    tables = DeviceTables(Store(spark, tmp_path / "store"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "_merge_first_installs", fail_merge)
        tables.load(
            Funnel.open(spark, write_tables(tmp_path / "first", **ROWS)),
            delivery="first",
        )
    assert (
        set()
        < find_folders_with_device(tables, "gone")
        <= set(tables.erase(create_erasure_requests(spark, "gone")))
    )


def test_erasure_purges_all_files_after_partition_compaction(
    spark, tmp_path, tables, monkeypatch
):
    monkeypatch.setattr(stores, "WRITES_BEFORE_MERGE", 1)
    late_dir = write_tables(
        tmp_path / "late", app_events=[event("gone", "2022-11-02 11:00", "search")]
    )
    for delivery in ("second", "third"):
        tables.load(Funnel.open(spark, late_dir), delivery)
    assert (
        sum(path.endswith("2022-11-02") for path in tables.store.paths("app_events"))
        == 2
    )
    assert tables.store.read("app_events").count() == 9
    assert tables.erase(
        create_erasure_requests(spark, "gone")
    ) == [] and not find_folders_with_device(tables, "gone")
