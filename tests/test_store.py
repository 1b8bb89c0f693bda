"""Test the versioned store, keyed tables and scratch directories."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from funnelworks import Store, sizing
from funnelworks.scratch import (
    materialize,
    create_scratch_dir,
    get_checkpoint_dir,
    short_lived_scratch,
)
from funnelworks.session import session_settings
from funnelworks.sources.keyed import KeyedTable
from funnelworks.sources.literals import create_small_df
from tests.comparing import assert_same_rows

FIRST, SECOND, THIRD = (date(2022, 11, day) for day in (1, 2, 3))
PRICES = KeyedTable("prices", key=("item",))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "a store")


def create_dated_df(spark, *rows):
    return create_small_df(spark, rows, "date date, value string")


def prices(spark, *rows):
    return create_small_df(spark, rows, "item string, price int")


def test_new_reader_sees_latest_commit(spark, store):
    with store.commit(run=1) as txn:
        txn.replace("facts", create_dated_df(spark, (FIRST, "old")), split_by="date")
    with store.commit(run=2) as txn:
        txn.replace(
            "facts",
            create_dated_df(spark, (SECOND, "new"), (None, None)),
            split_by="date",
        )
    reader = Store(spark, store.path)
    assert (reader.version, reader.progress) == (2, {"run": 2})
    assert_same_rows(reader.read("facts"), [(SECOND, "new"), (None, None)])


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    with store.commit(run=1) as txn:
        txn.replace("facts", create_dated_df(spark, (FIRST, "old")))
    with pytest.raises(Exception, match="lost"), store.commit(run=2) as txn:
        txn.replace("facts", create_dated_df(spark, (FIRST, "new")))
        txn.replace(
            "more",
            spark.range(1).select(F.raise_error("lost").cast("string").alias("value")),
        )
    for reader in (store, Store(spark, store.path)):
        assert reader.progress == {"run": 1}
        assert not reader.has("more")
        assert_same_rows(reader.read("facts"), [(FIRST, "old")])


def test_replace_partitions_overwrites_only_listed_partitions_even_with_no_new_rows(
    spark, store
):
    with store.commit() as txn:
        txn.replace(
            "facts",
            create_dated_df(spark, (FIRST, "a"), (SECOND, "b"), (THIRD, "c")),
            split_by="date",
        )
    unchanged_path = store.paths("facts")[0]
    with store.commit() as txn:
        txn.replace_partitions(
            "facts",
            create_dated_df(spark, (FIRST, "stray"), (SECOND, "B")),
            "date",
            [SECOND, THIRD],
        )
    assert unchanged_path in store.paths("facts")
    assert_same_rows(store.read("facts"), [(FIRST, "a"), (SECOND, "B")])
    assert_same_rows(store.read("facts", [SECOND]), [(SECOND, "B")])
    assert store.read("facts", [THIRD]).dtypes == [
        ("date", "date"),
        ("value", "string"),
    ]


def test_partitions_support_extreme_dates(spark, store):
    days = [date.min, date(999, 1, 1), date(1582, 10, 10), date.max]
    for value in ("old", "new"):
        with store.commit() as txn:
            txn.replace_partitions(
                "facts",
                create_dated_df(spark, *((day, value) for day in days)),
                "date",
                days,
            )
    assert_same_rows(store.read("facts"), [(day, "new") for day in days])


def test_second_concurrent_writer_fails_to_commit(spark, store):
    concurrent_store = Store(spark, store.path)
    with store.commit() as txn:
        txn.replace("facts", create_dated_df(spark, (FIRST, "winner")))
    with pytest.raises(FileExistsError), concurrent_store.commit() as txn:
        txn.replace("facts", create_dated_df(spark, (FIRST, "loser")))
    assert_same_rows(Store(spark, store.path).read("facts"), [(FIRST, "winner")])


def test_replaced_directories_are_retained_and_listed_as_unused(spark, store):
    with store.commit() as txn:
        txn.replace("facts", create_dated_df(spark, (FIRST, "old")))
    replaced_paths = store.paths("facts")
    with store.commit() as txn:
        txn.replace("facts", create_dated_df(spark, (FIRST, "new")))
    assert store.unused_paths() == replaced_paths
    assert Path(replaced_paths[0]).exists()


def test_keyed_table_returns_latest_row_per_key(spark, store, monkeypatch):
    monkeypatch.setattr("funnelworks.sources.store.WRITES_BEFORE_MERGE", 3)
    with store.commit() as txn:
        PRICES.upsert(txn, prices(spark, ("a", 1), ("b", 2), (None, 3)))
    with store.commit() as txn:
        PRICES.upsert(txn, prices(spark, ("a", None), (None, 0), ("c", 4)))
    with store.commit() as txn:
        PRICES.swap(
            txn,
            before=prices(spark, ("b", 2), ("c", 4)),
            after=prices(spark, ("c", 4), ("d", 5)),
        )
        assert txn.read_added(PRICES.name).count() == 2
    assert_same_rows(PRICES.read(store), [("a", None), (None, 0), ("c", 4), ("d", 5)])
    assert_same_rows(
        PRICES.read(store, matching=prices(spark, ("b", 0), ("d", 0)).select("item")),
        [("d", 5)],
    )

    with store.commit() as txn:
        PRICES.upsert(txn, prices(spark, ("b", 6)))
    assert store.read(PRICES.name).count() == 5
    assert_same_rows(
        PRICES.read(store), [("a", None), (None, 0), ("b", 6), ("c", 4), ("d", 5)]
    )


def test_only_partitions_over_write_threshold_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("funnelworks.sources.store.WRITES_BEFORE_MERGE", 1)
    keyed_table = KeyedTable("latest", key=("date",), split_by="date")
    batches = [(FIRST, "a"), (SECOND, "b"), (None, "c")], [(SECOND, "d"), (None, "e")]
    for rows in batches:
        with store.commit() as txn:
            keyed_table.upsert(txn, create_dated_df(spark, *rows))
            txn.append("all", create_dated_df(spark, *rows), split_by="date")
            txn.merge_crowded("all")
    for table in ("all", "latest"):
        assert len(store.paths(table)) == 3
        assert [path[-10:] for path in store.paths(table) if "/version=1-" in path] == [
            str(FIRST)
        ]
    assert_same_rows(store.read("all"), sum(batches, []))
    assert store.read("latest").count() == 3
    assert_same_rows(
        keyed_table.read(store), [(FIRST, "a"), (SECOND, "d"), (None, "e")]
    )


def test_keyed_table_compaction_does_not_restore_superseded_rows(spark, store):
    with store.commit() as txn:
        PRICES.upsert(txn, prices(spark, ("a", 1), ("b", 2)))
    with store.commit() as txn:
        PRICES.swap(txn, before=PRICES.read(txn), after=prices(spark, ("a", 3)))
    with store.commit() as txn:
        txn.compact(PRICES.name)
    assert_same_rows(PRICES.read(store), [("a", 3)])


def test_materialize_writes_under_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_short_lived_scratch_removes_only_directories_created_in_its_scope(spark):
    existing_dir = Path(create_scratch_dir(spark, "earlier").removeprefix("file:"))
    with short_lived_scratch():
        scoped_dir = Path(create_scratch_dir(spark, "inside").removeprefix("file:"))
        assert scoped_dir.exists()
    assert (existing_dir.exists(), scoped_dir.exists()) == (True, False)


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", 10)
    (tmp_path / "table.parquet").write_bytes(bytes(50_000))
    input_dirs = [str(tmp_path), str(tmp_path / "missing")]
    assert sizing.derive_partition_settings(spark, input_dirs) == {}
    with session_settings(spark, {sizing.SHUFFLE_PARTITIONS_CONF: 1}):
        spark.conf.unset(sizing.SHUFFLE_PARTITIONS_CONF)
        assert sizing.derive_partition_settings(spark, input_dirs) == {
            sizing.SHUFFLE_PARTITIONS_CONF: 5000
        }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session)
