"""Tests for sorted tables: key lookups, data skipping and compaction."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnelworks import Store
from funnelworks.operators import lookup
from funnelworks.scratch import materialize
from funnelworks.session import session_settings
from funnelworks.sizing import SIZING_DEFAULTS, PUSHDOWN_KEYS_CONF
from funnelworks.sources import store as stores
from funnelworks.sources.literals import create_small_df
from funnelworks.sources.sorted_table import SortedTable
from tests.comparing import assert_same_rows

NUMBERS = SortedTable("numbers", key="key")


def numbers(spark, count: int):
    return spark.range(count).selectExpr("md5(string(id)) AS key", "id")


def stored(spark, path: Path, df) -> Store:
    store = Store(spark, path)
    with store.commit() as txn:
        NUMBERS.add(txn, df)
    return store


@pytest.mark.parametrize("pushed_keys", [100, 2], ids=["pushed", "joined"])
def test_lookup_supports_arbitrary_string_keys(spark, tmp_path, pushed_keys):
    keys = ["", "it's", "back\\slash", "${spark.app.name}", "\n", "～", "🎸", "a", None]
    store = stored(
        spark,
        tmp_path,
        create_small_df(
            spark, [(key,) for key in [*keys, "a", "A", "a "]], "key string"
        ),
    )
    keys_df = create_small_df(
        spark, [(key,) for key in [*keys, *keys, "absent"]], "key string"
    )
    with session_settings(spark, {PUSHDOWN_KEYS_CONF: pushed_keys}):
        assert_same_rows(
            NUMBERS.read(store, keys_df), [(key,) for key in [*keys[:-1], "a"]]
        )
        assert NUMBERS.read(store, keys_df.filter("key IS NULL")).count() == 0


def test_lookup_finds_all_keys_at_pushdown_limit(spark, tmp_path):
    keys_df = numbers(spark, SIZING_DEFAULTS[PUSHDOWN_KEYS_CONF])
    assert_same_rows(
        NUMBERS.read(stored(spark, tmp_path, numbers(spark, 50_000)), keys_df), keys_df
    )


def test_lookup_reads_one_page_per_key_regardless_of_table_size(
    spark, tmp_path, monkeypatch
):
    scanned_row_counts = []

    def materialize_spy(df, purpose):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return materialize(df, purpose)

    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    monkeypatch.setattr(lookup, "KEYS_PER_LIST", 20)
    for size in (50_000, 500_000):
        assert (
            NUMBERS.read(
                stored(spark, tmp_path / str(size), numbers(spark, size)),
                numbers(spark, 50),
            ).count()
            == 50
        )
    assert len(scanned_row_counts) == 2 and max(scanned_row_counts) <= 50 * 128


def test_small_writes_are_compacted_without_rewriting_compacted_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "WRITES_BEFORE_MERGE", 2)
    table = SortedTable(
        "sums",
        key="key",
        combine=lambda df: df.groupBy("key").agg(F.sum("id").alias("id")),
    )
    store = Store(spark, tmp_path)
    paths_per_commit = []
    for _ in range(9):
        with store.commit() as txn:
            table.add(txn, numbers(spark, 3))
        paths_per_commit.append(store.paths(table.name))
    assert list(map(len, paths_per_commit)) == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert paths_per_commit[2][0] in paths_per_commit[7]
    assert_same_rows(table.read(store).select("id"), [(0,), (9,), (18,)])
