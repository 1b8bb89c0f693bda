"""Tests for the report jobs' table scan counts, filter pushdown and handling of edge-case rows."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from funnelworks import DEFAULT_CALENDAR, Funnel, Store
from funnelworks.jobs.quarantine import QUARANTINE
from funnelworks.jobs.refresh import refresh_report
from funnelworks.operators import lookup
from funnelworks.plans import digests
from funnelworks.scratch import materialize
from tests.building import ROOMS, at, booking, install, write_tables
from tests.comparing import assert_same_rows

# Captures the name of a store table, a scratch directory or any other path.
TABLE_PATH_PATTERN = re.compile(
    r"/versions/(\w+)/|/funnelworks-([a-z_-]+)-[0-9a-f]{32}$|/(\w+)(?:\.parquet)?$"
)


def spend(day: str | None, cost: str) -> tuple:
    return (day, "yandex", None, "1", cost)


def get_scanned_tables(df: DataFrame) -> list[str]:
    """Return the table name for each file scan in the DataFrame's optimized plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    names = []
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            path = leaf.relation().location().rootPaths().head().toString()
            stored, scratch, raw = TABLE_PATH_PATTERN.search(path).groups()
            names.append(
                raw or (f"stored {stored}" if stored else f"scratch {scratch}")
            )
    return names


@pytest.fixture
def scans(spark, monkeypatch) -> Counter:
    """Count scans per table across the plans of all DataFrames written or collected."""
    counts = Counter()

    def spy_on(cls: type, name: str) -> None:
        action = getattr(cls, name)

        def wrapper(instance, *args, **kwargs):
            counts.update(
                get_scanned_tables(instance._df if cls is DataFrameWriter else instance)
            )
            return action(instance, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    spy_on(DataFrameWriter, "parquet")
    for name in ("collect", "toArrow"):
        spy_on(type(spark.range(0)), name)
    return counts


def test_refresh_does_not_copy_table_when_most_days_changed(spark, tmp_path, scans):
    calendar = replace(DEFAULT_CALENDAR, run_day=date(2022, 11, 9))
    store = Store(spark, tmp_path / "store")
    # The malformed amounts are synthetic.
    for cost in ("free", "unknown"):
        rows = [spend(f"2022-11-0{day}", cost) for day in range(1, 9)]
        scans.clear()
        refresh_report(
            Funnel.open(spark, write_tables(tmp_path / cost, ad_spend=rows), calendar),
            store,
        )
    assert scans["ad_spend"] == 3
    quarantine_df = store.read(QUARANTINE).selectExpr("cost", "day(cleared_run)")
    assert_same_rows(quarantine_df, [("free", 9), ("unknown", None)] * 8)


def test_unsorted_digest_lookup_pushes_down_stage_filter(spark, tmp_path, monkeypatch):
    def make_digest(name: str, **rows: list[tuple]) -> DataFrame:
        return materialize(
            digests.build_digest(
                Funnel.open(spark, write_tables(tmp_path / name, **rows))
            ),
            "digest",
        )

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        pushed_filters.append(scan.metadata().apply("PushedFilters"))
        return materialize(df, purpose)

    bookings = [
        booking(device, "2022-11-01 10:00", ROOMS, "100000000001")
        for device in ("d", None)
    ]
    pushed_filters = []
    existing_df = make_digest(
        "kept", app_events=bookings, installs=[install("d", "2022-06-01 10:00", None)]
    )
    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    affected_df = digests.select_affected_rows(
        digests.index_digest(existing_df, carry=["stage"]),
        make_digest("new", app_events=bookings),
    )
    assert_same_rows(affected_df.select("stage"), [("first_touch",)])
    assert pushed_filters == ["[In(stage, [crm_records,first_touch])]"]
