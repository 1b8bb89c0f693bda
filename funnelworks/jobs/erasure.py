"""Erase device data at a user's request, and prevent later loads from reintroducing it.

Erasure requests are persisted in the store, and every load filters out the requested devices. An erasure does not
need the raw logs: it rewrites only the date partitions that contain a requested device.

Superseded files still contain the erased rows. A job deletes the ones it wrote itself, but never another run's output.
It returns those directories instead, and the erasure is only complete once they have been deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.picking import keep_first
from funnelworks.operators.skew import materialize_keys, salted_join
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.installs import INSTALL_ORDER
from funnelworks.scratch import materialize, short_lived_scratch
from funnelworks.sources.folders import Folder, OutputFolderTracker
from funnelworks.sources.literals import create_small_df
from funnelworks.sources.schemas import APP_EVENTS, INSTALLS
from funnelworks.sources.store import Transaction, Snapshot, Store, get_partition_values
from funnelworks.terms import DEVICE

FIRST_TOUCH = "first_touch_installs"
DEVICE_TABLES = (APP_EVENTS.name, INSTALLS.name, FIRST_TOUCH)
REQUESTS = "erasure_requests"
ERASURES = "erasures"


def with_erasure_flag(rows: DataFrame, store: Snapshot) -> DataFrame:
    """Add an `is_requested` column indicating whether the store has an erasure request for the row's device."""
    if not store.has(REQUESTS):
        return rows.withColumn("is_requested", F.lit(False))
    joined_df = salted_join(
        rows, store.read(REQUESTS).withColumn("request", F.lit(1)), [DEVICE]
    )
    return joined_df.select(*rows.columns, F.isnotnull("request").alias("is_requested"))


def drop_erasure_requested_rows(rows: DataFrame, store: Snapshot) -> DataFrame:
    return (
        with_erasure_flag(rows, store).filter("NOT is_requested").drop("is_requested")
    )


class DeviceTables:
    """Manages a store's event, install and first-touch install tables, each partitioned by date."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self._written = OutputFolderTracker(store.spark)

    def load(self, funnel: Funnel, delivery: str) -> None:
        """Append events and installs from a funnel built on newly arrived rows. Idempotent per `delivery` name.

        Late-arriving rows add small files to old partitions, so fragmented partitions are compacted first.
        """
        loaded_deliveries = self.store.progress.get("deliveries", [])
        funnel = funnel.afresh()
        if delivery in loaded_deliveries:
            return
        with self._commit(deliveries=[*loaded_deliveries, delivery]) as txn:
            for table, df in (
                (APP_EVENTS.name, funnel.events),
                (INSTALLS.name, funnel.installs),
            ):
                txn.merge_crowded(table)
                txn.append(table, drop_erasure_requested_rows(df, txn), split_by="date")
            _merge_first_installs(
                txn,
                drop_erasure_requested_rows(
                    materialize(funnel.first_touch, "first-touch"), txn
                ),
            )

    def erase(self, devices: DataFrame) -> list[str]:
        """Erase all rows for `devices`, which can be any size, and return the `superseded_folders` left to delete.

        Requests are committed first, so loads honor them even if the erasure is interrupted, and it is safe to retry.
        The `erasures` table records deleted row counts. Null, duplicate and unknown device ids are harmless.
        """
        requests_df = devices.select(F.col(DEVICE).cast("string")).dropna()
        with self._commit() as txn:
            existing_requests = [txn.read(REQUESTS)] if txn.has(REQUESTS) else []
            txn.replace(
                REQUESTS, union_by_name(requests_df, *existing_requests).distinct()
            )

        erasure_id = self.store.progress.get("erasures", 0) + 1
        with self._commit(erasures=erasure_id) as txn:
            audit_rows = [
                (erasure_id, table, _erase_from(txn, table))
                for table in DEVICE_TABLES
                if txn.has(table)
            ]
            audit_df = create_small_df(
                txn.spark,
                audit_rows,
                "erasure int, table_name string, removed_rows bigint",
            )
            txn.append(ERASURES, audit_df.coalesce(1))
        return self._written.remove_among(self.superseded_folders())

    def superseded_folders(self) -> list[str]:
        """List the device tables' unreferenced directories, including those left by interrupted runs."""
        active_paths = self._folders_in_use()
        version_dirs = {*map(dirname, active_paths), *self.store.unused_paths()}
        return sorted(
            f"{version_dir}/{name}"
            for version_dir in version_dirs
            if basename(dirname(version_dir)) in DEVICE_TABLES
            for name in Folder(self.store.spark, version_dir).names()
            if name != "_SUCCESS" and f"{version_dir}/{name}" not in active_paths
        )

    def _folders_in_use(self) -> set[str]:
        return {
            path
            for table in DEVICE_TABLES
            if self.store.has(table)
            for path in self.store.paths(table)
        }

    @contextmanager
    def _commit(self, **progress: object) -> Iterator[Transaction]:
        previous_paths = self._folders_in_use()
        with short_lived_scratch(), self.store.commit(**progress) as txn:
            yield txn
        self._written.add(self._folders_in_use() - previous_paths)


def _erase_from(change: Transaction, table: str) -> int:
    flagged_df = with_erasure_flag(change.read(table).select(DEVICE, "date"), change)
    counts_by_date = dict(
        flagged_df.filter("is_requested").groupBy("date").count().collect()
    )
    change.replace_partitions(
        table,
        drop_erasure_requested_rows(change.read(table, counts_by_date), change),
        "date",
        counts_by_date,
    )
    return sum(counts_by_date.values())


def _merge_first_installs(change: Transaction, candidates_df: DataFrame) -> None:
    """Upsert each device's earliest install, rewriting only the date partitions that gain or lose a row."""
    if not change.has(FIRST_TOUCH):
        change.replace(FIRST_TOUCH, candidates_df, split_by="date")
        return
    existing_df = change.read(FIRST_TOUCH).join(
        materialize_keys(candidates_df.select(DEVICE)), DEVICE, "semi"
    )
    combined_df = union_by_name(
        existing_df.withColumn("is_new", F.lit(False)),
        candidates_df.withColumn("is_new", F.lit(True)),
    )
    value_columns = [
        column
        for column in candidates_df.columns
        if column not in (DEVICE, *INSTALL_ORDER)
    ]
    upserts_df = keep_first(
        combined_df,
        [DEVICE],
        [*INSTALL_ORDER, "is_new"],
        value_columns,
        days=F.collect_list("date"),
    )
    upserts_df = materialize(upserts_df.filter("is_new"), "first-touch")

    affected_dates = get_partition_values(upserts_df, F.explode("days"))
    unchanged_df = change.read(FIRST_TOUCH, affected_dates).join(
        upserts_df, DEVICE, "anti"
    )
    change.replace_partitions(
        FIRST_TOUCH,
        unchanged_df.unionByName(upserts_df.select(*unchanged_df.columns)),
        "date",
        affected_dates,
    )
