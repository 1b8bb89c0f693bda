"""Merge-on-read tables that support upserts by key.

Rewriting a large table for every small batch is too expensive. Instead, each batch appends only its
changed rows, and reads deduplicate to the latest row per key. Once enough batches accumulate, the table
is compacted to drop superseded rows. For partitioned tables, only fragmented partitions are compacted.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.differences import find_changed_rows
from funnelworks.operators.picking import keep_last
from funnelworks.sources.store import Transaction, Snapshot


@dataclass(frozen=True)
class KeyedTable:
    """A store table with one row per `key`, optionally partitioned by the key column `split_by`."""

    name: str
    key: tuple[str, ...]
    split_by: str | None = None

    def read(
        self,
        snapshot: Snapshot,
        matching: DataFrame | None = None,
        on: Column | None = None,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching`, a result of `materialize_keys`.

        The join uses the condition `on`, or all columns of `matching` by default. Either must reference only key
        columns, so that all versions of a row are kept or filtered out together before the shuffle.
        If `partitions` is given, all other partitions are pruned.
        """
        changelog_df = snapshot.read(self.name, partitions)
        columns = [
            column
            for column in changelog_df.columns
            if column not in ("_version", "_removed")
        ]
        if matching is not None:
            changelog_df = changelog_df.join(
                matching, matching.columns if on is None else on, "semi"
            )
        value_columns = [column for column in columns if column not in self.key]
        return (
            keep_last(
                changelog_df, self.key, ["_version"], ["_removed", *value_columns]
            )
            .filter("NOT _removed")
            .select(*columns)
        )

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        """Insert or update the rows of `df`, which must be unique by key."""
        self._append(txn, df.withColumn("_removed", F.lit(False)))

    def swap(self, txn: Transaction, before: DataFrame, after: DataFrame) -> None:
        """Replace the stored rows `before` with `after`, writing only changed rows and tombstones."""
        changes_df = find_changed_rows(before, after, self.key).selectExpr(
            "*", "_after.*", "_after IS NULL AS _removed"
        )
        self._append(txn, changes_df.select(*after.columns, "_removed"))

    def _append(self, txn: Transaction, df: DataFrame) -> None:
        txn.append(
            self.name, df.withColumn("_version", F.lit(txn.version)), self.split_by
        )
        if self.split_by:
            if partitions_to_compact := txn.crowded_partitions(self.name):
                txn.merge_crowded(
                    self.name, self._without_history(txn, partitions_to_compact)
                )
        elif txn.is_crowded(self.name):
            # Sort by key to enable data skipping on read.
            txn.replace(
                self.name, self._without_history(txn).sortWithinPartitions(*self.key)
            )

    def _without_history(
        self, txn: Transaction, partitions: Collection | None = None
    ) -> DataFrame:
        return self.read(txn, partitions=partitions).withColumns(
            {"_removed": F.lit(False), "_version": F.lit(0)}
        )
