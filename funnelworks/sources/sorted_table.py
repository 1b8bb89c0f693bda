"""Append-only tables stored in key-sorted files, so that `operators.lookup` can skip most of the data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.lookup import lookup_by_keys
from funnelworks.session import session_settings
from funnelworks.sources.store import Transaction, Snapshot

# Lookups read whole Parquet pages and each column's entire dictionary, so use small pages and no dictionary.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 128,
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class SortedTable:
    """A store table sorted by `key`. `combine` optionally aggregates rows per key and must be order-independent."""

    name: str
    key: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the combined rows, optionally filtered to the keys in `keys_df`."""
        df = snapshot.read(self.name).drop("merges")
        return self.combine(
            df if keys_df is None else lookup_by_keys(df, keys_df.select(self.key))
        )

    def add(self, txn: Transaction, df: DataFrame, level: int = 0) -> None:
        """Append `df` at the given compaction level.

        Uses tiered compaction: once a level accumulates enough writes, they are merged into one write at the next
        level. A row is therefore rewritten only once per roughly 30x growth of the table.
        """
        # Include the source partition ID so that a hot key's rows can be split across partitions.
        partitioned_df = df.withColumn(
            "_origin", F.spark_partition_id()
        ).repartitionByRange(self.key, "_origin")
        sorted_df = (
            partitioned_df.drop("_origin")
            .withColumn("merges", F.lit(level))
            .sortWithinPartitions("merges", self.key)
        )
        with session_settings(df.sparkSession, SMALL_PAGE_OPTIONS):
            txn.append(self.name, sorted_df, split_by="merges", clustered=True)
        if str(level) in txn.crowded_partitions(self.name):
            level_df = txn.read(self.name, [level])
            txn.replace_partitions(self.name, level_df.limit(0), "merges", [level])
            self.add(txn, self.combine(level_df.drop("merges")), level + 1)
