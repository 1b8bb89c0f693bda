"""Versioned Parquet table store with atomic commits.

Overwriting a table in place deletes the old data before the new data is complete. Instead, jobs write to
a new subdirectory and then publish a small JSON manifest that lists the active directories:

    <store>/_commits/000000002.json
    <store>/versions/report/version=1-5be0c1d2/date=2023-02-26/...
    <store>/versions/report/version=2-91f3a7e4/date=2023-02-27/...

Readers see the previous snapshot until the manifest is published. A commit updates all its tables atomically
and records the job's progress, which makes reruns safe. This module never deletes data:
`Store.unused_paths` lists what a retention job can remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelworks.operators.skew import cluster_for_write
from funnelworks.scratch import create_scratch_dir
from funnelworks.session import session_settings
from funnelworks.sources.folders import Folder
from funnelworks.sources.schemas import InputError

log = logging.getLogger(__name__)

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# File count dominates the cost of a partitioned write, so limit AQE coalescing to keep small writes parallel.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"
}
# A table or partition needs compaction once it accumulates more than this many writes.
WRITES_BEFORE_MERGE = 32


class Snapshot:
    """A view of a store's tables at a specific version."""

    def __init__(self, spark: SparkSession, path: str, state: dict) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._state = state

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def progress(self) -> dict:
        """The job progress metadata recorded by commits up to this version."""
        return self._state["progress"]

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def paths(self, table: str) -> list[str]:
        """Return the Parquet directories that make up a table."""
        if not self.has(table):
            raise InputError(f"{self.path} holds no table {table}")
        return [
            f"{self._home(table)}/{folder}"
            for folder in self._state["tables"][table]["folders"]
        ]

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partition values."""
        paths = self.paths(table)
        return self._read(
            table,
            (
                paths
                if partitions is None
                else _filter_partition_folders(paths, partitions)
            ),
        )

    def _home(self, table: str) -> str:
        return f"{self.path}/versions/{table}"

    def _folders(self, table: str) -> list[str]:
        return self._state["tables"][table]["folders"] if self.has(table) else []

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        if not paths:
            return (
                self.spark.range(0)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        with session_settings(
            self.spark,
            {LISTING_PARALLELISM_CONF: self.spark.sparkContext.defaultParallelism},
        ):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self._home(table))
                .parquet(*paths)
            )
        return df.select(*schema.names)


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Reads include the transaction's own writes."""

    def __init__(self, spark: SparkSession, path: str, state: dict) -> None:
        super().__init__(spark, path, state)
        self._added: dict[str, list[str]] = {}

    def replace(self, table: str, rows: DataFrame, split_by: str | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(table, rows, split_by, kept=[])

    def append(
        self,
        table: str,
        rows: DataFrame,
        split_by: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Append `rows`. Set `clustered` to skip the shuffle when each task already holds few `split_by` values."""
        self._write(
            table, rows, split_by, kept=self._folders(table), clustered=clustered
        )

    def replace_partitions(
        self, table: str, rows: DataFrame, split_by: str, partitions: Collection
    ) -> None:
        """Overwrite the given partitions with `rows`. Listed partitions that receive no rows are cleared."""
        if not partitions and self.has(table):
            return
        retained_folders = self._folders_outside(table, partitions)
        self._write(
            table,
            rows.filter(F.col(split_by).isin([str(value) for value in partitions])),
            split_by,
            retained_folders,
        )

    def drop(self, *tables: str) -> None:
        """Drop the tables from this version."""
        for table in tables:
            self._state["tables"].pop(table, None)

    def compact(self, table: str) -> None:
        """Rewrite a table to merge the small files left by appends."""
        df = self.read(table)
        split_by = self._state["tables"][table]["split_by"]
        self.replace(table, df if split_by else df.hint("rebalance"), split_by)

    def is_crowded(self, table: str) -> bool:
        return len(self._folders(table)) > WRITES_BEFORE_MERGE

    def crowded_partitions(self, table: str) -> list[str]:
        write_counts = Counter(map(_parse_partition_value, self._folders(table)))
        return [
            partition
            for partition, count in write_counts.items()
            if count > WRITES_BEFORE_MERGE
        ]

    def merge_crowded(self, table: str, rows: DataFrame | None = None) -> None:
        """Compact only the partitions that exceed `WRITES_BEFORE_MERGE`. If given, `rows` replaces their contents."""
        if partitions_to_compact := self.crowded_partitions(table):
            rows = self.read(table, partitions_to_compact) if rows is None else rows
            self._write(
                table,
                rows,
                self._state["tables"][table]["split_by"],
                self._folders_outside(table, partitions_to_compact),
            )

    def read_added(self, table: str) -> DataFrame:
        """Read the rows added by the most recent write to the table."""
        return self._read(
            table, [f"{self._home(table)}/{folder}" for folder in self._added[table]]
        )

    def _folders_outside(self, table: str, partitions: Collection) -> list[str]:
        excluded_folders = set(
            _filter_partition_folders(self._folders(table), partitions)
        )
        return [
            folder for folder in self._folders(table) if folder not in excluded_folders
        ]

    def _write(
        self,
        table: str,
        rows: DataFrame,
        split_by: str | None,
        kept: list[str],
        clustered: bool = False,
    ) -> None:
        # The random suffix avoids colliding with a directory that an interrupted run left for this version.
        version_dir = f"version={self.version}-{uuid.uuid4().hex[:8]}"
        target = Folder(self.spark, f"{self._home(table)}/{version_dir}")
        if split_by is None:
            rows.write.parquet(target.path)
            added_folders = [version_dir]
        else:
            writer = (
                rows if clustered else cluster_for_write(rows, split_by)
            ).write.partitionBy(split_by)
            with session_settings(self.spark, PARTITIONED_WRITE_SETTINGS):
                writer.parquet(target.path)
            added_folders = [
                f"{version_dir}/{child}"
                for child in target.names()
                if child.startswith(f"{split_by}=")
            ]
        log.info(
            "wrote %d folders of %s and kept %d", len(added_folders), table, len(kept)
        )
        self._added[table], folders = added_folders, kept + added_folders
        self._state["tables"][table] = {
            "schema": rows.schema.jsonValue(),
            "split_by": split_by,
            "folders": folders,
        }


class Store(Snapshot):
    """The latest version of the store at `path`, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._commits = Folder(spark, path).child("_commits")
        latest_manifest = self._commits.last_name("*.json")
        empty_state = {"version": 0, "progress": {}, "tables": {}}
        super().__init__(
            spark,
            path,
            (
                json.loads(self._commits.read_text(latest_manifest))
                if latest_manifest
                else empty_state
            ),
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Store:
        """Open the store at `path`, or create a temporary store for a dry run if no path is given."""
        return cls(spark, path or create_scratch_dir(spark, "store"))

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Store:
        """Open the store at `path`. Raise `InputError` if it has no commits."""
        store = cls(spark, path)
        if store.version == 0:
            raise InputError(f"{path} is not a store")
        return store

    @contextmanager
    def commit(self, **progress: object) -> Iterator[Transaction]:
        """Yield a transaction, then atomically commit its writes and `progress`. Nothing is committed on failure."""
        state = copy.deepcopy(self._state)
        state["version"] += 1
        state["progress"].update(progress)
        yield Transaction(self.spark, self.path, state)
        if (state["tables"], state["progress"]) != (
            self._state["tables"],
            self.progress,
        ):
            self._commits.publish_text(
                f"{state['version']:09d}.json", json.dumps(state)
            )
            self._state = state
            log.info(
                "published version %d of %s: %s", self.version, self.path, progress
            )

    def unused_paths(self) -> list[str]:
        """Return version directories that no current table references. Delete them only while no job is writing."""
        versions_dir = Folder(self.spark, self._home(""))
        unreferenced_paths = []
        for table in versions_dir.names() if versions_dir.exists() else ():
            referenced_dirs = {folder.split("/")[0] for folder in self._folders(table)}
            unreferenced_paths += [
                f"{self._home(table)}/{name}"
                for name in versions_dir.child(table).names()
                if name not in referenced_dirs
            ]
        return unreferenced_paths


def get_partition_values(rows: DataFrame, split_by: Column | str) -> list:
    """Collect the distinct partition values in `rows`, such as dates."""
    return [value for (value,) in rows.select(split_by).distinct().collect()]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _filter_partition_folders(folders: list[str], partitions: Collection) -> list[str]:
    partition_values = {str(value) for value in partitions}
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]
