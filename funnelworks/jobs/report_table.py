"""Publish the report as a catalog table, for file systems that cannot replace a directory atomically.

HDFS needs two renames to replace a directory, and an object store copies it file by file. To avoid renames, each
report version is written to its own directory, and a single catalog update then switches the table location. Readers
of the table therefore always see a complete report, even if the job is killed midway.
"""

from __future__ import annotations

import json
import uuid
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame

from funnelworks.sources.folders import Folder
from funnelworks.sources.schemas import InputError
from funnelworks.sources.store import Snapshot

# Prefix of the table's data directories, including any that were written but never published.
COPY_PREFIX = "table-report-"


class ReportTable:
    """An external Parquet table called `name`, with its data files located in a store."""

    def __init__(self, store: Snapshot, name: str) -> None:
        self._store, self._name = store, name
        self._spark = store.spark
        self._home = Folder(store.spark, store.path)

    def show(self, report_df: DataFrame) -> None:
        """Publish `report_df` to the table, unless the table is already at this store version."""
        current_dir = self._shown_copy()
        version_prefix = f"{COPY_PREFIX}{self._store.version}-"
        if current_dir and current_dir.startswith(version_prefix):
            return
        output_dir = self._home.child(f"{version_prefix}{uuid.uuid4().hex[:8]}")
        # A catalog updates partition locations one at a time, so sort instead of partitioning to allow data skipping.
        report_df.orderBy("date").write.parquet(output_dir.path)
        location = unquote(output_dir.uri())
        if current_dir:
            self._run(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
                location=location,
            )
        else:
            self._spark.catalog.createTable(
                self._name, location, "parquet", report_df.schema
            )

    def unused_copies(self) -> list[str]:
        """Return the unreferenced data directories, or an empty list if the table is not in this session's catalog."""
        current_dir = self._shown_copy()
        return [
            f"{self._home.path}/{dir_name}"
            for dir_name in self._copies()
            if current_dir and dir_name != current_dir
        ]

    def _copies(self) -> list[str]:
        return [name for name in self._home.names() if name.startswith(COPY_PREFIX)]

    def _shown_copy(self) -> str | None:
        """Return the table's current directory name, if any. Raise if the table does not belong to this store."""
        if not self._spark.catalog.tableExists(self._name):
            return None
        metadata = json.loads(
            self._run("DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON").first()[0]
        )
        if (
            current_dir := basename(metadata.get("location", ""))
        ) not in self._copies():
            raise InputError(
                f"the table {self._name} exists already, and does not belong to {self._home.path}"
            )
        return current_dir

    def _run(self, statement: str, **params: str) -> DataFrame:
        return self._spark.sql(statement, {"name": self._name, **params})
