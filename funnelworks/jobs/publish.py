"""Publish the full report to a store, partitioned by date, for dashboards to read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.jobs.quarantine import record_rejected_rows
from funnelworks.jobs.report_table import ReportTable
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import short_lived_scratch
from funnelworks.sources.folders import Folder
from funnelworks.sources.landing import read_landing
from funnelworks.sources.schemas import InputError
from funnelworks.sources.store import Store
from funnelworks.sources.tables import Tables

REPORT = "report"
# Prefix for report directories that were superseded or left behind by an incomplete delivery.
RETIRED_REPORT_PREFIX = "aside-report-"


def publish_report(funnel: Funnel, store: Store) -> None:
    """Overwrite the stored report, quarantine the malformed input rows, and deliver the report."""
    with short_lived_scratch(), store.commit(refreshed_under=None) as txn:
        txn.replace(REPORT, funnel.afresh().report, split_by="date")
        record_rejected_rows(funnel, txn)
    deliver_report(store)


def register_table(store: Store, table_name: str) -> None:
    """Register the committed report as a catalog table, which later deliveries keep up to date."""
    if (
        registered_name := store.progress.get("report_table", table_name)
    ) != table_name:
        raise InputError(
            f"{store.path} is delivered as the table {registered_name} already"
        )
    ReportTable(store, table_name).show(store.read(REPORT))
    with store.commit(report_table=table_name):
        pass


def deliver_report(store: Store) -> None:
    """Export the committed report to `<store>/report` as plain, date-partitioned Parquet that any tool can read.

    The report is written to a staging directory and atomically swapped with the previous one, so the path holds a
    complete report even if the process is killed. File systems without an atomic swap, such as HDFS, need two renames,
    and a crash between them leaves the path missing until the next delivery. On those, dashboards should read the
    catalog table from `register_table`, which has no such gap. Redelivering the same version is a no-op.
    """
    if table := _registered_table(store):
        table.show(store.read(REPORT))
    root_dir = Folder(store.spark, store.path)
    version_marker = f"_version-{store.version}"
    report_dir = root_dir.child(REPORT)
    if report_dir.child(version_marker).exists():
        return
    staging_name, backup_name = (
        f"{RETIRED_REPORT_PREFIX}{uuid.uuid4().hex[:8]}" for _ in range(2)
    )
    # Write an empty report unpartitioned; otherwise there would be no file to read the schema from.
    store.read(REPORT).write.parquet(
        root_dir.child(staging_name).path,
        partitionBy="date" if store.paths(REPORT) else None,
    )
    root_dir.child(staging_name).publish_text(version_marker, "")
    if report_dir.exists() and root_dir.child(staging_name).exchange(report_dir):
        return
    try:
        if report_dir.exists():
            report_dir.rename(backup_name)
        root_dir.child(staging_name).rename(REPORT)
    finally:
        if not report_dir.exists() and root_dir.child(backup_name).exists():
            root_dir.child(backup_name).rename(REPORT)


def read_delivered_report(store: Store) -> DataFrame:
    """Read the delivered Parquet directory, preserving the report's column order."""
    schema = store.read(REPORT, partitions=[]).schema
    return (
        store.spark.read.schema(schema)
        .parquet(f"{store.path}/{REPORT}")
        .select(*schema.names)
    )


def list_retired_reports(store: Store) -> list[str]:
    """List the report directories that are no longer in use, for a retention job to clean up."""
    retired_paths = [
        f"{store.path}/{name}"
        for name in Folder(store.spark, store.path).names()
        if name.startswith(RETIRED_REPORT_PREFIX)
    ]
    return retired_paths + (
        table.unused_copies() if (table := _registered_table(store)) else []
    )


def _registered_table(store: Store) -> ReportTable | None:
    return (
        ReportTable(store, table_name)
        if (table_name := store.progress.get("report_table"))
        else None
    )


def publish_from_landing(
    spark: SparkSession,
    landing_dir: str,
    lookup_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Publish the report from landing files and Parquet lookup tables, and return the delivered report."""
    tables = Tables.from_folder(spark, lookup_dir).replacing(
        read_landing(spark, landing_dir)
    )
    store = Store.at(spark, store_dir)
    publish_report(Funnel(tables, calendar), store)
    return read_delivered_report(store)
