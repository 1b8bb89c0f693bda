"""The command line: `python -m funnelworks <command>`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelworks import catalog
from funnelworks.audits.inputs import MAX_REJECTED_SHARE, check_inputs
from funnelworks.business import Business
from funnelworks.config import DEFAULT_CALENDAR, Calendar, today
from funnelworks.jobs.backfill import backfill_report
from funnelworks.jobs.conversion_feed import ConversionFeed
from funnelworks.jobs.crm_state import merge_records
from funnelworks.jobs.erasure import DeviceTables
from funnelworks.jobs.ledger_export import crm_orders_by_date
from funnelworks.jobs.loads import with_loaded_tables
from funnelworks.jobs.publish import (
    deliver_report,
    publish_report,
    register_table,
    list_retired_reports,
)
from funnelworks.jobs.refresh import refresh_report
from funnelworks.jobs.release import MIN_VOLUME_RATIO, release_report
from funnelworks.plans.funnel import Funnel
from funnelworks.session import build_session, session_settings
from funnelworks.sizing import derive_partition_settings
from funnelworks.sources.feeds import read_feed
from funnelworks.sources.landing import read_landing
from funnelworks.sources.schemas import RAW_TABLES, InputError
from funnelworks.sources.store import Store
from funnelworks.sources.tables import Tables
from funnelworks.streaming.attribution import BookingAttribution, FirstTouch
from funnelworks.streaming.checkouts import AbandonedCheckouts
from funnelworks.streaming.conversions import InstallConversions
from funnelworks.streaming.dedup import EventDedup
from funnelworks.streaming.report import FunnelReport
from funnelworks.streaming.revenue import OrderRevenue
from funnelworks.streaming.sessions import AppSessions
from funnelworks.streaming.traffic import DailyClicks
from funnelworks.terms import DEVICE

STREAM_JOBS = {
    "funnel-report": FunnelReport,
    "daily-clicks": DailyClicks,
    "event-dedup": EventDedup,
    "first-touch": FirstTouch,
    "booking-attribution": BookingAttribution,
    "install-conversions": InstallConversions,
    "order-revenue": OrderRevenue,
    "app-sessions": AppSessions,
    "abandoned-checkouts": AbandonedCheckouts,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, query in catalog.queries().items():
            print(f"{name:30} {catalog.get_query_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("funnelworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    folders = filter(
        None, (getattr(options, name, None) for name in ("data", "landing", "loaded"))
    )
    try:
        # A stream keeps its first number of partitions for good, so today's input must not decide it.
        with session_settings(
            spark,
            (
                {}
                if options.command is stream
                else derive_partition_settings(spark, folders)
            ),
        ):
            options.command(spark, options)
    except InputError as error:
        print(f"funnelworks: {error}", file=sys.stderr)
        return 1
    return 0


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query, and show its first rows or write all of them."""
    result: DataFrame = catalog.queries()[options.name](
        spark, options.data, _build_calendar(options)
    )
    if options.out:
        result.write.format(options.format).option("header", True).save(options.out)
    else:
        result.show(options.rows, truncate=40)


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fail unless every raw table has delivered the last finished day, with few malformed rows."""
    check_inputs(
        _build_funnel(spark, options).tables,
        _build_calendar(options),
        options.max_rejected_share,
    )


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load raw tables into validated tables that are split by date."""
    for table in options.table or [spec.name for spec in RAW_TABLES]:
        catalog.queries()[f"load_{table}"](
            spark, options.data, _build_calendar(options), options.store
        )


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute the whole report and replace the stored one."""
    publish_report(_build_funnel(spark, options), Store(spark, options.store))


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add new days to the stored report, and redo those that late rows change."""
    refresh_report(_build_funnel(spark, options), Store(spark, options.store))


def release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the report only if every feed has delivered its usual rows for the last day, and keep the checks."""
    release_report(
        _build_funnel(spark, options), Store(spark, options.store), options.least_share
    )


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Redo a range of days of the stored report under the present rules."""
    funnel = _build_funnel(spark, options)
    corrected = funnel.under(funnel.rules.promote(options.promote))
    backfill_report(
        corrected, Store(spark, options.store), options.first_day, options.last_day
    )


def merge_crm(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of CRM records into the stored order states."""
    merge_records(
        _build_funnel(spark, options).crm_records, Store(spark, options.store)
    )


def export_ledger(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the cleaned CRM ledger in order of day."""
    crm_orders_by_date(spark, options.data, _build_calendar(options), options.store)


def export_conversions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the orders to add, restate or retract at each ad platform since the last export."""
    ConversionFeed(spark, options.store).export(_build_funnel(spark, options))


def load_devices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a delivery of events and installs to the stored ones, and keep each device's first install."""
    DeviceTables(Store(spark, options.store)).load(
        _build_funnel(spark, options), options.delivery
    )


def erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase devices from the stored tables and all later loads, and print the old folders that are left to clear."""
    for path in DeviceTables(Store.existing(spark, options.store)).erase(
        spark.read.parquet(options.devices)
    ):
        print(path)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over feed folders, resuming where it stopped."""
    job = STREAM_JOBS[options.job]
    feeds = {
        spec: read_feed(
            spark, f"{options.feeds}/{spec.name}", spec, options.files_per_batch
        )
        for spec in job.feeds
    }
    static = Tables.from_folder(spark, options.data)
    job(feeds, static, Store(spark, options.store), _build_calendar(options)).start(
        options.every
    ).awaitTermination()


def deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the report that a stream keeps to the plain folder <store>/report, as the batch commands do themselves."""
    store = Store.existing(spark, options.store)
    if options.table:
        register_table(store, options.table)
    deliver_report(store)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the many small files that a stream has added to a stored table."""
    with Store.existing(spark, options.store).commit() as change:
        change.compact(options.table)


def paths(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that hold a stored table; without a table, those that are no longer in use."""
    store = Store.existing(spark, options.store)
    for path in (
        store.paths(options.table)
        if options.table
        else store.unused_paths() + list_retired_reports(store)
    ):
        print(path)


def _build_calendar(options: argparse.Namespace) -> Calendar:
    return Calendar(options.report_start, options.lookback_start, options.run_day)


def _build_funnel(spark: SparkSession, options: argparse.Namespace) -> Funnel:
    business = Business.from_file(spark, options.business) if options.business else None
    tables = Tables.from_folder(spark, options.data, business)
    if options.loaded:
        tables = with_loaded_tables(Store.existing(spark, options.loaded), tables)
    if options.landing:
        tables = tables.replacing(read_landing(spark, options.landing))
    return Funnel(tables, _build_calendar(options))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    session.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--data", required=True, help="folder of the input tables, as <table>.parquet"
    )
    inputs.add_argument(
        "--report-start",
        default=DEFAULT_CALENDAR.report_start,
        help="default: %(default)s",
        **day,
    )
    inputs.add_argument(
        "--lookback-start",
        default=DEFAULT_CALENDAR.lookback_start,
        help="default: %(default)s",
        **day,
    )
    inputs.add_argument(
        "--run-day", default=today(), help="default: today in UTC", **day
    )

    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument(
        "--business",
        metavar="FILE",
        help="JSON settings to use instead of those beside the tables",
    )
    origin = raw.add_mutually_exclusive_group()
    origin.add_argument(
        "--landing", help="take the raw tables from these CSV and JSON folders instead"
    )
    origin.add_argument(
        "--loaded",
        help="take the raw tables from the store that `load` has filled instead",
    )

    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--store", required=True, help="folder that the job publishes to"
    )

    parser = argparse.ArgumentParser(
        prog="funnelworks", description="Marketing-funnel analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List all queries.").set_defaults(command=None)

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=[*parents, session]
        )
        added.set_defaults(command=command)
        return added

    command = add(query, inputs)
    command.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="name",
        help="a name that `list` shows",
    )
    command.add_argument("--out", help="new folder to write the result to")
    command.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="rows to show without --out"
    )

    command = add(check, inputs, raw)
    command.add_argument(
        "--max-rejected-share",
        type=float,
        default=MAX_REJECTED_SHARE,
        help="default: %(default)s",
    )

    command = add(load, inputs, store)
    command.add_argument(
        "--table",
        action="append",
        choices=[spec.name for spec in RAW_TABLES],
        help="default: all",
    )

    add(publish, inputs, raw, store)
    add(refresh, inputs, raw, store)

    command = add(release, inputs, raw, store)
    command.add_argument(
        "--least-share",
        type=float,
        default=MIN_VOLUME_RATIO,
        help="default: %(default)s",
    )

    command = add(backfill, inputs, raw, store)
    command.add_argument("--first-day", required=True, **day)
    command.add_argument("--last-day", required=True, **day)
    command.add_argument(
        "--promote",
        nargs="+",
        default=[],
        metavar="SOURCE",
        help="try these sources' rules first",
    )

    add(merge_crm, inputs, raw, store)
    add(export_ledger, inputs, store)
    add(export_conversions, inputs, raw, store)

    command = add(load_devices, inputs, raw, store)
    command.add_argument(
        "--delivery",
        required=True,
        help="a name for these rows; each name is loaded once",
    )

    command = add(erase, store)
    command.add_argument(
        "--devices", required=True, help=f"Parquet table with the column {DEVICE}"
    )

    command = add(stream, inputs, store)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "--feeds",
        required=True,
        help="folder with a subfolder of Parquet files per raw table",
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    command = add(deliver, store)
    command.add_argument(
        "--table", help="from now on, also keep the report as this table of the catalog"
    )

    command = add(compact, store)
    command.add_argument("table")

    command = add(paths, store)
    command.add_argument("table", nargs="?")
    return parser
