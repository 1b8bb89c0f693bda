"""Export an incremental change feed of the orders attributed to each ad platform.

Each run writes its changes to `<folder>/feed/run_day=.../source=...` as plain Parquet for an uploader to consume. The
exported state is derived from these partitions alone, so there is no separate state that could get out of sync.

A run is staged in a draft directory and committed by writing a small marker file (the seal). The draft is then renamed
to the run's partition, which gets a `_READY` marker and is immutable from then on. On object stores a rename is a
non-atomic copy, so uploaders must wait for `_READY`, and every run first finishes moving the last committed draft.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.operators.differences import find_changed_rows
from funnelworks.operators.picking import keep_last
from funnelworks.operators.skew import cluster_for_write
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import create_scratch_dir, short_lived_scratch
from funnelworks.sources.folders import Folder
from funnelworks.sources.schemas import InputError
from funnelworks.terms import COMMISSION_TYPE

log = logging.getLogger(__name__)

ADD = "add"
RESTATE = "restate"
RETRACT = "retract"

CONVERSION_KEY = ("source", "id")
REPORTED_COLUMNS = {
    "date": "date",
    "status": "int",
    "total": "decimal(18,4)",
    "comission": COMMISSION_TYPE,
}
FEED_COLUMNS = {
    "run_day": "date",
    "source": "string",
    "id": "string",
    "action": "string",
    **REPORTED_COLUMNS,
}
RUN_PREFIX = "run_day="
SEAL_SUFFIX, READY_FILE = ".sealed", "_READY"


def paid_conversions(funnel: Funnel) -> DataFrame:
    """Return one row per non-cancelled order attributed to a paid source and dated before the run day."""
    is_not_cancelled = ~F.coalesce(funnel.business.is_cancelled(), F.lit(False))
    is_eligible = F.col("source").isin(*funnel.business.paid_sources) & (
        F.col("date") < funnel.calendar.run_day
    )
    return funnel.credited_orders.filter(is_eligible & is_not_cancelled).select(
        *CONVERSION_KEY, *REPORTED_COLUMNS
    )


def feed_rows(exported_df: DataFrame, conversions_df: DataFrame) -> DataFrame:
    """Return the change records from `exported_df` to `conversions_df`. Retractions carry the last exported values."""
    action = (
        F.when(F.isnull("_before"), ADD)
        .when(F.isnull("_after"), RETRACT)
        .otherwise(RESTATE)
    )
    changes_df = find_changed_rows(
        exported_df, conversions_df, CONVERSION_KEY
    ).withColumn("values", F.coalesce("_after", "_before"))
    return changes_df.select(*CONVERSION_KEY, action.alias("action"), "values.*")


class ConversionFeed:
    """A conversion feed stored under `folder`, which is created if missing. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._feed, self._drafts = (
            Folder(spark, folder).child(name) for name in ("feed", "drafts")
        )
        self._feed.make()

    def run_days(self) -> list[date]:
        """Return the dates of completed runs in order, including runs with no changes."""
        date_strings = [
            name.removeprefix(RUN_PREFIX)
            for name in self._feed.names()
            if name.startswith(RUN_PREFIX)
        ]
        return list(map(date.fromisoformat, date_strings))

    def rows(self) -> DataFrame:
        """Read the full history of exported change records."""
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in FEED_COLUMNS.items()
        )
        return (
            self._spark.read.schema(schema)
            .parquet(self._feed.path)
            .select(*FEED_COLUMNS)
        )

    def standing(self) -> DataFrame:
        """Return the platforms' current state: the latest record for each conversion, unless it is a retraction."""
        latest_df = keep_last(
            self.rows(), CONVERSION_KEY, ["run_day"], ["action", *REPORTED_COLUMNS]
        )
        return latest_df.filter(F.col("action") != RETRACT).select(
            *CONVERSION_KEY, *REPORTED_COLUMNS
        )

    def export(self, funnel: Funnel) -> None:
        """Export the changes up to the funnel's run day.

        A completed run day is skipped even if new rows have arrived; the next run picks them up. An interrupted run
        can be retried or left to the next run. Any other run day earlier than the latest one raises `InputError`.
        """
        self._hand_over()
        run_day = funnel.calendar.run_day
        completed_days = self.run_days()
        if run_day in completed_days:
            log.info("the run of %s has been exported already", run_day)
            return
        if completed_days and run_day < completed_days[-1]:
            raise InputError(
                f"the feed has reached {completed_days[-1]}, so it cannot take a run of {run_day}"
            )
        draft_name = f"{run_day}-{uuid.uuid4().hex[:8]}"
        with short_lived_scratch():
            changes_df = feed_rows(self.standing(), paid_conversions(funnel.afresh()))
            cluster_for_write(changes_df, "source").write.parquet(
                self._drafts.child(draft_name).path, partitionBy="source"
            )
        self._drafts.publish_text(f"{run_day}{SEAL_SUFFIX}", draft_name)
        self._hand_over()

    def _hand_over(self) -> None:
        """Move the last committed draft into the feed, resuming the move if it was interrupted."""
        if commit_marker := self._drafts.last_name(f"*{SEAL_SUFFIX}"):
            run_dir = self._feed.child(
                RUN_PREFIX + commit_marker.removesuffix(SEAL_SUFFIX)
            )
            if not run_dir.child(READY_FILE).exists():
                self._drafts.child(self._drafts.read_text(commit_marker)).finish_move(
                    run_dir
                )
                if not run_dir.exists():
                    raise InputError(
                        f"{run_dir.path} was exported but is gone, so what the platforms hold is unknown"
                    )
                run_dir.publish_text(READY_FILE, "")


def ad_conversion_feed(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    feed_dir: str | None = None,
    runs: int = 3,
) -> DataFrame:
    """Run monthly exports and return the orders added, restated and retracted for each ad platform.

    The last export uses the run day. Each earlier one runs on the first of a month, using the data as of that date.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    run_days = [calendar.run_day]
    for _ in range(runs - 1):
        run_days.insert(0, (run_days[0] - timedelta(days=1)).replace(day=1))
    feed = ConversionFeed(spark, feed_dir or create_scratch_dir(spark, "conversions"))
    for day in run_days[:-1]:
        if day > max(feed.run_days(), default=calendar.report_start):
            feed.export(funnel.as_of(day))
    feed.export(funnel)
    return feed.rows()
