"""Incrementally maintain the full funnel report from six streaming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.jobs.publish import REPORT
from funnelworks.jobs.quarantine import append_rejected_rows
from funnelworks.jobs.totals import DIGEST, apply_total_deltas
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans import digests
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import APP_EVENTS, RAW_TABLES
from funnelworks.sources.sorted_table import SortedTable
from funnelworks.sources.store import Transaction, Snapshot
from funnelworks.sources.validation import quarantine
from funnelworks.streaming.job import StreamJob

SORTED_DIGEST = SortedTable(DIGEST, key="key")


class FunnelReport(StreamJob):
    """Applies each batch's deltas to the stored totals and rewrites the report days whose totals changed.

    A late install or CRM record can affect any earlier day, which windowed state cannot handle.
    See `plans.digests` for how late-arriving rows are processed.
    """

    feeds = RAW_TABLES

    def stream(self) -> DataFrame:
        feeds = {spec: self.funnel.tables[spec] for spec in RAW_TABLES}
        feeds[APP_EVENTS] = feeds[APP_EVENTS].filter(self.funnel.business.is_booking())
        return union_by_name(
            *(
                df.withColumn("table_name", F.lit(spec.name))
                for spec, df in feeds.items()
            )
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        batch = materialize(batch, "feed-rows")
        raw_dfs = {
            spec: batch.filter(F.col("table_name") == spec.name).select(*spec.columns)
            for spec in RAW_TABLES
        }
        funnel = Funnel(
            self.funnel.tables.replacing(raw_dfs),
            self.calendar_now(),
            self.funnel.rules,
        )
        new_digest = materialize(digests.build_digest(funnel), "digest")
        deltas = digests.compute_booking_deltas(
            funnel, SORTED_DIGEST.read(txn) if txn.has(DIGEST) else None, new_digest
        )
        SORTED_DIGEST.add(txn, digests.index_digest(new_digest))
        append_rejected_rows(txn, quarantine(raw_dfs))
        apply_total_deltas(
            funnel, txn, union_by_name(deltas, digests.compute_daily_totals(funnel))
        )

    @staticmethod
    def result(store: Snapshot) -> DataFrame:
        return store.read(REPORT)


def stream_funnel_report(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the funnel report from six feeds that may advance in any order. Late rows correct the stored totals."""
    return FunnelReport.replay(spark, data_dir, calendar, store_dir)
