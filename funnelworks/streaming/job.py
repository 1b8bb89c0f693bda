"""Base class for streaming jobs, with exactly-once micro-batch commits to the store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelworks.config import Calendar, today
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import short_lived_scratch
from funnelworks.session import session_settings
from funnelworks.sources.feeds import replay_feeds
from funnelworks.sources.schemas import InputError, TableSpec
from funnelworks.sources.store import Transaction, Snapshot, Store
from funnelworks.sources.tables import Tables

Streams = Mapping[TableSpec, DataFrame]

REPLAY_BATCHES = 3

# No job drops late rows, so state never expires. Keep it on disk in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Consumes feeds and incrementally updates tables in a store.

    Each micro-batch is written in a single commit that also records its batch ID. After a restart,
    Spark replays the unfinished batch from the checkpoint inside the store, and the recorded ID
    prevents it from being applied twice.
    """

    feeds: ClassVar[tuple[TableSpec, ...]]
    output_mode: ClassVar[str] = "append"
    state_settings: ClassVar[Mapping[str, str]] = STATE_SETTINGS

    def __init__(
        self, streams: Streams, static_tables: Tables, store: Store, calendar: Calendar
    ) -> None:
        """`streams` maps each feed to a streaming DataFrame from any source; `static_tables` holds the other tables."""
        owner = store.progress.get("job", type(self).__name__)
        if owner != type(self).__name__:
            raise InputError(f"{store.path} belongs to the streaming job {owner}")
        self.funnel = Funnel(static_tables.replacing(streams), calendar)
        self.store = store
        self._running_since: date | None = None

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        """Write the changes from one micro-batch within the transaction."""

    @staticmethod
    @abstractmethod
    def result(store: Snapshot) -> DataFrame:
        """Return the job's output for the batches committed so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes"; without one, process available data and stop."""
        spark = self.store.spark
        self._running_since = today() if every else None
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/_checkpoint")
            .foreachBatch(self._commit_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        defaults = {
            key: value
            for key, value in self.state_settings.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, defaults):
            return writer.start()

    def calendar_now(self) -> Calendar:
        """Return the job's calendar. With a trigger interval, its run day advances at midnight UTC."""
        calendar = self.funnel.calendar
        if self._running_since is None:
            return calendar
        return replace(
            calendar, run_day=calendar.run_day + (today() - self._running_since)
        )

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        data_dir: str,
        calendar: Calendar,
        store_dir: str | None,
    ) -> DataFrame:
        """Replay stored tables through the job in several micro-batches and return its result."""
        store = Store.at(spark, store_dir)
        with short_lived_scratch():
            # Only a caller-provided store can be resumed, and resuming requires the same staged feed files.
            staging = Store.at(spark, f"{store_dir}/_feeds" if store_dir else None)
            streams = replay_feeds(data_dir, cls.feeds, staging, REPLAY_BATCHES)
            cls(
                streams, Tables.from_folder(spark, data_dir), store, calendar
            ).start().awaitTermination()
        return cls.result(store)

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id != self.store.progress.get("query_id", query_id):
            # A new checkpoint restarts batch IDs at 0, so its batches would be skipped as already committed.
            raise InputError(
                f"{self.store.path} has lost its checkpoint; start again on a new store"
            )
        if batch_id <= self.store.progress.get("batch", -1):
            # Already committed, but the batch must still execute so that Spark saves its streaming state.
            batch.write.format("noop").mode("append").save()
            return
        progress = {"job": type(self).__name__, "query_id": query_id, "batch": batch_id}
        with short_lived_scratch(), self.store.commit(**progress) as txn:
            self.apply(batch, txn)
