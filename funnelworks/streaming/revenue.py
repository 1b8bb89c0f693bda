"""Streaming order counts, revenue and commission."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.jobs.quarantine import append_rejected_rows
from funnelworks.operators.differences import compute_net_sums
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans import crm
from funnelworks.scratch import materialize
from funnelworks.shipping import ship_package
from funnelworks.sources.schemas import CRM_ORDERS
from funnelworks.sources.store import Transaction, Snapshot
from funnelworks.sources.validation import get_rejected_rows
from funnelworks.streaming.job import STATE_SETTINGS, StreamJob

REVENUE = "revenue"
SPHERE_DAY_KEY = ("date", "sphere")


class OrderRevenue(StreamJob):
    """Keeps each order's distinct records in streaming state and updates the totals when a newer record arrives.

    A batch reads only the totals and the state of its own orders, so reads do not grow with the total order count.
    """

    feeds = (CRM_ORDERS,)
    output_mode = "update"
    # An executor's partitions share one memory budget. Snapshotting after each batch flushes their writes to disk.
    state_settings = STATE_SETTINGS | {
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
    }

    def stream(self) -> DataFrame:
        """Emit the previous (`lost`) and new (`gained`) record of each changed order, plus each `rejected` row."""
        ship_package(self.store.spark)
        records = self.funnel.crm_records.filter(F.col("id").isNotNull())
        # An aggregation emits only its new value, so tag each record with its batch timestamp to recover the previous
        # value. In a stream, this timestamp is the same for all rows of a batch, even when the batch is replayed.
        batch_time = F.current_timestamp()
        orders = (
            records.mapInArrow(_keep_latest_per_order, records.schema)
            .dropDuplicates(["id", *crm.RECENCY_ORDER])
            .select(
                "id",
                F.struct(*crm.RECENCY_ORDER, "sphere", "comission").alias("record"),
                batch_time.alias("batch"),
            )
            .groupBy("id")
            .agg(F.collect_list(F.struct("record", "batch")).alias("arrivals"))
        )
        prior_arrivals = F.filter(
            "arrivals", lambda arrival: arrival["batch"] != batch_time
        )
        changes = orders.select(
            F.array_max(prior_arrivals)["record"].alias("lost"),
            F.array_max("arrivals")["record"].alias("gained"),
        ).filter("lost IS DISTINCT FROM gained")
        rejected = get_rejected_rows(self.funnel.tables[CRM_ORDERS], CRM_ORDERS)
        return union_by_name(changes, rejected.select(F.struct("*").alias("rejected")))

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        batch = materialize(batch, "order-changes")
        retracted, added, rejected = (
            batch.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in batch.columns
        )
        existing = [txn.read(REVENUE)] if txn.has(REVENUE) else []
        totals = compute_net_sums(
            SPHERE_DAY_KEY,
            union_by_name(self._totals(added), *existing),
            self._totals(retracted),
        )
        txn.replace(REVENUE, totals.filter(F.col("orders") > 0))
        append_rejected_rows(txn, rejected)

    @staticmethod
    def result(store: Snapshot) -> DataFrame:
        return store.read(REVENUE)

    def _totals(self, order_states: DataFrame) -> DataFrame:
        aggregates = crm.build_state_aggregates(self.funnel.business)
        return order_states.groupBy(*SPHERE_DAY_KEY).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )


def _keep_latest_per_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest record per order in each Arrow batch.

    This runs before the shuffle so that a hot key, such as a placeholder ID, cannot overload its task or state.
    """
    for batch in batches:
        # Arrow sorts nulls last, so non-null values take precedence.
        newest_first = batch.sort_by(
            [(column, "descending") for column in crm.RECENCY_ORDER]
        )
        yield newest_first.take(pc.index_in(batch["id"].unique(), newest_first["id"]))


def stream_order_revenue(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return orders, revenue and commission per day and venue category, using each order's latest CRM record."""
    return OrderRevenue.replay(spark, data_dir, calendar, store_dir)
