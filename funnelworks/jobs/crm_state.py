"""Maintain a stored table with each order's latest CRM state."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.plans import crm
from funnelworks.plans.funnel import Funnel
from funnelworks.sources.sorted_table import SortedTable
from funnelworks.sources.store import Store

# `ORDER_STATES.read(store)` returns one row per order; `read(store, ids)` skips most of the data for other orders.
ORDER_STATES = SortedTable("order_states", key="id", combine=crm.merge_states)


def merge_records(records_df: DataFrame, store: Store) -> None:
    """Upsert a batch of priced CRM records into the order state table in a single commit.

    The latest record for each order wins regardless of its batch, so batches can arrive out of order or be replayed.
    This also allows merge-on-read: a batch is appended without reading the stored states, and they are merged when
    the table is read or compacted.
    """
    with store.commit() as txn:
        ORDER_STATES.add(txn, crm.get_current_state(records_df))


def crm_current_state(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert all CRM records into the state table in batches and return each order's latest state.

    Each batch covers a date range and is committed separately, which limits the work lost if a run is interrupted.
    """
    records_df = Funnel.open(spark, data_dir, calendar).crm_records
    store = Store.at(spark, store_dir)
    batch_interval = (calendar.run_day - calendar.report_start) / batches
    batch_end_dates = [
        calendar.report_start + batch_interval * i for i in range(1, batches)
    ]
    for lower_bound, upper_bound in pairwise(
        [calendar.lookback_start - timedelta(days=1), *batch_end_dates, date.max]
    ):
        merge_records(
            records_df.filter(
                (F.col("date") > lower_bound) & (F.col("date") <= upper_bound)
            ),
            store,
        )
    return ORDER_STATES.read(store)
