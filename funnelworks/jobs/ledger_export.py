"""Export the cleaned CRM ledger sorted by date, with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.operators.sorting import sort_and_number
from funnelworks.plans.crm import LEDGER_KEY
from funnelworks.plans.funnel import Funnel
from funnelworks.sources.store import Store

LEDGER = "ledger"


def crm_orders_by_date(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Export the CRM ledger so that reading its files in name order yields rows sorted by date."""
    ledger_df = Funnel.open(spark, data_dir, calendar).crm_ledger
    store = Store.at(spark, store_dir)
    with store.commit() as txn:
        # Sort by the full key so that a high-volume date can span multiple files.
        txn.replace(
            LEDGER, sort_and_number(ledger_df, ["keydate", *LEDGER_KEY], "line_number")
        )
    return store.read(LEDGER)
