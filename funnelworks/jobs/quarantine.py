"""Track the rows rejected by report runs in a quarantine table, so that they can be corrected upstream.

The table has one row per source table and distinct malformed row, with the original values plus:

    reason       the malformed columns
    first_run    the run day on which the row was first seen
    copies       the number of occurrences in the source table when the row was last seen
    cleared_run  the run day on which the row was no longer found; null while it is still present
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.sources.schemas import RAW_TABLES, TableSpec
from funnelworks.sources.store import Transaction
from funnelworks.sources.validation import quarantine

QUARANTINE = "quarantine"


def record_rejected_rows(
    funnel: Funnel,
    txn: Transaction,
    day_filters: Mapping[TableSpec, Column] | None = None,
) -> None:
    """Update the quarantine table from the funnel's input tables as of its run day.

    `copies` is recomputed rather than incremented, so reruns are idempotent. For a table in `day_filters`, the funnel
    contains only the dates matching its filter, and quarantined rows for other dates are left unchanged.
    """
    rejected_df = quarantine({spec: funnel.tables[spec] for spec in RAW_TABLES})
    run_day = F.lit(funnel.calendar.run_day)
    key_columns = [*rejected_df.drop("reason").columns, "reason"]
    null_columns = {
        "copies": F.lit(None).cast("bigint"),
        "cleared_run": F.lit(None).cast("date"),
    }
    occurrences_df = rejected_df.withColumns(
        {"is_present": F.lit(True), "first_run": run_day, **null_columns}
    )
    if txn.has(QUARANTINE):
        occurrences_df = union_by_name(occurrences_df, txn.read(QUARANTINE))

    cleared_run = run_day
    for spec, day_filter in (day_filters or {}).items():
        cleared_run = F.when(
            (F.col("table_name") != spec.name) | day_filter, cleared_run
        )
    current_count = F.count("is_present")
    quarantine_df = occurrences_df.groupBy(*key_columns).agg(
        F.min("first_run").alias("first_run"),
        F.when(current_count > 0, current_count)
        .otherwise(F.max("copies"))
        .alias("copies"),
        F.when(current_count == 0, F.coalesce(F.min("cleared_run"), cleared_run)).alias(
            "cleared_run"
        ),
    )
    txn.replace(QUARANTINE, quarantine_df)


def append_rejected_rows(txn: Transaction, rejected_df: DataFrame) -> None:
    """Append a stream's rejected rows to the quarantine table, compacting it when needed.

    A stream processes each row once, so there is no need to track rows across runs.
    """
    txn.append(QUARANTINE, rejected_df)
    if txn.is_crowded(QUARANTINE):
        txn.compact(QUARANTINE)
