"""Maintain the stored totals behind the incremental report, for both the daily refresh and the streaming job."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.jobs.publish import REPORT
from funnelworks.operators.differences import compute_net_sums
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.digests import TOTALS_KEY, build_funnel_from_totals
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.sources.store import Transaction

DIGEST = "digest"
TOTALS = "totals"

# Days and weeks are numbered from the Unix epoch. Stored tables are partitioned by week number.
EPOCH = date(1970, 1, 1)
DAYS_PER_WEEK = 7


def week_number(day: Column) -> Column:
    return F.floor(day / DAYS_PER_WEEK)


def week_numbers(days: Collection[int]) -> set[int]:
    return {day // DAYS_PER_WEEK for day in days}


def apply_total_deltas(
    funnel: Funnel,
    txn: Transaction,
    deltas_df: DataFrame,
    recounted_days: Mapping[str, list[int]] | None = None,
) -> None:
    """Add `deltas_df` to the stored totals, and overwrite the report partitions of changed or newly completed days.

    For a stage's `recounted_days`, the rows in `deltas_df` replace the stored totals instead of being added to them.
    Only the affected week partitions are read and written.
    """
    recounted_days = recounted_days or {}
    deltas_df, day = materialize(deltas_df, "moves"), F.unix_date("date")
    run_day = (funnel.calendar.run_day - EPOCH).days
    changed_days = {row[0] for row in deltas_df.select(day).distinct().collect()}.union(
        *recounted_days.values()
    )
    if txn.has(TOTALS):
        existing_df = txn.read(TOTALS, week_numbers(changed_days)).drop("week")
        for stage, stage_days in recounted_days.items():
            existing_df = existing_df.filter(
                ~((F.col("stage") == stage) & day.isin(stage_days))
            )
        deltas_df = union_by_name(deltas_df, existing_df)
    totals_df = compute_net_sums(TOTALS_KEY, deltas_df).filter(
        "coalesce(events, order_rows, 1) > 0"
    )
    txn.replace_partitions(
        TOTALS,
        totals_df.withColumn("week", week_number(day)),
        "week",
        week_numbers(changed_days),
    )

    report_days = {epoch_day for epoch_day in changed_days if epoch_day < run_day}
    report_days.update(range(*sorted([txn.progress.get("run_day", run_day), run_day])))
    report_df = build_funnel_from_totals(
        funnel,
        txn.read(TOTALS, week_numbers(report_days)).filter(day.isin(list(report_days))),
    ).report
    txn.replace_partitions(
        REPORT,
        report_df,
        "date",
        [EPOCH + timedelta(days=epoch_day) for epoch_day in report_days],
    )
    txn.progress["run_day"] = run_day
