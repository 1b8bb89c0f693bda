"""Block publication of the report until every feed has delivered data for the last complete day.

In the report, a missing export is indistinguishable from a day with no cost or orders. Before publishing, each raw
table's row count for that day is therefore compared with its average for the same weekday in previous weeks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import functions as F

from funnelworks.jobs.refresh import refresh_report
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.sources.literals import create_small_df
from funnelworks.sources.schemas import RAW_TABLES, InputError
from funnelworks.sources.store import Store

FEED_CHECKS = "feed_checks"
CHECK_COLUMNS = "run_day date, attempt int, table_name string, row_count bigint, usual double, passed boolean"

MIN_VOLUME_RATIO = 0.25
BASELINE_WEEKS = 4


class FeedCheck(NamedTuple):
    """A table's valid row count for the last complete day, and its baseline (`usual`) for that weekday."""

    table_name: str
    row_count: int
    usual: float
    passed: bool


class ReportBlockedError(InputError):
    """Raised when feed checks block publication of the report. `failed` lists the failing checks."""

    def __init__(self, failed_checks: list[FeedCheck]) -> None:
        messages = (
            f"{check.table_name} has {check.row_count} rows, usually {check.usual:g}"
            for check in failed_checks
        )
        super().__init__(f"the report is held: {'; '.join(messages)}")
        self.failed = failed_checks


def check_feeds(
    funnel: Funnel, least_share: float = MIN_VOLUME_RATIO
) -> list[FeedCheck]:
    """Check that each feed has at least `least_share` of its baseline row count.

    Empty days count toward the baseline, so an unused feed passes.
    """
    days = [
        funnel.calendar.last_day - timedelta(weeks=weeks_ago)
        for weeks_ago in range(BASELINE_WEEKS + 1)
    ]
    count_dfs = [
        funnel.usable(spec)
        .filter(spec.day().between(days[-1], days[0]))
        .agg(
            F.lit(spec.name),
            F.count_if(spec.day() == days[0]),
            F.count_if(spec.day().isin(days[1:])) / len(days[1:]),
        )
        .toDF("table_name", "row_count", "usual")
        for spec in RAW_TABLES
    ]
    return [
        FeedCheck(*row, passed=row.row_count >= least_share * row.usual)
        for row in union_by_name(*count_dfs).collect()
    ]


def release_report(
    funnel: Funnel,
    store: Store,
    least_share: float = MIN_VOLUME_RATIO,
    publish: Callable[[Funnel, Store], None] = refresh_report,
) -> None:
    """Check all feeds and record the results by attempt number, then publish or raise `ReportBlockedError`.

    A blocked run leaves the stored and delivered reports unchanged, and can be retried once the data has arrived.
    """
    checks = check_feeds(funnel, least_share)
    attempt = store.progress.get("release_attempts", 0) + 1
    with store.commit(release_attempts=attempt) as txn:
        rows = [(funnel.calendar.run_day, attempt, *check) for check in checks]
        txn.append(
            FEED_CHECKS, create_small_df(store.spark, rows, CHECK_COLUMNS).coalesce(1)
        )
        if txn.is_crowded(FEED_CHECKS):
            txn.compact(FEED_CHECKS)
    if failed_checks := [check for check in checks if not check.passed]:
        raise ReportBlockedError(failed_checks)
    publish(funnel, store)
