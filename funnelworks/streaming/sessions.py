"""Streaming sessionization of app events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.analytics.behaviour import SESSION_GAP_SECONDS
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.times import DAY, seconds, time_bucket
from funnelworks.operators.sessions import merge_sessions
from funnelworks.operators.skew import materialize_keys
from funnelworks.scratch import materialize
from funnelworks.sources.keyed import KeyedTable
from funnelworks.sources.schemas import APP_EVENTS
from funnelworks.sources.store import Transaction, Snapshot, get_partition_values
from funnelworks.streaming.job import StreamJob
from funnelworks.terms import DEVICE

# Sessions are partitioned by end date, in days since the Unix epoch.
SESSIONS = KeyedTable("sessions", key=(DEVICE, "day", "session_end"), split_by="day")
# A session that crosses several midnights can end long after a given event, so it goes to a sentinel
# partition that every batch reads.
LONG_SESSION_PARTITION = 2**31 - 1


class AppSessions(StreamJob):
    """Merges each batch into the stored sessions of its devices, reading only nearby partitions for late events.

    Spark's session windows require a watermark, which drops late events and withholds open sessions.
    Here a late event extends a stored session or merges two, and the superseded sessions are deleted.
    """

    feeds = (APP_EVENTS,)

    def stream(self) -> DataFrame:
        events = self.funnel.usable(APP_EVENTS).filter(F.col(DEVICE).isNotNull())
        return events.selectExpr(
            DEVICE,
            "event_datetime AS session_start",
            "event_datetime AS session_end",
            "1L AS event_rows",
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        if not txn.has(SESSIONS.name):
            SESSIONS.upsert(txn, _add_partition_day(_merge(batch)))
            return
        incoming = materialize(_merge(batch), "sessions")
        lower_bound = F.min(
            F.col("session_start") - seconds(SESSION_GAP_SECONDS)
        ).alias("since")
        devices = materialize_keys(
            incoming.groupBy(F.col(DEVICE).alias("device")).agg(lower_bound)
        )
        join_condition = (F.col(DEVICE) == F.col("device")) & (
            F.col("session_end") >= F.col("since")
        )
        existing = SESSIONS.read(
            txn, devices, join_condition, _get_candidate_partitions(incoming)
        )
        SESSIONS.swap(
            txn,
            before=existing,
            after=_add_partition_day(
                _merge(existing.drop("day").unionByName(incoming))
            ),
        )

    @staticmethod
    def result(store: Snapshot) -> DataFrame:
        return SESSIONS.read(store).drop("day")


def _merge(intervals: DataFrame) -> DataFrame:
    return merge_sessions(intervals, DEVICE, SESSION_GAP_SECONDS, ["event_rows"])


def _add_partition_day(sessions: DataFrame) -> DataFrame:
    start_day = time_bucket("session_start", DAY)
    end_day = time_bucket("session_end", DAY)
    return sessions.withColumn(
        "day",
        F.when(end_day - start_day > 1, LONG_SESSION_PARTITION).otherwise(end_day),
    )


def _get_candidate_partitions(sessions: DataFrame) -> list[int]:
    """Return the partitions that may hold stored sessions to merge with `sessions`.

    The range includes one extra day because a stored session may end the day after it starts.
    """
    gap = seconds(SESSION_GAP_SECONDS)
    start_day = time_bucket(F.col("session_start") - gap, DAY)
    end_day = time_bucket(F.col("session_end") + gap, DAY)
    return [
        LONG_SESSION_PARTITION,
        *get_partition_values(sessions, F.explode(F.sequence(start_day, end_day + 1))),
    ]


def stream_app_sessions(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each device's sessions from the event feed, including open sessions."""
    return AppSessions.replay(spark, data_dir, calendar, store_dir)
