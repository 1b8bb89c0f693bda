"""As-of join: match each row to the latest event at or before its timestamp.

A range join would pair every row with every event of the same key, producing billions of pairs for a hot key.
Instead, rows and events are unioned into one timeline per key, and a running maximum forward-fills the latest event.
The timeline is bucketed by hour, so no key has to be sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.times import HOUR, seconds, time_bucket
from funnelworks.operators.picking import keep_first
from funnelworks.operators.running import greatest, with_running_aggregates
from funnelworks.operators.stacking import union_by_name
from funnelworks.scratch import materialize


def with_latest_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    within: int,
    name: str,
) -> DataFrame:
    """Add a struct column `name` with the latest event that has the same keys, 0 to `within` seconds before each row.

    Each input row appears once, and both bounds are inclusive. The struct holds the event's non-key columns and is null
    if no event matches; null keys and timestamps never match. Timestamp ties are broken by the remaining event columns
    in ascending order, nulls last.
    """
    payload_cols = [
        column for column in events.columns if column not in (*keys, event_time_col)
    ]
    valid_events = events.dropna(subset=[*keys, event_time_col])
    deduped_events = (
        keep_first(valid_events, [*keys, event_time_col], payload_cols)
        if payload_cols
        else valid_events.distinct()
    )
    event_structs = deduped_events.select(
        *keys,
        F.col(event_time_col).alias("_moment"),
        F.struct(event_time_col, *payload_cols).alias("_event"),
    )
    timeline = materialize(
        union_by_name(df.withColumn("_moment", F.col(row_time_col)), event_structs),
        "timeline",
    )

    is_input_row = F.isnull("_event")
    latest_event = F.col("_latest")
    return (
        with_running_aggregates(
            timeline,
            keys,
            time_bucket("_moment", HOUR),
            ["_moment", is_input_row],
            _latest=greatest("_event"),
        )
        .filter(is_input_row)
        .select(
            *df.columns,
            F.when(
                F.col(row_time_col) - latest_event[event_time_col] <= seconds(within),
                latest_event,
            ).alias(name),
        )
    )
