"""Removal-effect attribution using a first-order Markov chain of journeys.

Spark aggregates all journeys into transition counts. These have one row per pair of channels,
regardless of the number of devices, and the resulting chain is solved exactly on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from funnelworks.attribution.journeys import journey_touches
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.operators.picking import nulls_last_sort_key
from funnelworks.operators.running import greatest, with_running_aggregates
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.installs import INSTALL_ORDER, install_hour, install_order
from funnelworks.scratch import materialize
from funnelworks.sources.literals import create_small_df
from funnelworks.terms import DEVICE


def count_transitions(touches: DataFrame) -> DataFrame:
    """Count transitions from each `previous` channel (null for the start state) to each `channel`."""
    touch = nulls_last_sort_key(INSTALL_ORDER, ["channel"])
    transitions = with_running_aggregates(
        touches,
        [DEVICE],
        install_hour(),
        install_order(),
        include_current=False,
        before=greatest(touch),
    )
    return transitions.groupBy(
        F.col("before.channel").alias("previous"), "channel"
    ).agg(F.count("*").alias("steps"), F.count_if("converted").alias("converted_steps"))


def removal_effects(
    transition_counts: Sequence[Row],
) -> list[tuple[str, float | None, float | None]]:
    """Return each channel's removal effect (share of conversions lost without it) and attributed conversions."""
    channels = sorted({row.channel for row in transition_counts})
    channel_index = {channel: i for i, channel in enumerate(channels)}
    num_channels = len(channels)
    starts = np.zeros(num_channels)
    transitions = np.zeros((num_channels, num_channels))
    conversions = np.zeros(num_channels)
    for row in transition_counts:
        # Conversions at a channel are its inbound minus its outbound transitions in converted journeys.
        conversions[channel_index[row.channel]] += row.converted_steps
        if row.previous is None:
            starts[channel_index[row.channel]] += row.steps
        else:
            transitions[
                channel_index[row.previous], channel_index[row.channel]
            ] += row.steps
            conversions[channel_index[row.previous]] -= row.converted_steps
    if not conversions.any():
        return [(channel, None, None) for channel in channels]

    visits = starts + transitions.sum(axis=0)

    def compute_expected_conversions(channel_mask: np.ndarray) -> float:
        conversion_probs = np.linalg.solve(
            (np.diag(visits) - transitions)[np.ix_(channel_mask, channel_mask)],
            conversions[channel_mask],
        )
        return float(starts[channel_mask] @ conversion_probs)

    baseline = compute_expected_conversions(np.full(num_channels, True))
    effects = [
        1 - compute_expected_conversions(np.arange(num_channels) != removed) / baseline
        for removed in range(num_channels)
    ]
    credit_scale = float(conversions.sum()) / sum(effects)
    return [
        (channel, effect, effect * credit_scale)
        for channel, effect in zip(channels, effects)
    ]


def markov_attribution(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Attribute conversions to channels in proportion to their Markov chain removal effects."""
    touches = materialize(
        journey_touches(Funnel.open(spark, data_dir, calendar)), "touches"
    )
    effects = removal_effects(count_transitions(touches).collect())
    return create_small_df(
        spark, effects, "channel string, removal_effect double, credit double"
    )
