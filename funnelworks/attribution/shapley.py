"""Shapley value attribution, with channels as the players.

A coalition's value is the conversion rate of the journeys that use only its channels. Spark aggregates
all journeys into counts per channel set. Exact Shapley values require evaluating every coalition, and
their number doubles with each additional channel, so the coalitions are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.attribution.journeys import journey_touches
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import sums
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.shipping import ship_package
from funnelworks.terms import DEVICE

# A task evaluates all subsets of this many channels as one chunk, for a fixed subset of the remaining channels.
CHANNELS_AT_ONCE = 18


def count_channel_sets(touches: DataFrame) -> DataFrame:
    """Count journeys and conversions per distinct set of `channels`."""
    return (
        touches.groupBy(DEVICE, "converted")
        .agg(F.sort_array(F.collect_set("channel")).alias("channels"))
        .groupBy("channels")
        .agg(
            F.count("*").alias("journeys"), F.count_if("converted").alias("conversions")
        )
    )


def shapley_values(set_counts: DataFrame) -> DataFrame:
    """Return the journey count, conversion count and Shapley value of each observed channel."""
    rows = set_counts.collect()
    players = sorted({channel for row in rows for channel in row.channels})
    set_masks = np.array(
        [sum(1 << players.index(channel) for channel in row.channels) for row in rows],
        np.int64,
    )
    counts = np.array(
        [(row.journeys, row.conversions) for row in rows], np.int64
    ).reshape(-1, 2)
    num_low_bits = min(len(players), CHANNELS_AT_ONCE)

    def compute_partial_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for high_mask in batch["id"].to_pylist():
                values = _partial_shapley_values(
                    set_masks, counts, len(players), num_low_bits, high_mask
                )
                yield pa.record_batch(
                    {"channel": pa.array(players, pa.string()), "shapley_value": values}
                )

    spark = set_counts.sparkSession
    num_chunks = 1 << len(players) - num_low_bits
    ship_package(spark)
    high_masks = spark.range(
        num_chunks, numPartitions=min(num_chunks, spark.sparkContext.defaultParallelism)
    )
    partial_values = high_masks.mapInArrow(
        compute_partial_values, "channel string, shapley_value double"
    )
    channel_counts = set_counts.select(
        F.explode("channels").alias("channel"), "journeys", "conversions"
    )
    combined = channel_counts.unionByName(partial_values, allowMissingColumns=True)
    return combined.groupBy("channel").agg(
        *sums("journeys", "conversions", "shapley_value")
    )


def _partial_shapley_values(
    set_masks: np.ndarray,
    counts: np.ndarray,
    num_players: int,
    num_low_bits: int,
    high_mask: int,
) -> np.ndarray:
    """Compute partial Shapley values over the coalitions whose bits above `num_low_bits` equal `high_mask`."""
    coalition_counts = np.zeros((1 << num_low_bits, 2), np.int64)
    is_high_subset = (set_masks >> num_low_bits) & ~high_mask == 0
    np.add.at(
        coalition_counts,
        set_masks[is_high_subset] % (1 << num_low_bits),
        counts[is_high_subset],
    )
    # A coalition includes the journeys of all its subsets, so compute the sum over subsets one player at a time.
    for player in range(num_low_bits):
        halves = coalition_counts.reshape(-1, 2, 1 << player, 2)
        halves[:, 1] += halves[:, 0]
    conversion_rates = coalition_counts[:, 1] / np.maximum(coalition_counts[:, 0], 1)
    coalitions = (high_mask << num_low_bits) + np.arange(1 << num_low_bits)

    # Shapley weights: the fraction of permutations in which a player directly follows a given coalition of each size.
    weights = np.array(
        [
            0,
            *(
                1 / (num_players * comb(num_players - 1, size))
                for size in range(num_players)
            ),
            0,
        ]
    )
    member_terms = conversion_rates * weights[np.bitwise_count(coalitions)]
    nonmember_terms = conversion_rates * weights[np.bitwise_count(coalitions) + 1]
    return np.array(
        [
            np.where(coalitions >> player & 1, member_terms, -nonmember_terms).sum()
            for player in range(num_players)
        ]
    )


def shapley_attribution(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each channel's average marginal contribution to the conversion rate across all coalitions."""
    touches = journey_touches(Funnel.open(spark, data_dir, calendar))
    return shapley_values(materialize(count_channel_sets(touches), "channel-sets"))
