"""Tests for the attribution models, using brute-force references and hand-computed expected results."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise
from math import factorial

import pytest

from funnelworks.attribution.identity import device_identity_clusters
from funnelworks.attribution.markov import markov_attribution
from funnelworks.attribution.shapley import shapley_attribution
from funnelworks.attribution.touches import (
    last_touch_attribution,
    multi_touch_attribution,
)
from tests.building import ROOMS, booking, install, write_tables
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def journeys(awkward_dir) -> list[tuple[list[str], bool]]:
    return fetch_sql_rows(
        awkward_dir, "SELECT path, converted FROM device_journeys", "device_journeys"
    )


def test_markov_attribution_matches_iterative_reference(spark, awkward_dir, journeys):
    transition_counts = defaultdict(Counter)
    for path, converted in journeys:
        for state, next_state in pairwise(
            ["start", *path, "conversion" if converted else "loss"]
        ):
            transition_counts[state][next_state] += 1

    def compute_conversion_prob(removed_channel: str | None) -> float:
        state_probs, conversion_prob = {"start": 1.0}, 0.0
        while sum(state_probs.values()) > 1e-15:
            next_probs = Counter()
            for state, prob in state_probs.items():
                for next_state, count in transition_counts[state].items():
                    next_probs[next_state] += (
                        prob * count / transition_counts[state].total()
                    )
            conversion_prob += next_probs["conversion"]
            state_probs = {
                state: prob
                for state, prob in next_probs.items()
                if state not in ("conversion", "loss", removed_channel)
            }
        return conversion_prob

    channels = {channel for path, _ in journeys for channel in path}
    removal_effects = {
        channel: 1 - compute_conversion_prob(channel) / compute_conversion_prob(None)
        for channel in channels
    }
    conversions = sum(converted for _, converted in journeys)
    expected = [
        (channel, effect, conversions * effect / sum(removal_effects.values()))
        for channel, effect in removal_effects.items()
    ]
    assert_same_rows(markov_attribution(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "at_once", [2, 18], ids=["sets shared among tasks", "all sets in one task"]
)
def test_shapley_attribution_matches_brute_force(
    spark, awkward_dir, journeys, monkeypatch, at_once
):
    monkeypatch.setattr("funnelworks.attribution.shapley.CHANNELS_AT_ONCE", at_once)
    channels = frozenset(channel for path, _ in journeys for channel in path)

    @cache
    def compute_coalition_value(coalition: frozenset) -> float:
        covered_outcomes = [
            converted for path, converted in journeys if coalition.issuperset(path)
        ]
        return (
            sum(covered_outcomes) / len(covered_outcomes) if covered_outcomes else 0.0
        )

    expected = []
    for channel in channels:
        weighted_sum = sum(
            factorial(size)
            * factorial(len(channels) - size - 1)
            * (
                compute_coalition_value(coalition | {channel})
                - compute_coalition_value(coalition)
            )
            for size in range(len(channels))
            for coalition in map(frozenset, combinations(channels - {channel}, size))
        )
        outcomes = [converted for path, converted in journeys if channel in path]
        expected.append(
            (
                channel,
                len(outcomes),
                sum(outcomes),
                weighted_sum / factorial(len(channels)),
            )
        )
    assert_same_rows(shapley_attribution(spark, awkward_dir), expected)


def test_shapley_attribution_excludes_unused_channels(spark, tmp_path):
    rules = [
        (rule_id, "install", f"link{rule_id}", None, None, False, f"source{rule_id}")
        for rule_id in range(30)
    ]
    device_links = [("a", 0), ("b", 1), ("c", 0), ("c", 29)]
    data_dir = write_tables(
        tmp_path,
        source_rules=rules,
        installs=[
            install(device, "2022-11-01 10:00", f"link{rule_id}")
            for device, rule_id in device_links
        ],
        app_events=[booking("a", "2022-11-02 10:00", ROOMS, "100000000001")],
    )
    # Coalition values: 1 for source0 alone, 1/2 with one other source, 1/3 with both, and 0 without source0.
    expected = [
        ("source0", 2, 1, 11 / 18),
        ("source1", 1, 0, -5 / 36),
        ("source29", 1, 0, -5 / 36),
    ]
    assert_same_rows(shapley_attribution(spark, data_dir), expected)


def test_assigns_no_credit_without_conversions(spark, tmp_path):
    data_dir = write_tables(tmp_path, installs=[install("a", "2022-11-01", None)])
    assert collect_rows(markov_attribution(spark, data_dir)) == [("other", None, None)]
    assert collect_rows(shapley_attribution(spark, data_dir)) == [("other", 1, 0, 0.0)]


@pytest.mark.parametrize(
    "year", [2022, 2400], ids=["this year", "a clock centuries off"]
)
def test_multi_touch_splits_order_credit_across_prior_installs(spark, tmp_path, year):
    data_dir = write_tables(
        tmp_path,
        installs=[
            install("d", f"{year}-11-{1 + 7 * week:02d}", source)
            for week, source in enumerate("abcd")
        ],
        app_events=[booking("d", f"{year}-11-15", ROOMS, "100000000001")],
    )
    assert_same_rows(
        multi_touch_attribution(spark, data_dir),
        [
            ("a", 1, 1 / 3, 0.4, 1 / 7),
            ("b", 1, 1 / 3, 0.2, 2 / 7),
            ("c", 1, 1 / 3, 0.4, 4 / 7),
        ],
    )


def test_last_touch_uses_inclusive_30_day_lookback_window(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        installs=[
            install("d", "2022-06-01", "first"),
            *(install("d", "2022-11-01", source) for source in "ba"),
        ],
        app_events=[
            booking("d", "2022-11-01 00:00:00", ROOMS, "100000000001"),
            booking("d", "2022-12-01 00:00:00", ROOMS, "100000000002"),
            booking("d", "2022-12-01 00:00:01", ROOMS, "100000000003"),
        ],
    )
    assert_same_rows(
        last_touch_attribution(spark, data_dir).select(
            "id", "last_source", "first_source", "is_changed"
        ),
        [
            ("100000000001", "a", "first", True),
            ("100000000002", "a", "first", True),
            ("100000000003", None, "first", False),
        ],
    )


def test_identity_clusters_link_devices_by_order_id_ignoring_placeholder(
    spark, tmp_path
):
    device_orders = [
        ("9", 1),
        ("10", 1),
        ("10", 2),
        ("11", 2),
        ("11", 0),
        ("alone", 0),
        (None, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        app_events=[
            booking(device, "2022-11-01", ROOMS, f"{order_id:012d}")
            for device, order_id in device_orders
        ],
        installs=[
            install("11", "2022-02-01", "earliest"),
            install("10", "2022-03-01", "later"),
        ],
    )
    assert_same_rows(
        device_identity_clusters(spark, data_dir),
        [
            *((device, "10", 3, "earliest") for device in ("9", "10", "11")),
            ("alone", "alone", 1, None),
        ],
    )
