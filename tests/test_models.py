"""Tests for model accuracy on held-out sample data and model behavior on edge-case or synthetic data."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from funnelworks import DEFAULT_CALENDAR, Business, Funnel
from funnelworks.config import days_between
from funnelworks.models.cancellations import cancellation_risk
from funnelworks.models.forecast import bookings_forecast, forecast_orders
from funnelworks.models.media_mix import (
    optimize_budget_split,
    fit_response_curves,
    media_mix_budget,
    plan_budget,
)
from funnelworks.models.new_devices import (
    booking_propensity,
    device_value_forecast,
    summarize_early_activity,
)
from funnelworks.models.regression import encode_category
from funnelworks.models.segments import SEGMENT_FEATURES, device_segments
from funnelworks.models.suggestions import (
    learn_keywords,
    suggest_sources,
    tracker_source_suggestions,
)
from funnelworks.sources.literals import create_small_df
from funnelworks.sources.schemas import APP_EVENTS, INSTALLS
from funnelworks.terms import BOOKING_EVENT, DEVICE
from tests.building import event, install, write_tables
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_propensity_ranks_holdout_devices_and_is_calibrated(spark, sample_dir):
    scored_pdf = booking_propensity(spark, sample_dir("sf0.1")).toArrow().to_pandas()
    assert roc_auc(scored_pdf.booked, scored_pdf.probability) >= 0.6
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.booked.mean(), abs=0.05
    )


def test_propensity_scores_every_device_in_scoring_period(spark, awkward_dir):
    query = """SELECT appmetrica_device_id,
                       coalesce(bool_or(is_valid AND epoch(event_datetime - install_datetime) > 86400
                                        AND epoch(event_datetime - install_datetime) <= 14 * 86400), false)
                FROM first_touch_installs i LEFT JOIN booking_events USING (appmetrica_device_id)
                WHERE i.date BETWEEN '2023-01-15' AND '2023-02-14' GROUP BY ALL"""
    rows = collect_rows(booking_propensity(spark, awkward_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        fetch_sql_rows(awkward_dir, query, "first_touch_installs", "booking_events"),
    )
    assert rows and all(0 <= row[2] <= 1 for row in rows)


def test_device_features_use_only_events_in_observation_window(spark):
    installs = [
        install(name, "2022-11-01 10:00", "unknown") for name in ("seen", "silent")
    ]
    devices_df = create_small_df(spark, installs, INSTALLS.ddl)
    timestamps = ("2022-11-01 10:00", "2022-11-02 10:00", "2022-11-02 10:00:00.5")
    events_df = create_small_df(
        spark, [event("seen", ts, "search") for ts in timestamps], APP_EVENTS.ddl
    )
    activity_df = summarize_early_activity(devices_df, events_df, 1, Business()).select(
        DEVICE, "searches", "later_events", "last_seen"
    )
    assert_same_rows(activity_df, [("seen", 2, 1, 1.0), ("silent", 0, 0, 0.0)])


def test_value_forecast_identifies_high_value_devices(spark, sample_dir):
    scored_pdf = (
        device_value_forecast(spark, sample_dir("sf0.1"))
        .toArrow()
        .to_pandas()
        .astype({"actual": float})
    )
    assert (
        scored_pdf.nlargest(len(scored_pdf) // 5, "predicted").actual.mean()
        >= 1.5 * scored_pdf.actual.mean()
    )
    assert scored_pdf.predicted.sum() == pytest.approx(scored_pdf.actual.sum(), rel=0.5)


def test_cancellation_risk_ranks_holdout_orders_and_is_calibrated(spark, sample_dir):
    labeled_pdf = (
        cancellation_risk(spark, sample_dir("sf0.1")).dropna().toArrow().to_pandas()
    )
    assert roc_auc(labeled_pdf.cancelled, labeled_pdf.probability) >= 0.62
    assert labeled_pdf.probability.mean() == pytest.approx(
        labeled_pdf.cancelled.mean(), abs=0.05
    )


def test_segments_form_compact_kmeans_clusters(spark, sample_dir):
    devices_pdf = device_segments(spark, sample_dir("sf0.01")).toArrow().to_pandas()
    points = np.log1p(devices_pdf[list(SEGMENT_FEATURES)])
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(devices_pdf.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == devices_pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(devices_pdf)), devices_pdf.segment].sum()
        <= 0.5 * (points.to_numpy() ** 2).sum()
    )


def test_segment_features_match_reference_sql(spark, awkward_dir):
    query = f"""SELECT appmetrica_device_id, count(*), count(DISTINCT event_datetime::DATE),
                        count(*) FILTER (event_name = '{BOOKING_EVENT}'), DATE '2023-02-28' - max(event_datetime::DATE)
                 FROM distinct_events WHERE appmetrica_device_id IS NOT NULL AND event_datetime < '2023-03-01'
                 GROUP BY ALL"""
    features_df = device_segments(spark, awkward_dir).drop("segment")
    assert_same_rows(features_df, fetch_sql_rows(awkward_dir, query, "distinct_events"))


@pytest.mark.parametrize(
    ("last_day", "segments"), [("2022-11-01", [0, 0, 0]), ("2023-02-01", [1, 1, 0])]
)
def test_segmentation_handles_fewer_points_than_clusters(
    spark, tmp_path, last_day, segments
):
    events = [
        event("a", "2022-11-01", "search"),
        event("b", "2022-11-01", None),
        event("c", last_day, "search"),
    ]
    devices = device_segments(
        spark, write_tables(tmp_path, app_events=events)
    ).collect()
    assert [row.segment for row in sorted(devices)] == segments


def get_daily_orders(data_dir: str) -> dict[tuple, int]:
    query = """SELECT origin, sphere, date, count(*)
                FROM credited_orders SEMI JOIN venue_spheres USING (sphere) GROUP BY ALL"""
    return {
        row[:3]: row[3] for row in fetch_sql_rows(data_dir, query, "credited_orders")
    }


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark):
    start = date(2022, 10, 31)
    cutoff = date(2022, 12, 25)
    end = date(2023, 1, 1)
    history = [
        ("app", "halls", day)
        for day in days_between(start, cutoff)
        for _ in range(day.weekday() + 1)
    ]
    future = [("app", sphere, end) for sphere in ("halls", "new")] * 50
    order_dfs = [
        create_small_df(
            spark, history + extra, "origin string, sphere string, date date"
        )
        for extra in ([], future)
    ]
    forecast_dfs = [
        forecast_orders(df, start, cutoff, end).drop("actual") for df in order_dfs
    ]
    expected = [
        ("app", "halls", day, day.weekday() + 1.0)
        for day in days_between(cutoff, end)[1:]
    ]
    assert_same_rows(forecast_dfs[0], expected)
    assert_same_rows(*forecast_dfs)


def test_one_hot_encoding_covers_every_value_of_high_cardinality_column(spark):
    df = spark.range(500).selectExpr("string(id % 100) AS value")
    indicators = encode_category(df, df["value"])
    assert {sum(row) for row in df.select(*indicators).collect()} == {1}


def test_media_mix_recovers_simulated_response_curve(spark):
    rng = random.Random(0)
    adstock = 0.0
    incremental_orders = 0.0
    spend, orders = [], []
    for day in days_between(date(2022, 9, 1), DEFAULT_CALENDAR.last_day):
        cost = rng.choice([0.0, 500.0, 1000.0, 2500.0])
        demand = rng.randrange(50, 150)
        adstock = 0.6 * adstock + 0.4 * cost
        spend += [(day, "effective", cost), (day, "useless", rng.uniform(0, 2000))]
        if day >= DEFAULT_CALENDAR.report_start:
            effect = 300 * adstock / (adstock + 1000)
            incremental_orders += effect
            orders += [
                (day, "effective", round(demand / 2 + effect)),
                (day, "useless", demand),
                (day, None, demand),
            ]
    curves_df = fit_response_curves(
        create_small_df(spark, spend, "date date, source string, cost double"),
        create_small_df(
            spark,
            [row[:2] for row in orders for _ in range(row[2])],
            "date date, source string",
        ),
        ["effective", "useless", "unused"],
        DEFAULT_CALENDAR,
    )
    effective, ineffective = sorted(curves_df.collect())
    assert effective.carry_over == 0.6
    assert (effective.half_saturation, effective.added_orders) == pytest.approx(
        (1000, incremental_orders), rel=0.15
    )
    assert (
        effective.is_shown
        and 0.8 * incremental_orders
        < effective.added_low
        < effective.added_high
        < 1.2 * incremental_orders
    )
    assert ineffective.added_orders == pytest.approx(0, abs=1)


def test_permuted_spend_yields_no_incremental_orders_or_budget_change(
    spark, sample_dir
):
    funnel = Funnel.open(spark, sample_dir("sf0.1"))
    days = days_between(date(2022, 9, 1), DEFAULT_CALENDAR.last_day)
    date_map_df = create_small_df(
        spark,
        list(zip(days, random.Random(0).sample(days, len(days)))),
        "date date, swapped date",
    )
    permuted_df = funnel.spend.join(date_map_df, "date").selectExpr(
        "swapped AS date", "source", "cost"
    )
    sources = ["yandex", "mytarget", "vk_ads", "tg_ads"]
    curves_df = fit_response_curves(
        permuted_df, funnel.order_credits, sources, DEFAULT_CALENDAR
    )
    plan_df = plan_budget(curves_df, days=31).selectExpr(
        "added_orders", "proposed_budget = current_budget"
    )
    assert collect_rows(plan_df) == [(0, True)] * 4


def test_budget_split_is_optimal_within_bounds():
    current = np.array([100.0, 300.0, 50.0])
    max_effect = np.array([40.0, 50.0, 0.0])
    half_saturation = np.array([150.0, 400.0, 50.0])
    split = optimize_budget_split(current, max_effect, half_saturation)
    candidates = [
        np.array([first, 425 - first, 25]) for first in np.linspace(50, 200, 301)
    ]
    assert split.sum() == pytest.approx(current.sum())
    assert split == pytest.approx(
        max(candidates, key=lambda x: (max_effect * x / (x + half_saturation)).sum()),
        abs=0.5,
    )


def test_suggestions_recover_source_of_misspelled_names(spark):
    # The names and the typos in the held-out set are synthetic.
    rng = random.Random(0)
    stems = {
        "tg_ads": "telegram",
        "mytarget": "MyTarget",
        "yandex": "Директ",
        "affiliate_site": "affiliate",
    }

    def make_name(stem: str) -> str:
        return f"{stem}_{rng.choice(['drums', 'dance', 'photo'])}{rng.randrange(10**6)}_android"

    def add_typo(word: str) -> str:
        index = rng.randrange(1, len(word) - 1)
        head = word[:index]
        letter = word[index]
        tail = word[index + 1 :]
        typos = [
            tail,
            f"x{tail}",
            f"{letter}x{tail}",
            f"-{letter}{tail}",
            tail[0] + letter + tail[1:],
        ]
        return head + rng.choice(typos)

    train_rows = [
        (make_name(stem), source) for source, stem in stems.items() for _ in range(30)
    ]
    holdout_rows = [
        (make_name(add_typo(stem)), source)
        for source, stem in stems.items()
        for _ in range(30)
    ]
    holdout_rows += [
        (make_name(stem), None) for stem in ("radio", "flyer", "", "🎸", "x" * 5000)
    ]
    keywords = learn_keywords(
        create_small_df(spark, train_rows, "name string, source string")
    )
    suggestions_df = suggest_sources(
        create_small_df(spark, holdout_rows, "name string, truth string"), keywords
    )
    assert_same_rows(suggestions_df.select("name", "suggested_source"), holdout_rows)


def test_keyword_shared_by_two_sources_contributes_to_both_scores(spark):
    train_rows = [(f"telegram_cpm_{number}", "tg_ads") for number in range(11)]
    train_rows += [(f"telegram_posev_{number}", "tg_posev") for number in range(9)]
    train_rows += [(f"banner_{number}", "mytarget") for number in range(80)]
    keywords = learn_keywords(
        create_small_df(spark, train_rows, "name string, source string")
    )
    suggestions_df = suggest_sources(
        create_small_df(spark, [("telegam_1",), ("posev_1_telegam",)], "name string"),
        keywords,
    )
    expected = [
        ("telegam_1", "tg_ads", 0.4675, "telegram"),
        ("posev_1_telegam", "tg_posev", 1.0, "posev"),
    ]
    assert_same_rows(suggestions_df, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suggestions_for_unmapped_names_in_sample_data(spark, sample_dir, scale):
    rows = tracker_source_suggestions(spark, sample_dir(scale)).collect()
    unmapped_query = (
        "SELECT kind, name, row_count FROM source_name_audit WHERE finding = 'unmapped'"
    )
    assert_same_rows(
        [row[:3] for row in rows],
        fetch_sql_rows(sample_dir(scale), unmapped_query, "source_name_audit"),
    )
    expected = {
        "telegam": "tg_ads",
        "my_target": "mytarget",
        "Яндекс Директ": "yandex",
        "tg-ads": "tg_ads",
    }
    for stem, source in {
        **expected,
        "invite": None,
        "radio": None,
        "flyer": None,
        "newsletter": None,
    }.items():
        assert {row.suggested_source for row in rows if row.name.startswith(stem)} == {
            source
        }
