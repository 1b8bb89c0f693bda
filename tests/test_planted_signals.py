"""Test that the models recover known signals from synthetic data and generalize to later rows."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from funnelworks import DEFAULT_CALENDAR
from funnelworks.config import days_between
from funnelworks.models.cancellations import cancellation_risk
from funnelworks.models.link_rates import shrink_rates
from funnelworks.models.new_devices import booking_propensity, device_value_forecast
from funnelworks.models.nowcast import nowcast_recent_days
from funnelworks.sources.literals import create_small_df
from funnelworks.terms import DEVICE
from tests.building import (
    HALLS,
    ROOMS,
    booking,
    crm_record,
    event,
    install,
    write_tables,
)
from tests.comparing import assert_same_rows

BOOKING_PROBABILITY = {"keen": 0.6, "idle": 0.1}
CANCEL_PROBABILITY = {HALLS: 0.5, ROOMS: 0.1}


@pytest.fixture(scope="module")
def devices_dir(tmp_path_factory) -> str:
    """Write synthetic device data, including nulls and duplicates, and return its directory.

    Devices in the "keen" segment start a checkout on their install day. Every booking earns a commission of 124.
    """
    rng = random.Random(0)
    installs = [install(None, "2022-11-01", None), ("undated", None, None, None, None)]
    events = [
        event(None, "2022-11-01", None, None),
        ("undated", None, None, "checkout_start", None, None),
    ]
    crm_records = []
    for i in range(6000):
        segment = rng.choice(list(BOOKING_PROBABILITY))
        device_id = f"{segment} {i}"
        order_id = f"{10**11 + i}"
        day = DEFAULT_CALENDAR.report_start + timedelta(days=rng.randrange(113))
        installs += [
            install(
                device_id, f"{day} 10:00", rng.choice(["unknown", None, f"link {day}"])
            )
        ] * 2
        if segment == "keen":
            events.append(event(device_id, f"{day} 10:05", "checkout_start"))
        if rng.random() < BOOKING_PROBABILITY[segment]:
            events.append(
                booking(device_id, f"{day + timedelta(days=5)} 10:00", ROOMS, order_id)
            )
            crm_records.append(
                crm_record(order_id, str(day + timedelta(days=6)), 10, ROOMS, 1000)
            )
    return write_tables(
        tmp_path_factory.mktemp("devices"),
        installs=installs,
        app_events=events,
        crm_orders=crm_records,
    )


def mean_by_kind(scored_df, key: str, column: str) -> dict[str, float]:
    return dict(
        scored_df.selectExpr(f"split({key}, ' ')[0] AS kind", column)
        .groupBy("kind")
        .avg()
        .collect()
    )


def test_propensity_recovers_booking_probability(spark, devices_dir):
    probabilities = mean_by_kind(
        booking_propensity(spark, devices_dir), DEVICE, "probability"
    )
    assert probabilities == pytest.approx(BOOKING_PROBABILITY, abs=0.04)


def test_value_forecast_recovers_expected_commission(spark, devices_dir):
    predictions = mean_by_kind(
        device_value_forecast(spark, devices_dir), DEVICE, "predicted"
    )
    assert predictions == pytest.approx(
        {
            segment: 124 * probability
            for segment, probability in BOOKING_PROBABILITY.items()
        },
        abs=5,
    )


def test_cancellation_risk_recovers_probability_per_category(spark, tmp_path):
    rng = random.Random(1)
    crm_records = []
    for i in range(4000):
        sphere = rng.choice(list(CANCEL_PROBABILITY))
        day = date(2022, 11, 1) + timedelta(rng.randrange(90))
        status = 11 if rng.random() < CANCEL_PROBABILITY[sphere] else 10
        total = rng.choice([800, 1000, 1200, 0, -50, 3_000_000_000])
        crm_records.append(
            crm_record(
                f"{sphere} {i}", str(day), status, sphere, total, rng.choice(["", None])
            )
        )
    risks = mean_by_kind(
        cancellation_risk(spark, write_tables(tmp_path, crm_orders=crm_records)),
        "id",
        "probability",
    )
    assert risks == pytest.approx(CANCEL_PROBABILITY, abs=0.04)


def test_shrunk_rates_have_lower_error_than_raw_or_pooled_rates(spark):
    rng = random.Random(2)
    links = []
    for _ in range(400):
        true_rate, device_count = rng.betavariate(4, 16), rng.choice([1, 2, 5, 30, 300])
        links.append(
            (
                "ads",
                device_count,
                sum(rng.random() < true_rate for _ in range(device_count)),
                true_rate,
            )
        )
    rows = shrink_rates(
        create_small_df(
            spark, links, "channel string, devices long, bookers long, truth double"
        )
    ).collect()
    squared_error = sum((row.estimated_rate - row.truth) ** 2 for row in rows)
    assert squared_error < 0.25 * sum(
        (row.bookers / row.devices - row.truth) ** 2 for row in rows
    )
    assert squared_error < 0.75 * sum(
        (row.channel_rate - row.truth) ** 2 for row in rows
    )


def test_nowcast_predicts_late_arriving_rows(spark):
    delays = [0] * 5 + [1] * 3 + [2, 4]
    days = days_between(date(2023, 2, 10), DEFAULT_CALENDAR.last_day)
    rows = [
        ("installs", day, day + timedelta(days=delay))
        for day in days
        for delay in delays * day.day
    ]
    arrivals_df = create_small_df(
        spark, rows, "measure string, date date, received_on date"
    )
    nowcast_df = nowcast_recent_days(arrivals_df, DEFAULT_CALENDAR, settling_days=5)
    assert_same_rows(
        nowcast_df.select("date", "expected"),
        [(day, 10.0 * day.day) for day in days[-5:]],
    )
