"""Tests for the analytics queries, using hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from funnelworks.analytics.acquisition import install_breakdown
from funnelworks.analytics.behaviour import in_app_step_funnel
from funnelworks.analytics.channels import loss_making_streaks
from funnelworks.analytics.exact import commission_bridge
from funnelworks.analytics.first_bookings import conversion_curves
from funnelworks.analytics.spend import exact_cost_allocation
from funnelworks.terms import BOOKING_EVENT
from tests.building import (
    HALLS,
    ROOMS,
    STUDIOS,
    booking,
    crm_record,
    event,
    install,
    write_tables,
)
from tests.comparing import assert_same_rows


def test_install_breakdown_classifies_installs_into_four_categories(spark, tmp_path):
    installs = [
        *[install("new", "2022-11-01", "MyTarget")] * 3,
        install("old", "2022-06-01", "unknown"),
        install("old", "2022-11-02", "MyTarget"),
        install(None, "2022-11-03", "MyTarget"),
    ]
    data_dir = write_tables(
        tmp_path,
        installs=installs,
        ad_spend=[("2022-11-09", "mytarget", "ios", "1", "100")],
    )
    expected = (
        date(2022, 11, 1),
        "mytarget",
        "mobile",
        5,
        2,
        1,
        1,
        1,
        100,
        20.0,
        100.0,
    )
    assert_same_rows(install_breakdown(spark, data_dir), [expected])


def test_conversion_curves_right_censor_recent_installs(spark, tmp_path):
    install_dates = {
        "fast": "2023-02-18",
        "slow": "2023-02-18",
        "never": "2023-02-18",
        "young": "2023-02-27",
    }
    data_dir = write_tables(
        tmp_path,
        installs=[
            install(device, day, "unknown") for device, day in install_dates.items()
        ],
        app_events=[
            booking("fast", "2023-02-18", ROOMS, "1" * 12),
            booking("slow", "2023-02-23", ROOMS, "2" * 12),
        ],
    )
    assert_same_rows(
        conversion_curves(spark, data_dir).drop("channel"),
        [(0, 4, 1, 0.25), (1, 3, 0, 0.25), (5, 2, 1, 0.625), (10, 1, 0, 0.625)],
    )


def test_commission_bridge_effects_sum_to_total_change(spark, tmp_path):
    orders = [
        ("1" * 12, "2023-01-10", "yandex", 100, 800),
        ("2" * 12, "2023-02-10", "yandex", 200, 400),
    ]
    orders += [
        ("3" * 12, "2023-02-10", "yandex", 200, 400),
        ("4" * 12, "2023-02-10", "blog", 1, 80),
    ]
    data_dir = write_tables(
        tmp_path,
        web_sessions=[
            (day, order_id, "tv", source, "ad", str(visits))
            for order_id, day, source, visits, _ in orders
        ],
        crm_orders=[
            crm_record(order_id, day, 10, HALLS, total)
            for order_id, day, _, _, total in orders
        ],
    )
    assert_same_rows(
        commission_bridge(spark, data_dir),
        [
            ("Поиск", "web", 100, 100, 300.0, -200.0, -100.0, 0.0),
            ("blog", "web", 0, 10, 0.0, 0.0, 0.0, 10.0),
        ],
    )


def test_refund_rounding_remainder_goes_to_first_sphere_in_sort_order(spark, tmp_path):
    spheres = (ROOMS, HALLS, STUDIOS)
    data_dir = write_tables(
        tmp_path,
        installs=[install("d", "2022-06-01", "MyTarget")],
        app_events=[
            booking("d", "2022-11-01", sphere, f"{order_id:012d}")
            for order_id, sphere in enumerate(spheres)
        ],
        ad_spend=[("2022-11-01", "mytarget", "ios", "0", "-100")],
    )
    expected_costs = {
        HALLS: Decimal("-33.3334"),
        ROOMS: Decimal("-33.3333"),
        STUDIOS: Decimal("-33.3333"),
    }
    assert_same_rows(
        exact_cost_allocation(spark, data_dir).select("sphere", "cost"),
        expected_costs.items(),
    )


def test_day_without_spend_ends_loss_making_streak(spark, tmp_path):
    spend = [
        (f"2023-02-{day}", "vk_ads", "search", "1", "10")
        for day in (18, 19, 21, 22, 23, 25, 26, 27, 28)
    ]
    streaks_df = loss_making_streaks(spark, write_tables(tmp_path, ad_spend=spend))
    assert_same_rows(
        streaks_df.selectExpr("day(first_date)", "cost", "is_ongoing"),
        [(21, 30, False), (25, 40, True)],
    )


def test_funnel_counts_only_steps_completed_in_order(spark, tmp_path):
    event_names = {
        "v": "venue_view",
        "s": "slot_select",
        "c": "checkout_start",
        "b": BOOKING_EVENT,
    }
    paths = ("vscb", "bcsvscb", "vsbc", "vcsb", "svcb", "scb")
    events = [
        event(path, f"2022-11-01 1{hour}:00", event_names[step])
        for path in paths
        for hour, step in enumerate(path)
    ]
    funnel_df = in_app_step_funnel(spark, write_tables(tmp_path, app_events=events))
    assert_same_rows(funnel_df, [(date(2022, 11, 1), None, 5, 4, 3, 2)])
