"""Test the report with custom business settings."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

import pytest

from funnelworks import Business, Funnel, catalog
from funnelworks.analytics.spheres import sphere_order_outcomes
from funnelworks.plans.queries import configured_funnel_report
from funnelworks.sources.schemas import InputError
from funnelworks.terms import BOOKING_EVENT, PAID_LABEL, UNPAID_LABEL
from tests.building import ROOMS, booking, crm_record, event, install, write_tables
from tests.comparing import assert_same_rows, collect_rows

SHOP_BUSINESS = Business(
    booking_event="purchase",
    order_id_pattern=r"order=(\d+)",
    sphere_pattern=r"category=(\w+)",
    closed_status=2,
    cancelled_status=3,
    paid_sources=("tg_ads",),
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path,
        installs=[
            install("a", "2022-06-01", "telegram"),
            install("b", "2022-06-01", "MyTarget"),
        ],
        app_events=[
            event(
                "a", "2022-11-01 10:00", "purchase", "category=drums&order=100000000001"
            ),
            event(
                "b",
                "2022-11-01 10:00",
                "purchase",
                "category=pianos&order=100000000002",
            ),
            booking("a", "2022-11-01 11:00", ROOMS, "100000000003"),
        ],
        crm_orders=[
            crm_record(f"10000000000{order}", "2022-11-02", status, ROOMS, 1000)
            for order, status in ((1, 2), (2, 3), (3, 10))
        ],
    )


def test_report_applies_business_settings(spark, data_dir):
    report_df = Funnel.open(spark, data_dir, business=SHOP_BUSINESS).report
    assert_same_rows(
        report_df.select(
            "source", "ad_no_ad", "spheres", "bookings", "closed", "cancel", "comission"
        ),
        [
            ("Каналы", PAID_LABEL, "drums", 1, 1, 0, 124),
            ("Баннеры", UNPAID_LABEL, "pianos", 1, 0, 1, 0),
        ],
    )


def test_queries_load_settings_from_file_in_data_dir(spark, data_dir, tmp_path):
    (tmp_path / "business.json").write_text(json.dumps(asdict(SHOP_BUSINESS)))
    assert Funnel.open(spark, data_dir).business == SHOP_BUSINESS
    assert collect_rows(
        sphere_order_outcomes(spark, data_dir).select("closed", "cancel", "still_open")
    ) == [(1, 1, 1)]


def test_configured_report_supports_multiple_event_names_and_statuses(spark, tmp_path):
    order = "100000000001"
    payload = f'{{"{ROOMS}": {{"id": 100000000002}}}}'
    data_dir = write_tables(
        tmp_path,
        installs=[install("a", "2022-06-01", "telegram")],
        app_events=[
            booking("a", "2022-11-01", ROOMS, order),
            event("a", "2022-11-01", BOOKING_EVENT.lower(), payload),
        ],
        crm_orders=[
            *(
                crm_record(order, "2022-11-02", status, ROOMS, 1000)
                for status in (6, 10)
            ),
            crm_record("100000000002", "2022-11-02", 3, ROOMS, 500),
        ],
    )
    columns = (
        "ad_no_ad",
        "bookings",
        "closed",
        "cancel",
        "closed_total",
        "cancel_total",
        "total",
        "comission",
    )
    configured_df = configured_funnel_report(spark, data_dir)
    assert collect_rows(configured_df.select(*columns)) == [
        (PAID_LABEL, 2, 2, 1, 2000, 500, 2500, 248)
    ]
    default_df = configured_funnel_report(spark, data_dir, business=Business())
    assert collect_rows(default_df.select(*columns)) == [
        (UNPAID_LABEL, 1, 1, 0, 1000, 0, 2000, 124)
    ]


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ('{"payed_sources": []}', "payed_sources"),
        ('{"closed_status": ["10"]}', "closed_status must be one int"),
        ('{"closed_status": [10, 11]}', "11 cannot be both"),
    ],
)
def test_invalid_setting_raises_input_error(spark, tmp_path, settings, complaint):
    (tmp_path / "business.json").write_text(settings)
    with pytest.raises(InputError, match=complaint):
        Funnel.open(spark, str(tmp_path))
