"""Test boundary conditions of analytics and audit queries against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from funnelworks import catalog
from funnelworks.terms import UNKNOWN_CHANNEL
from tests.building import (
    HALLS,
    ROOMS,
    STUDIOS,
    at,
    booking,
    crm_record,
    event,
    install,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on tables containing only the given rows."""
    return lambda name, **rows: catalog.queries()[name](
        spark, write_tables(tmp_path, **rows)
    )


def order(number: int) -> str:
    return str(100_000_000_000 + number)


def orders(*bookings: tuple[str, str]) -> list[tuple]:
    """Build a booking event for each (device, timestamp) pair, numbering orders from 0."""
    return [
        booking(device, timestamp, ROOMS, order(number))
        for number, (device, timestamp) in enumerate(bookings)
    ]


def spend(day: str, cost: int, clicks: int = 0, campaign: str = "ios") -> tuple:
    return (day, "mytarget", campaign, str(clicks), str(cost))


def web_order(day: str, order_id: str) -> tuple:
    return (day, order_id, "desktop", None, "direct", "1")


def test_cohort_is_paid_back_when_commission_equals_cost(run):
    result = run(
        "cohort_payback",
        installs=[
            install("a", "2023-01-31 23:00", "MyTarget"),
            install("b", "2023-02-01", "unknown"),
        ],
        app_events=orders(
            ("a", "2023-01-31 22:59"),
            ("a", "2023-01-31 23:00"),
            ("a", "2023-02-28 23:59"),
        ),
        crm_orders=[
            crm_record(order(number), "2023-02-28", 10, ROOMS, 1000)
            for number in range(3)
        ],
        ad_spend=[
            spend("2023-01-01", 248),
            spend("2023-02-01", 999),
            spend("2023-01-02", 999, campaign="site"),
        ],
    )
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    paid_rows = [
        (january, "mytarget", 0, 1, 248, 124, False),
        (january, "mytarget", 1, 1, 248, 248, True),
    ]
    assert_same_rows(result, [*paid_rows, (february, "organic", 0, 1, 0, 0, None)])


def test_retention_counts_exact_day_and_excludes_incomplete_days(run):
    visits = [
        ("a", "2023-02-22 00:00"),
        ("a", "2023-02-22 09:00"),
        ("a", "2023-02-27"),
        ("b", "2023-03-01"),
    ]
    result = run(
        "install_cohort_retention",
        installs=[
            install("a", "2023-02-21 23:59", "unknown"),
            install("b", "2023-02-22", "unknown"),
        ],
        app_events=[event(device, timestamp, None) for device, timestamp in visits],
    )
    retention_rows = [
        (1, 2, 1, 0.5),
        (7, 1, 0, 0.0),
        (14, 0, 0, None),
        (30, 0, 0, None),
    ]
    assert_same_rows(
        result, [(date(2023, 2, 20), "organic", *row) for row in retention_rows]
    )


def test_repeat_booking_window_is_1_to_30_days_after_first_order(run):
    first_orders = [(device, "2023-01-29") for device in "abc"]
    later_orders = [
        ("a", "2023-01-29 23:59"),
        ("b", "2023-02-28"),
        ("c", "2023-03-01"),
        ("too new", "2023-01-30"),
    ]
    result = run(
        "repeat_booking_rates", app_events=orders(*first_orders, *later_orders)
    )
    assert_same_rows(result, [(date(2023, 1, 1), None, 3, 1, 5, 1 / 3)])


def test_active_devices_use_7_and_30_day_windows_and_count_as_new_once(run):
    visits = [
        ("old", "2022-10-01"),
        ("old", "2022-12-01"),
        ("new", "2022-12-01"),
        ("new", "2022-12-01 10:00"),
    ]
    result = run(
        "active_devices",
        app_events=[event(device, timestamp, "search") for device, timestamp in visits],
    )
    december_df = result.filter("month(date) = 12 AND day(date) IN (1, 7, 8, 30, 31)")
    later_rows = [
        (7, 0, 2, 2, 0, 0.0),
        (8, 0, 0, 2, 0, 0.0),
        (30, 0, 0, 2, 0, 0.0),
        (31, 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        december_df.selectExpr("day(date)", *result.columns[1:]),
        [(1, 2, 2, 2, 1, 1.0), *later_rows],
    )


def test_rolling_totals_span_7_days_and_month_to_date_totals_reset(run):
    result = run(
        "rolling_channel_trends",
        installs=[install("a", "2022-06-01", "MyTarget")],
        app_events=orders(
            ("a", "2022-11-24"), ("a", "2022-11-24"), ("a", "2022-12-01")
        ),
        ad_spend=[
            spend("2022-11-24", 10),
            spend("2022-11-30", 5),
            spend("2022-12-01", 1),
        ],
    )
    month_boundary_df = result.filter("date IN ('2022-11-30', '2022-12-01')").select(
        result.columns[3:]
    )
    assert_same_rows(
        month_boundary_df, [(0, 5, 2, 15, 2, 15, None), (1, 1, 1, 6, 3, 1, -0.5)]
    )


def test_unit_costs_use_monthly_sums_and_are_null_for_zero_denominator(run):
    result = run(
        "channel_unit_economics",
        installs=[install(device, "2022-10-26", "MyTarget") for device in "ab"],
        tracker_clicks=[(at("2022-10-31 23:59"), "MyTarget")] * 8,
        ad_spend=[
            spend("2022-10-24", 999),
            spend("2022-10-25", 30, clicks=1),
            spend("2022-10-31", 10, clicks=3),
        ],
    )
    sums = (8, 4, 2, 0, 0, 40, 0)
    ratios = (10.0, 20.0, None, 0.25, 0.0, None, 0.0)
    assert_same_rows(result, [(date(2022, 10, 1), "Баннеры", "mobile", *sums, *ratios)])


def test_all_32_grouping_sets_sum_to_grand_total(run):
    result = run(
        "funnel_subtotals", ad_spend=[spend("2022-11-30", 1), spend("2022-12-01", 2)]
    )
    assert_same_rows(
        result.selectExpr("month(month)", "cost"), [(11, 1), (12, 2), (None, 3)] * 16
    )


def test_late_arriving_install_restates_published_day(run):
    result = run(
        "funnel_report_restatements",
        app_events=orders(
            ("late", "2023-02-13"), ("timely", "2023-02-14"), ("late", "2023-02-15")
        ),
        installs=[
            install("late", "2022-06-01", "MyTarget", received="2023-02-15"),
            install("timely", "2022-06-01", "MyTarget", received="2023-02-14 23:59:59"),
        ],
        crm_orders=[crm_record(order(1), "2023-02-15", 10, ROOMS, 1000)],
    )
    metrics_df = result.selectExpr(
        "day(date)", "source", "change", "old_bookings", "new_bookings", "new_comission"
    )
    reattributed_rows = [
        (13, UNKNOWN_CHANNEL, "removed", 1, None, None),
        (13, "mytarget", "added", None, 1, 0),
    ]
    assert_same_rows(
        metrics_df, [*reattributed_rows, (14, "mytarget", "changed", 1, 1, 124)]
    )


def test_status_history_uses_max_status_per_day_and_allows_recurring_status(run):
    records = [(1, 1), (2, 1), (3, 10), (3, 3), (5, 1)]
    result = run(
        "crm_status_history",
        crm_orders=[crm_record("1", f"2022-11-0{d}", s, ROOMS, 1) for d, s in records],
    )
    periods_df = result.selectExpr(
        "day(valid_from)", "day(valid_to)", "status", "previous_status", "is_current"
    )
    assert_same_rows(
        periods_df,
        [(1, 3, 1, None, False), (3, 5, 10, 1, False), (5, None, 1, 10, True)],
    )


def test_cross_sell_counts_customer_once_per_known_category(run):
    booked = [
        ("a", ROOMS),
        ("a", ROOMS),
        ("a", HALLS),
        ("b", ROOMS),
        ("c", STUDIOS),
        ("d", "unlisted"),
        (None, HALLS),
    ]
    events = [
        booking(device, "2022-11-01", sphere, order(number))
        for number, (device, sphere) in enumerate(booked)
    ]
    result = run("sphere_cross_sell", app_events=events)
    assert_same_rows(
        result, [(ROOMS, HALLS, 2, 1, 0.5, 1.5), (HALLS, ROOMS, 1, 1, 1.0, 1.5)]
    )


def test_order_outcomes_use_first_month_and_latest_record(run):
    updates = [
        ("1", "2022-12-01", 10),
        ("2", "2022-12-04", 10),
        ("3", "2022-12-01", 10),
        ("3", "2022-12-02", 11),
    ]
    records = [
        crm_record(*values, ROOMS, 1000)
        for values in [*((name, "2022-11-30", 1) for name in "1234"), *updates]
    ]
    expected = (date(2022, 11, 1), ROOMS, "app", 4, 2, 1, 1, 1 / 3, 2000, 248, 2.5)
    assert_same_rows(run("sphere_order_outcomes", crm_orders=records), [expected])


def test_top_campaigns_break_ties_by_name_and_compute_share_of_total_cost(run):
    rows = [spend("2023-02-28", 5, campaign=name) for name in "jihgfedcbaZ"]
    rows += [
        spend("2023-02-01", 45, clicks=10, campaign="j"),
        spend("2023-03-01", 999, campaign="i"),
    ]
    result = run("top_campaigns", ad_spend=rows).select(
        "place", "campaign", "cost_per_click", "cost_share"
    )
    tied_rows = [(rank, name, None, 0.05) for rank, name in enumerate("Zabcdefgh", 2)]
    assert_same_rows(result, [(1, "j", 5.0, 0.5), *tied_rows])


def test_spend_response_fit_includes_days_without_spend_or_orders(run):
    result = run(
        "spend_response_fit",
        installs=[install("a", "2022-06-01", "MyTarget")],
        app_events=orders(("a", "2022-11-01"), ("a", "2022-11-01")),
        ad_spend=[
            spend("2022-11-01", 8),
            spend("2022-11-01", 3, campaign="site"),
            spend("2022-10-24", 999),
        ],
    )
    assert_same_rows(
        result,
        [
            ("mytarget", "mobile", 8, 2, 0.25, 0.0, 1.0),
            ("mytarget", "web", 3, 0, 0.0, 0.0, None),
        ],
    )


def test_arrival_delay_must_exceed_threshold_by_a_full_second(run):
    arrival_times = [
        "01 09:59:59",
        "01 11:00:00.9",
        "01 11:00:01",
        "02 10:00:00",
        "08 10:00:00",
        "08 10:00:01",
    ]
    events = [
        event("a", "2022-11-01 10:00", "search", received=f"2022-11-{day_time}")
        for day_time in arrival_times
    ]
    expected = ("app_events", date(2022, 11, 1), 6, 1, 4, 2, 1, 3601, 604_801)
    assert_same_rows(run("late_arrival_profile", app_events=events), [expected])


def test_order_reconciliation_reports_first_matching_finding(run):
    result = run(
        "order_reconciliation",
        app_events=[
            booking("a", "2022-11-02", ROOMS, order(number))
            for number in (0, 0, 2, 2, 3, 3, 4)
        ],
        web_sessions=[
            web_order("2022-11-01", order(0)),
            web_order("2022-11-03", order(2)),
        ],
        crm_orders=[
            crm_record(order(number), "2022-11-05", 1, ROOMS, 1)
            for number in (1, 2, 3, 4, 4)
        ],
    )
    findings = [
        (1, "missing_in_crm"),
        (5, "untracked"),
        (2, "both_platforms"),
        (2, "repeated"),
        (2, "matched"),
    ]
    expected = [(order(number), *finding) for number, finding in enumerate(findings)]
    assert_same_rows(result.selectExpr("id", "day(first_date)", "finding"), expected)


def test_cost_split_across_three_orders_has_rounding_drift_of_one(run):
    result = run(
        "report_reconciliation",
        installs=[install("a", "2022-06-01", "MyTarget")],
        app_events=[
            booking("a", "2022-11-01", sphere, order(n))
            for n, sphere in enumerate((ROOMS, HALLS, STUDIOS))
        ],
        ad_spend=[spend("2022-11-01", 100, clicks=2)],
    )
    drifted_rows = [("cost", 100, 99, -1), ("ad_clicks", 2, 3, 1)]
    exact_rows = [("bookings", 3, 3, 0), ("clicks", 0, 0, 0), ("installs", 0, 0, 0)]
    assert_same_rows(result.drop("date"), drifted_rows + exact_rows)


def test_rule_is_shadowed_only_if_it_matches_but_never_takes_precedence(run):
    rules = [
        (n, "click", pattern, None, None, False, "any")
        for n, pattern in enumerate(["a%", "ab", "%b", "unused"])
    ]
    clicks = [(at("2022-11-01"), name) for name in ("AB", "AB", "b", None)]
    result = run("source_rule_coverage", source_rules=rules, tracker_clicks=clicks)
    expected = [(0, 2, 2, False), (1, 2, 0, True), (2, 3, 1, False), (3, 0, 0, False)]
    assert_same_rows(result.drop("rule_set", "source"), expected)


def test_tracker_is_credited_with_orders_from_first_installs_but_not_reinstalls(run):
    result = run(
        "tracker_performance",
        tracker_clicks=[(at("2022-11-01"), "first")] * 4
        + [(at("2023-03-01"), "first")],
        installs=[
            install("a", "2022-11-01", "first"),
            install("a", "2022-11-02", "again"),
        ],
        app_events=orders(("a", "2022-11-03")),
        crm_orders=[crm_record(order(0), "2022-11-03", 10, ROOMS, 1000)],
    )
    expected = [
        ("first", 4, 1, 1, 1, 124, 0.25, 124.0),
        ("again", 0, 1, 0, 0, 0, None, None),
    ]
    assert_same_rows(result.drop("source", "ad_category"), expected)


def test_revenue_maturation_includes_only_bookings_at_least_30_days_old(run):
    close_dates = ["2023-01-29", "2023-02-05", "2023-02-06", "2023-03-01", "2023-01-30"]
    result = run(
        "revenue_maturation",
        app_events=orders(*[("a", "2023-01-29")] * 4, ("a", "2023-01-30")),
        crm_orders=[
            crm_record(order(number), day, 10, ROOMS, 1000)
            for number, day in enumerate(close_dates)
        ],
    )
    closed_by_age = {0: 1, 1: 1, 3: 1, 7: 2, 14: 3, 30: 3}
    assert_same_rows(
        result,
        [
            ("app", ROOMS, age, count, 124 * count, count / 4)
            for age, count in closed_by_age.items()
        ],
    )


def test_attribution_window_bounds_are_inclusive(run):
    timestamps = [
        "2022-10-31 23:59:59",
        "2022-11-01",
        "2022-11-02",
        "2022-11-02 00:00:01",
        "2023-01-30 00:00:01",
    ]
    result = run(
        "attribution_windows",
        installs=[install("a", "2022-11-01", "MyTarget")],
        app_events=orders(
            *(("a", timestamp) for timestamp in timestamps),
            ("no install", "2022-11-01"),
        ),
    )
    assert_same_rows(result, [("mytarget", "mobile", 5, 1, 2, 3, 3, 3)])


def test_null_tracker_keeps_its_credit_in_every_attribution_model(run):
    result = run(
        "attribution_model_comparison",
        installs=[
            install("a", "2022-11-01", None),
            install("a", "2022-11-08", "MyTarget"),
        ],
        app_events=orders(("a", "2022-11-08"), ("no install", "2022-11-08")),
    )
    assert_same_rows(
        result,
        [(None, 1, 1, 0, 0.5, 0.5, 1 / 3), ("mytarget", 0, 0, 1, 0.5, 0.5, 2 / 3)],
    )


def test_order_value_outlier_is_detected_even_if_later_corrected(run):
    records = [
        crm_record(str(n), "2022-11-02", 10, ROOMS, total)
        for n, total in enumerate([1000] * 4 + [50_000, -1])
    ]
    result = run(
        "order_value_outliers",
        crm_orders=[*records, crm_record("0", "2022-11-01", 10, ROOMS, 3_000_000_000)],
    )
    outliers_df = result.selectExpr("id", "day(date)", "total", "typical_total")
    assert_same_rows(outliers_df, [("0", 1, 3_000_000_000, 1000), ("5", 2, -1, 1000)])


def test_category_mismatches_are_listed_per_order(run):
    result = run(
        "sphere_mismatches",
        app_events=[
            booking("a", "2022-11-01", sphere, order(n))
            for n, sphere in enumerate((ROOMS, HALLS, "garbled"))
        ],
        crm_orders=[
            crm_record(order(number), "2022-11-02", 10, ROOMS, 1000)
            for number in range(3)
        ],
    )
    expected = [
        (order(1), HALLS, ROOMS, 124, True, True),
        (order(2), "garbled", ROOMS, 124, False, True),
    ]
    assert_same_rows(result.drop("date"), expected)


def test_rule_change_impact_lists_only_reclassified_names(run):
    clicks = [
        (at("2022-11-01"), name)
        for name in ("vk_posev_1", "vk_posev_1", "vk_ads_1", "radio")
    ]
    result = run("rule_change_impact", tracker_clicks=clicks)
    assert_same_rows(result, [("click", "vk_posev_1", "vk_ads", "vk_posev", 2)])


def test_input_quality_report_classifies_each_row_exactly_once(run):
    rows = [
        *[web_order("2022-10-25", "1")] * 2,
        web_order("2023-03-01", "unfinished"),
        web_order("2022-10-24", "early"),
        web_order(None, "undated"),
        web_order("2023-02-30", "rejected"),
        ("2022-10-24", "early, but rejected first", None, None, None, "1e3"),
    ]
    result = {
        row.table_name: row[1:]
        for row in run("input_quality_report", web_sessions=rows).collect()
    }
    assert result["web_sessions"] == (7, 2, 1, 1, 3, 1, 1, 126)
    assert result["installs"] == (0, 0, 0, 0, 0, 0, 0, 127) and len(result) == 6


def test_lag_is_measured_from_first_install_to_first_subsequent_booking(run):
    bookings = (
        ("a", "2022-11-01 10:00"),
        ("b", "2022-11-02 10:00"),
        ("c", "2022-11-02 10:00:01"),
        ("c", "2022-12-01"),
    )
    result = run(
        "install_to_booking_lag",
        installs=[
            *(install(name, "2022-11-01 10:00", "MyTarget") for name in "abcde"),
            install("e", "2022-06-01", ""),
        ],
        app_events=orders(
            *bookings,
            ("d", "2022-11-01 09:59"),
            ("d", "2023-03-01"),
            ("e", "2022-11-01 11:00"),
        ),
    )
    assert_same_rows(result, [("mytarget", "mobile", 4, 3, 2, 86_400, 86_401)])


def test_exact_funnel_report_deduplicates_and_does_not_round(run):
    result = run(
        "exact_funnel_report",
        installs=[install("a", "2022-11-01", "MyTarget")] * 2,
        tracker_clicks=[(at("2022-11-01"), "MyTarget")] * 3,
        app_events=orders(("a", "2022-11-01 10:00"), ("a", "2022-11-01 11:00")) * 2,
        crm_orders=[
            *[crm_record(order(0), "2022-11-02", 10, HALLS, 100)] * 2,
            *(
                crm_record(order(1), f"2022-11-{status}", status, HALLS, 999)
                for status in (10, 11)
            ),
        ],
        ad_spend=[("2022-11-01", "mytarget", "ios", "7", "0.25")],
    )
    assert_same_rows(
        result,
        [(date(2022, 11, 1), "Баннеры", "mobile", 3, 7, 0.25, 1, 2, 1, 1, 100, 12.5)],
    )


def test_click_burst_minute_is_capped_at_baseline(run):
    minute_counts = [1, 2, 2, 3, 19, 20]
    clicks = [
        (at(f"2022-11-01 10:0{minute}"), "MyTarget")
        for minute, n in enumerate(minute_counts)
        for _ in range(n)
    ]
    result = run("flood_adjusted_clicks", tracker_clicks=clicks)
    assert_same_rows(result, [(date(2022, 11, 1), "mytarget", "mobile", 47, 17, 30)])


def test_status_transition_is_counted_in_month_of_new_status(run):
    history = [
        ("1", "10-30", 1),
        ("1", "10-31", 1),
        ("1", "11-02", 10),
        ("1", "12-01", 11),
    ]
    history += [
        ("2", "11-01", 1),
        ("2", "11-11", 3),
        ("2", "11-11", 10),
        ("3", "11-01", 1),
    ]
    records = [
        crm_record(order_id, f"2022-{day}", status, ROOMS, 1)
        for order_id, day, status in history
    ]
    result = run("crm_status_transitions", crm_orders=records)
    assert_same_rows(
        result,
        [(date(2022, 11, 1), 1, 10, 2, 3, 10), (date(2022, 12, 1), 10, 11, 1, 29, 29)],
    )


def test_web_order_is_counted_once_on_first_seen_device(run):
    sessions = [
        ("01", order(1), "tv", "1"),
        ("02", order(1), "mobile", "1"),
        ("03", "short", "tv", "3"),
    ]
    rows = [
        (f"2022-11-{day}", order_id, device, None, "direct", visits)
        for day, order_id, device, visits in sessions
    ]
    result = run(
        "web_device_conversion",
        web_sessions=[*rows, ("2022-11-04", order(2), None, None, "direct", None)],
    )
    assert_same_rows(
        result.drop("month", "source"),
        [("tv", 4, 1, 0.25), ("mobile", 1, 0, 0.0), (None, 0, 1, None)],
    )
