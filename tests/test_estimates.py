"""Tests that approximate aggregates stay within their error bounds, even when the data exceeds sketch capacity."""

from __future__ import annotations
from itertools import combinations

import duckdb
import pytest

from funnelworks.analytics import estimates
from tests.building import write_tables
from tests.comparing import fetch_sql_rows

# Synthetic tables with high enough cardinality to saturate every sketch.
WIDE_TABLES = {
    "installs": """
        SELECT (hash(i) % 900000)::VARCHAR AS appmetrica_device_id, i AS install_timestamp,
               TIMESTAMP '2022-06-01' AS install_datetime, ['unknown', 'MyTarget'][i % 2 + 1] AS tracker_name,
               install_datetime AS install_receive_datetime
        FROM range(1600000) t(i)""",
    "app_events": """
        SELECT (hash(i) % 150000)::VARCHAR AS appmetrica_device_id, i AS event_timestamp,
               TIMESTAMP '2022-11-27' + to_seconds(2 * i) AS event_datetime, 'search' AS event_name, '{}' AS event_json,
               event_datetime AS event_receive_datetime
        FROM range(300000) t(i)""",
    "tracker_clicks": """
        SELECT TIMESTAMP '2022-11-07' + to_seconds(3 * i) AS click_datetime,
               if(i % 2 = 0, 'invite_' || i, 'ссылка ' || floor(sqrt(hash(i) % 1600))) AS tracker_name
        FROM range(400000) t(i)""",
    "crm_orders": """
        SELECT i::VARCHAR AS id, ['2022-11-01', '2022-12-01'][i % 2 + 1] AS date, '10' AS status,
               'uuid-rooms' AS basesphere, (hash(i) % 99999999999999) || '.0001' AS total, 'app' AS sourcetype
        FROM range(100000) t(i)""",
}


@pytest.fixture(scope="module", params=["awkward", "wide"])
def data_dir(request, awkward_dir, tmp_path_factory) -> str:
    if request.param == "awkward":
        return awkward_dir
    wide_dir = write_tables(tmp_path_factory.mktemp("wide"))
    for table, query in WIDE_TABLES.items():
        duckdb.sql(f"COPY ({query}) TO '{wide_dir}/{table}.parquet'")
    return wide_dir


def test_approx_reach_is_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT grain, date_trunc(grain, event_datetime)::DATE, source, count(DISTINCT appmetrica_device_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM scan_app_events)
           LEFT JOIN first_touch_installs USING (appmetrica_device_id)
           WHERE appmetrica_device_id IS NOT NULL AND event_datetime < '2023-03-01'
           GROUP BY ALL""",
        "scan_app_events",
        "first_touch_installs",
    )
    actual = {
        row[:3]: row.devices
        for row in estimates.approx_channel_reach(spark, data_dir).collect()
    }
    assert actual == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact_rows
    }


def test_approx_overlap_is_within_one_percent_of_union(spark, data_dir):
    query = """SELECT source, list(appmetrica_device_id) FROM load_installs
                WHERE appmetrica_device_id IS NOT NULL
                  AND source IN (SELECT source FROM source_rules WHERE rule_set = 'install')
                GROUP BY source"""
    audiences = {
        source: set(devices)
        for source, devices in fetch_sql_rows(data_dir, query, "load_installs")
    }
    rows = sorted(estimates.approx_channel_overlap(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for row in rows:
        a = audiences[row.source_a]
        b = audiences[row.source_b]
        assert row[2:5] == pytest.approx((len(a), len(b), len(a | b)), rel=0.03, abs=2)
        assert row.devices_both == pytest.approx(
            len(a & b), abs=max(0.01 * len(a | b), 2)
        )


def test_top_trackers_include_all_with_at_least_one_percent_of_clicks(spark, data_dir):
    query = """SELECT date_trunc('week', click_datetime)::DATE AS week, tracker_name, count(*),
                       sum(count(*)) OVER (PARTITION BY week) AS week_clicks
                FROM scan_tracker_clicks WHERE tracker_name IS NOT NULL GROUP BY week, tracker_name
                QUALIFY count(*) >= 0.008 * week_clicks"""
    allowed = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(data_dir, query, "scan_tracker_clicks")
    }
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_top_trackers(spark, data_dir).collect()
    }
    required = {
        key for key, (clicks, total) in allowed.items() if clicks * 100 >= total
    }
    assert required <= actual.keys() <= allowed.keys()
    for key, (clicks, total) in actual.items():
        assert (clicks, total) == (
            pytest.approx(allowed[key][0], abs=0.002 * total),
            allowed[key][1],
        )
