"""Tests for the as-of join and the venue and push attribution built on it."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from funnelworks.attribution.in_app import push_campaign_results, venue_revenue
from funnelworks.operators.asof import with_latest_event
from funnelworks.session import session_settings
from funnelworks.sources.literals import create_small_df
from tests.building import ROOMS, at, booking, crm_record, event, write_tables
from tests.comparing import assert_same_rows

EVENTS_SCHEMA = "k string, t timestamp_ntz, label string"


def test_asof_join_matches_brute_force_search(spark):
    rng = random.Random(0)
    start = at("1969-12-31 20:00")

    def random_key_and_time() -> tuple:
        row_ts = start + timedelta(
            minutes=30 * rng.randrange(60), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return rng.choice(["hot", "hot", "a", "b", "", None]), rng.choice(
            [*[row_ts] * 9, None]
        )

    rows = [random_key_and_time() for _ in range(600)]
    events = [
        (*random_key_and_time(), rng.choice(["x", "y", "", None])) for _ in range(250)
    ]

    def find_latest_event(key: str | None, row_ts) -> tuple:
        candidates = [
            evt[1:]
            for evt in events
            if evt[0] == key and None not in (key, row_ts, evt[1])
        ]
        in_window = [
            (ts, label)
            for ts, label in candidates
            if timedelta(0) <= row_ts - ts <= timedelta(minutes=90)
        ]
        return min(
            in_window,
            key=lambda evt: (start - evt[0], evt[1] is None, evt[1] or ""),
            default=(None, None),
        )

    dfs = create_small_df(spark, rows, "k string, t timestamp_ntz"), create_small_df(
        spark, events, EVENTS_SCHEMA
    )
    matched_df = with_latest_event(*dfs, ["k"], "t", "t", within=5400, name="found")
    assert_same_rows(
        matched_df.select("k", "t", "found.*"),
        [(*row, *find_latest_event(*row)) for row in rows],
    )


def test_hot_key_is_spread_across_partitions_without_join_operator(spark):
    df = spark.range(30_000).selectExpr(
        "'hot' AS k", "TIMESTAMP_NTZ '2022-11-01' + id * INTERVAL 1 MINUTE AS t"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        matched_df = with_latest_event(
            df,
            df.filter("hour(t) = 0 AND minute(t) = 0"),
            ["k"],
            "t",
            "t",
            86_400,
            "found",
        )
        assert not re.search(
            "Join|Cartesian", matched_df._jdf.queryExecution().executedPlan().toString()
        )
        same_day_df = matched_df.filter("found.t = date(t)")
        counts = [
            row["count"]
            for row in same_day_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(counts) == 30_000 and max(counts) < 6000


def order(number: int) -> str:
    return f"{number:012d}"


def test_order_is_attributed_to_venue_of_latest_checkout(spark, tmp_path):
    def make_venue_event(name: str, device: str | None, time: str, venue: str) -> tuple:
        return event(
            device,
            f"2022-11-01 {time}",
            name,
            f'{{"venue":"{venue}","next":{{"venue":"other"}}}}',
        )

    events = [
        *[make_venue_event("venue_view", "a", "08:00", "loft")] * 2,
        make_venue_event("venue_view", "a", "08:01", "loft"),
        make_venue_event("venue_view", None, "08:00", "loft"),
        make_venue_event("checkout_start", "a", "10:00", "loft"),
        make_venue_event("checkout_start", "a", "10:00", "vault"),
        event("a", "2022-11-01 10:00", "checkout_start", '{"venue":"cut off'),
        make_venue_event("checkout_start", None, "10:00", "vault"),
        event("a", "2023-03-01 00:00", "venue_view", '{"venue":"of the run day"}'),
        booking("a", "2022-11-01 09:59:59", ROOMS, order(1)),
        *[booking("a", "2022-11-01 10:00:00", ROOMS, order(2))] * 2,
        booking("a", "2022-11-01 10:30:00", ROOMS, order(3)),
        booking("a", "2022-11-01 10:30:00.000001", ROOMS, order(4)),
        booking(None, "2022-11-01 10:10", ROOMS, order(5)),
        booking("a", "2023-03-01 00:00", ROOMS, order(6)),
    ]
    records = [
        crm_record(order(n), "2022-11-02", status, ROOMS, 1000)
        for n, status in ((2, 10), (3, 11), (5, 10))
    ]
    assert_same_rows(
        venue_revenue(
            spark, write_tables(tmp_path, app_events=events, crm_orders=records)
        ),
        [
            ("loft", 3, 1, 1, 2, 1, 1, 1000, 124),
            ("vault", 0, 0, 2, 0, 0, 0, 0, 0),
            (None, 0, 0, 1, 3, 1, 0, 1000, 124),
        ],
    )


def test_order_is_attributed_to_date_of_latest_push_open(spark, tmp_path):
    def make_push_open(device: str | None, timestamp: str, campaign: str) -> tuple:
        return event(device, timestamp, "push_open", f'{{"push":"{campaign}"}}')

    events = [
        make_push_open("a", "2023-02-28 09:00", "early"),
        *[make_push_open("a", "2023-02-28 12:00", "noon")] * 2,
        make_push_open(None, "2023-02-28 12:00", "noon"),
        make_push_open("a", "2023-03-01 08:00", "of the run day"),
        booking("a", "2023-03-01 12:00:00", ROOMS, order(1)),
        booking("a", "2023-03-01 12:00:01", ROOMS, order(2)),
        booking(None, "2023-02-28 13:00", ROOMS, order(3)),
    ]
    records = [
        crm_record(order(number), "2023-03-01", 10, ROOMS, 1000) for number in (1, 2, 3)
    ]
    assert_same_rows(
        push_campaign_results(
            spark, write_tables(tmp_path, app_events=events, crm_orders=records)
        ),
        [
            (date(2023, 2, 28), "early", 1, 1, 0, 0, 0),
            (date(2023, 2, 28), "noon", 2, 1, 1, 1, 124),
        ],
    )
