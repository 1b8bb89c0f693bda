"""Generate random tables of synthetic edge-case rows for tests.

Values are drawn from small pools so that ties, duplicates and near matches are common. A third of the
rows are skewed to one device and one order, and any column may be null or deliberately malformed.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from funnelworks.terms import BOOKING_EVENT, UNKNOWN_CHANNEL, UNKNOWN_SPHERE
from tests.building import HALLS, ROOMS, SPHERE_IDS, STUDIOS, to_epoch_seconds

DAYS = """
    1970-01-01 2021-12-31 2022-01-01 2022-03-13 2022-10-24 2022-10-25 2022-10-26 2022-11-01 2022-11-02 2022-11-03
    2022-11-06 2022-11-08 2022-12-01 2022-12-02 2022-12-31 2023-01-01 2023-01-29 2023-01-30 2023-02-14 2023-02-15
    2023-02-26 2023-02-27 2023-02-28 2023-03-01 2023-03-02 2023-03-12 2099-05-01 2099-05-08
""".split()
SECONDS_INTO_DAY = (
    0,
    0,
    0.000001,
    1799.5,
    1800,
    1800.000001,
    3600,
    3601,
    5400,
    7200,
    9000,
    10800,
    86399.999999,
)
DELAYS = (
    0,
    0,
    1,
    -1,
    -0.5,
    3600,
    3600.5,
    3601,
    86401,
    200_000,
    604800,
    604800.000001,
    3_000_000,
    9_000_000,
)

TRACKERS = (
    *(
        "unknown",
        "UNKNOWN",
        "unknown ",
        "MyTarget",
        "MyTarget",
        "Яндекс.Директ",
        "ЯНДЕКС.ДИРЕКТ_QR",
        "яндекс-директ",
    ),
    *(
        "telegram_posev",
        "smm telegram-posev",
        "vk_agency",
        "vk_posev",
        "affiliate_vk",
        "april",
        "flyer_qr",
    ),
    *(
        "",
        "Поиск",
        "other",
        UNKNOWN_CHANNEL,
        '🎸\njam,\r\n"\0"',
        "～",
        "x" * 1500 + "vk",
    ),
)
UTM_TAGS = (
    "yandex",
    "yandex",
    "Yandex",
    "yandex ",
    "VK_posev",
    "",
    "back\\slash",
    "Поиск",
    UNKNOWN_CHANNEL,
    None,
    None,
)
EVENT_NAMES = (
    *[BOOKING_EVENT] * 4,
    "venue_view",
    "venue_view",
    "slot_select",
    "checkout_start",
    BOOKING_EVENT + " ",
)
SPHERES = (ROOMS, ROOMS, HALLS, STUDIOS, "нет", "", UNKNOWN_SPHERE)
PAYLOADS = (
    *['{"SPHERE":{"id":"ID"}}'] * 8,
    *['{"id":"ID"}'] * 3,
    *(
        '{"SPHERE":{"id":ID}}',
        '{"SPHERE": {"id": "ID"}}',
        '{"SPHERE":{"id":"ID',
        '{"SPHERE":{"order":{"id":"ID"}}}',
    ),
    *('{"SPHERE":{"id":"ID",\n"note":"a"}}', '":{ {"', ""),
)
BROWSING_PAYLOADS = (
    *(
        f'{{"venue":"{name}","push":"{name}"}}'
        for name in ("v1", "v1", "V1", "v2", "", "～", "🎸\n")
    ),
    *('{"venue": "spaced","push": "spaced"}', '{"push":"p","venue":"cut off', "{}"),
)
INTEGER_STRINGS = (
    "0",
    "1",
    "2",
    "7",
    "7.0",
    " 13 ",
    "100",
    "-3",
    "007",
    "999999999",
    "1.5",
    "1e3",
    "",
    "5\n",
    "+1",
)
AMOUNTS = (
    *(
        "0",
        "100",
        "2.01",
        "804",
        "804.00",
        "-250.5",
        "0.0001",
        "3000000000",
        " 99999999999999.9999",
    ),
    *("1.23456", "7,5"),
)
DUPLICATE_CLICKS = [(datetime(2022, 11, 6, 1, 30), "april")] * 40
MALFORMED_DATES = ("", "14.12.2022", "2023-02-30", "2022-1-5", "\t2022-11-01")


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def pick(pool: Sequence) -> object:
        return None if rng.random() < 0.06 else rng.choice(pool)

    def pick_skewed(pool: Sequence) -> object:
        return pool[0] if rng.random() < 1 / 3 else pick(pool)

    device_ids = ["18446744073709551615", "", *(f"d{i}" for i in range(120))]
    order_ids = [
        "000000000000",
        "0",
        "",
        "1234567890",
        "12345678901",
        *(f"4100000{i:05d}" for i in range(300)),
    ]

    def make_times() -> tuple:
        """Return a random epoch timestamp, event time and receive time."""
        event_time = datetime.fromisoformat(rng.choice(DAYS)) + timedelta(
            seconds=rng.choice(SECONDS_INTO_DAY)
        )
        timestamp = to_epoch_seconds(event_time) + rng.choice((0, 0, 0, 10800, -10800))
        return (
            pick([timestamp]),
            pick([event_time]),
            pick([event_time + timedelta(seconds=rng.choice(DELAYS))]),
        )

    def make_date_string() -> str | None:
        day = rng.choice(DAYS)
        return pick(
            [*[day] * 9, f" {day} 10:30", f"{day}T00", rng.choice(MALFORMED_DATES)]
        )

    def make_event() -> tuple:
        timestamp, event_time, receive_time = make_times()
        payload = rng.choice(PAYLOADS).replace("SPHERE", rng.choice(SPHERES))
        payload = payload.replace("ID", pick_skewed(order_ids) or "")
        return (
            pick_skewed(device_ids),
            timestamp,
            event_time,
            pick(EVENT_NAMES),
            pick([payload]),
            receive_time,
        )

    def make_browsing_event() -> tuple:
        timestamp, event_time, receive_time = make_times()
        event_name = rng.choice(["venue_view", "checkout_start", "push_open"])
        return (
            pick_skewed(device_ids[:9]),
            timestamp,
            event_time,
            event_name,
            pick(BROWSING_PAYLOADS),
            receive_time,
        )

    def make_install() -> tuple:
        timestamp, install_time, receive_time = make_times()
        return (
            pick_skewed(device_ids),
            timestamp,
            install_time,
            pick(TRACKERS),
            receive_time,
        )

    def make_web_session() -> tuple:
        order_id = rng.choice([None, pick_skewed(order_ids)])
        return (
            make_date_string(),
            order_id,
            pick(["mobile", "tv"]),
            pick(UTM_TAGS),
            pick(["organic", "ad"]),
            pick(INTEGER_STRINGS),
        )

    def make_ad_spend() -> tuple:
        source = pick(["yandex", "yandex", "mytarget", "vk_ads", "Поиск", "tg-ads"])
        campaign = pick(["app_iOS", "studios", *(f"search {i}" for i in range(25))])
        return (
            make_date_string(),
            source,
            campaign,
            pick(INTEGER_STRINGS),
            pick(AMOUNTS),
        )

    def make_crm_record() -> tuple:
        status = pick(["10", "10", "10.0", "11", "11", "1", "n/a"])
        sphere = pick([*SPHERE_IDS.values(), "UUID-ROOMS"])
        return (
            pick_skewed(order_ids),
            make_date_string(),
            status,
            sphere,
            pick(AMOUNTS),
            pick(["app", "App", "web", ""]),
        )

    def generate_rows(count: int, make_row: Callable[[], tuple]) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        rows += rng.choices(rows, k=count // 6)
        rng.shuffle(rows)
        return rows

    tables = {
        "app_events": generate_rows(2500, make_event),
        "installs": generate_rows(400, make_install),
        "tracker_clicks": generate_rows(800, lambda: (make_times()[1], pick(TRACKERS)))
        + DUPLICATE_CLICKS,
        "web_sessions": generate_rows(700, make_web_session),
        "ad_spend": generate_rows(700, make_ad_spend),
        "crm_orders": generate_rows(900, make_crm_record),
    }
    tables["app_events"] += generate_rows(400, make_browsing_event)
    return tables
