"""Build small input tables for tests. All names, IDs and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from funnelworks.sources.schemas import LOOKUP_TABLES, RAW_TABLES, TableSpec
from funnelworks.sources.tables import table_path
from funnelworks.terms import BOOKING_EVENT

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,4)": pa.decimal128(6, 4),
}

ROOMS = "Комнаты"
HALLS = "Залы"
STUDIOS = "Студии"


def _build_tracker_rules(
    first_id: int, rule_set: str, vk_include: str | None, vk_exclude: str | None
) -> list[tuple]:
    rules = [
        ("%telegram%", None, "%smm%", "tg_ads"),
        ("%telegram_posev%", None, None, "tg_posev"),
        ("%mytarget%", None, None, "mytarget"),
        ("%vk%", vk_include, vk_exclude, "vk_ads"),
        ("%vk_posev%", None, None, "vk_posev"),
        ("%яндекс.директ%", None, None, "yandex"),
        ("unknown", None, None, "organic"),
        ("%PR%", None, None, "own_pr"),
    ]
    return [
        (first_id + i, rule_set, *patterns, False, source)
        for i, (*patterns, source) in enumerate(rules)
    ]


LOOKUPS = {
    "source_rules": [
        *_build_tracker_rules(100, "install", "%agency%", None),
        *_build_tracker_rules(200, "click", None, "%affiliate%"),
        (302, "web_order", "%vk_posev%", None, None, False, "vk_posev"),
        (301, "web_order", "%vk%", None, None, False, "vk_ads"),
        (300, "web_order", "yandex", None, None, True, "yandex"),
        (400, "web_visit", "%yandex%", None, None, False, "yandex"),
        (401, "web_visit", "%vk%", None, None, False, "vk_ads"),
        (402, "web_visit", "back\\slash%", None, None, False, "slashed"),
        (500, "retired", "%", None, None, False, "nothing"),
    ],
    "venue_spheres": [
        ("uuid-rooms", ROOMS, Decimal("0.124")),
        ("uuid-halls", HALLS, Decimal("0.125")),
        ("uuid-studios", STUDIOS, Decimal("0.099")),
    ],
    "source_labels": [
        ("yandex", "Поиск"),
        ("mytarget", "Баннеры"),
        ("tg_ads", "Каналы"),
        ("organic", "Сами"),
    ],
}
SPHERE_IDS = {sphere: uuid for uuid, sphere, _ in LOOKUPS["venue_spheres"]}


def write_rows(path: Path | str, spec: TableSpec, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in spec.columns.items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write all nine tables. Raw tables default to empty, and lookup tables to the rows in `LOOKUPS`."""
    for spec in (*RAW_TABLES, *LOOKUP_TABLES):
        write_rows(
            table_path(str(data_dir), spec),
            spec,
            {**LOOKUPS, **rows}.get(spec.name, []),
        )
    return str(data_dir)


def at(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string)


def to_epoch_seconds(dt: datetime) -> int:
    return int(dt.replace(tzinfo=timezone.utc).timestamp())


def event(
    device: str | None,
    event_time: str,
    name: str | None,
    payload: str | None = "{}",
    received: str = "",
) -> tuple:
    return (
        device,
        to_epoch_seconds(at(event_time)),
        at(event_time),
        name,
        payload,
        at(received or event_time),
    )


def booking(
    device: str | None, event_time: str, sphere: str, order_id: str, received: str = ""
) -> tuple:
    return event(
        device,
        event_time,
        BOOKING_EVENT,
        f'{{"{sphere}":{{"id":"{order_id}"}}}}',
        received,
    )


def install(
    device: str | None, install_time: str, tracker: str | None, received: str = ""
) -> tuple:
    return (
        device,
        to_epoch_seconds(at(install_time)),
        at(install_time),
        tracker,
        at(received or install_time),
    )


def crm_record(
    order_id: str,
    day: str,
    status: int,
    sphere: str,
    total: object,
    channel: str = "app",
) -> tuple:
    return (order_id, day, str(status), SPHERE_IDS[sphere], str(total), channel)
