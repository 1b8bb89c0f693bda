"""Test the payload field inventory. The malformed payloads used here are synthetic."""

from __future__ import annotations

from datetime import date

from funnelworks.audits.payload_fields import payload_field_inventory
from tests.building import event, write_tables
from tests.comparing import assert_same_rows


def test_finds_all_leaf_fields_and_flags_invalid_json(spark, tmp_path):
    invalid_payloads = [
        "",
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1} x',
        '{"a":"\n"}',
        "[1,]",
        "01",
        "[" * 30_000,
    ]
    leaves_by_payload = {
        ' {"a": {"b": [1, 2.5e9, "x", [true], {}]}, "c": null} ': [
            *(("$.a.b[]", value_type) for value_type in ("number", "string", "object")),
            ("$.a.b[][]", "boolean"),
            ("$.c", "null"),
        ],
        '{"a":1,"a":{"hidden":2},"\\u0061":"x"}': [("$.a", "number")],
        '{"к\\"люч.":[],"":false,"\\ud800":0}': [
            ('$.к"люч.', "array"),
            ("$.", "boolean"),
            ("$.�", "number"),
        ],
        "9" * 5000: [("$", "number")],
        "{}": [("$", "object")],
        '{"k":[' * 15_000
        + '"]",{}'
        + "]}"
        * 15_000: [
            ("$" + ".k[]" * 15_000, value_type) for value_type in ("string", "object")
        ],
        **dict.fromkeys(invalid_payloads, [("$", "invalid")]),
    }
    events = [
        event("d", "2022-11-01", str(i), payload)
        for i, payload in enumerate(leaves_by_payload)
    ]
    inventory_df = payload_field_inventory(
        spark, write_tables(tmp_path, app_events=events)
    )
    expected = [
        (str(i), *leaf)
        for i, leaves in enumerate(leaves_by_payload.values())
        for leaf in leaves
    ]
    assert_same_rows(inventory_df.select("event_name", "path", "value_type"), expected)


def test_reports_payload_share_and_first_and_last_seen_dates_per_field(spark, tmp_path):
    payloads = [
        (1, '{"ids":[1,2]}'),
        (1, '{"ids":[1,2]}'),
        (3, '{"ids":[3,"4"]}'),
        (9, "{"),
        (9, None),
    ]
    events = [event("d", f"2022-11-0{day}", None, payload) for day, payload in payloads]
    events.append(event("d", "2022-10-24", None, '{"too_early":1}'))
    assert_same_rows(
        payload_field_inventory(spark, write_tables(tmp_path, app_events=events)),
        [
            (None, "$.ids[]", "number", 3, 0.75, date(2022, 11, 1), date(2022, 11, 3)),
            (None, "$.ids[]", "string", 1, 0.25, date(2022, 11, 3), date(2022, 11, 3)),
            (None, "$", "invalid", 1, 0.25, date(2022, 11, 9), date(2022, 11, 9)),
        ],
    )
