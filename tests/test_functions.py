"""Unit tests for column expressions. The malformed payloads and numbers are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelworks import Calendar, RuleBook, SourceRule
from funnelworks.functions.channels import (
    campaign_platform,
    paid_label,
    tracker_platform,
)
from funnelworks.functions.numbers import equal_share, ratio, whole
from funnelworks.functions.payloads import (
    is_valid_order_id,
    payload_order_id,
    payload_sphere,
)
from funnelworks.functions.text_formats import AMOUNT, DAY, WHOLE_NUMBER
from funnelworks.sources.literals import create_small_df
from funnelworks.sources.schemas import SOURCE_RULES
from funnelworks.terms import PAID_LABEL, UNPAID_LABEL
from tests.building import LOOKUPS
from tests.comparing import collect_rows


def texts(spark, values):
    return create_small_df(spark, [(value,) for value in values], "text string")


@pytest.fixture
def rule_book(spark) -> RuleBook:
    return RuleBook.from_table(
        create_small_df(spark, LOOKUPS["source_rules"], SOURCE_RULES.ddl)
    )


@pytest.mark.parametrize(
    ("text_format", "well_formed", "malformed"),
    [
        (
            DAY,
            {
                "2024-02-29": date(2024, 2, 29),
                "  2022-12-01 10:30": date(2022, 12, 1),
                "2022-12-019": date(2022, 12, 1),
            },
            [
                "",
                " ",
                "2023-02-29",
                "2022-13-01",
                "0000-01-01",
                "14.12.2022",
                "2022-1-5",
                "\t2022-12-01",
                "２022-12-01",
            ],
        ),
        (
            WHOLE_NUMBER,
            {"7": 7, " -7.00 ": -7, "007": 7, "999999999": 999_999_999},
            ["", "7.", "7.5", "+7", "1e3", "1000000000", "7\n", "1 000", "٧"],
        ),
        (
            AMOUNT,
            {
                "740": Decimal(740),
                " -0.0001 ": Decimal("-0.0001"),
                "99999999999999.9999": Decimal("99999999999999.9999"),
            },
            ["", "740,00", "NaN", ".5", "5.", "1.23456", "100000000000000"],
        ),
    ],
)
def test_text_formats_validate_and_convert_values(
    spark, text_format, well_formed, malformed
):
    is_malformed = text_format.is_malformed("text")
    df = texts(spark, [None, *well_formed, *malformed])
    assert [row.text for row in df.filter(is_malformed).collect()] == malformed
    converted_df = df.filter(~is_malformed).select("text", text_format.convert("text"))
    assert dict(collect_rows(converted_df)) == {None: None, **well_formed}


def test_payloads_are_parsed_as_literal_text(spark):
    expected = [
        ('{"A":{"id":"12345678901"}}', "12345678901", "A", True),
        ('{"A":{"id":"1234567890"}}', "1234567890", "A", False),
        ('{"A":{"id":"123456789😀"}}', "123456789😀", "A", False),
        ('{"A":{"id":"a12345678901"}}', None, "A", False),
        ('{"A":{"id":12345678901}}', None, "A", False),
        ('{"A":{"id":"12345678901', None, "A", False),
        ('{"id":"12345678901"}', "12345678901", None, True),
        ('{"A":{"id":"12345",\n"x":"y"}}', '12345",\n"x":"y', "A", True),
        ('{"A":{"order":{"id":"1"}}}', "1", 'A":{"order', False),
        ('{"A": {"id": "12345678901"}}', None, None, False),
        ('{"":{}}', None, "", False),
        ('{":{', None, None, False),
        ("", None, None, False),
        (None, None, None, False),
    ]
    order_id = payload_order_id("text")
    df = texts(spark, [row[0] for row in expected])
    assert (
        collect_rows(
            df.select(
                "text", order_id, payload_sphere("text"), is_valid_order_id(order_id)
            )
        )
        == expected
    )


def test_large_payload_is_parsed_without_truncation(spark):
    unclosed = '":{' + '{"a' * 300_000
    parsed_df = texts(spark, [unclosed, unclosed + '":{"id":"7"']).select(
        payload_order_id("text"), payload_sphere("text")
    )
    assert collect_rows(parsed_df) == [(None, None), ("7", unclosed[5:])]


def test_classify_uses_first_matching_rule_per_rule_set(spark, rule_book):
    expected = [
        ("telegram_posev", "tg_ads", "tg_ads", None, None),
        ("smm telegram-posev", "tg_posev", "tg_posev", None, None),
        ("VK Agency", "vk_ads", "vk_ads", "vk_ads", "vk_ads"),
        ("vk_posev", "vk_posev", "vk_ads", "vk_ads", "vk_ads"),
        ("affiliate_vk", None, None, "vk_ads", "vk_ads"),
        ("ЯНДЕКС.ДИРЕКТ\n1", "yandex", "yandex", None, None),
        ("Яндекс Директ", None, None, None, None),
        ("yandex", None, None, "yandex", "yandex"),
        ("Yandex", None, None, None, "yandex"),
        ("UNKNOWN", "organic", "organic", None, None),
        ("unknown ", None, None, None, None),
        ("april", "own_pr", "own_pr", None, None),
        ("back\\slash!", None, None, None, "slashed"),
        (None, None, None, None, None),
    ]
    names_df = texts(spark, [row[0] for row in expected])
    classified_df = rule_book.classify(
        names_df, "text", None, a="install", b="click", c="web_order", d="web_visit"
    )
    assert collect_rows(classified_df) == expected


def test_classify_uses_fallback_for_unmatched_names(spark, rule_book):
    classified_df = rule_book.classify(
        texts(spark, ["vk", "", None]), "text", F.col("text"), source="no such set"
    )
    assert collect_rows(classified_df) == [("vk", "vk"), ("", ""), (None, None)]


def test_promoted_rules_come_first_and_keep_their_order(rule_book):
    promoted = rule_book.promote(["vk_posev", "tg_posev"])
    assert [rule.rule_id for rule in promoted.of("click")] == [
        201,
        204,
        200,
        202,
        203,
        205,
        206,
        207,
    ]


def test_rule_patterns_escape_sql_and_regex_metacharacters(spark):
    book = RuleBook([SourceRule(1, "any", "it's (a+b) ${c}_", "odd")])
    classified_df = book.classify(
        texts(spark, ["It's (a+b) ${c}😀", "it's aab ${c}!"]),
        "text",
        None,
        source="any",
    )
    assert [row.source for row in classified_df.collect()] == ["odd", None]


def test_large_rule_table_is_loaded_in_rule_id_order(spark):
    rules = [
        (rule_id, "install", f"name{rule_id}", None, None, False, "any")
        for rule_id in range(6000, 0, -1)
    ]
    book = RuleBook.from_table(create_small_df(spark, rules, SOURCE_RULES.ddl))
    assert [rule.rule_id for rule in book.rules] == list(range(1, 6001))


def test_platform_and_paid_label_classification(spark):
    expected = [
        ("flyer_Qr", "web QR", "web", UNPAID_LABEL),
        ("studios", "mobile", "mobile", UNPAID_LABEL),
        ("app_ANDROID", "mobile", "mobile", UNPAID_LABEL),
        ("vk_posev", "mobile", "web", PAID_LABEL),
        ("tg_ads", "mobile", "web", UNPAID_LABEL),
        ("Yandex", "mobile", "web", UNPAID_LABEL),
        (None, "mobile", "web", UNPAID_LABEL),
    ]
    df = texts(spark, [row[0] for row in expected])
    classified_df = df.select(
        "text", tracker_platform("text"), campaign_platform("text"), paid_label("text")
    )
    assert collect_rows(classified_df) == expected


def test_equal_share_rounds_once_half_away_from_zero(spark):
    cases = {
        ("2.01", 2): "1.01",
        ("-2.01", 2): "-1.01",
        ("100", 3): "33.33",
        ("100", 20001): 0,
        ("100", 20000): "0.01",
    }
    df = create_small_df(
        spark,
        [(Decimal(value), parts) for value, parts in cases],
        "value decimal(28,4), parts long",
    )
    shares_df = df.select(equal_share("value", F.col("parts")))
    assert collect_rows(shares_df) == [(Decimal(share),) for share in cases.values()]


def test_integer_rounding_and_safe_division(spark):
    df = create_small_df(
        spark,
        [(Decimal("2.5"),), (Decimal("-2.5"),), (Decimal(0),)],
        "value decimal(28,4)",
    )
    assert collect_rows(df.select(whole("value"), ratio(F.lit(5), "value"))) == [
        (3, 2.0),
        (-3, -2.0),
        (0, None),
    ]


def test_calendar_rejects_out_of_order_dates():
    with pytest.raises(ValueError, match="lookback_start"):
        Calendar(
            report_start=date(2022, 1, 1),
            lookback_start=date(2022, 2, 1),
            run_day=date(2022, 3, 1),
        )
    with pytest.raises(ValueError, match="run_day"):
        Calendar(
            report_start=date(2022, 3, 1),
            lookback_start=date(2022, 2, 1),
            run_day=date(2022, 3, 1),
        )
