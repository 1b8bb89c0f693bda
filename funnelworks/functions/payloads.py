"""Extract order fields from app event payloads.

A typical booking payload is `{"<sphere>":{"id":"<order id>"}}`. Payloads are parsed with regexes, not
as JSON, so a truncated payload still yields its sphere, and an extracted id includes any fields that
follow it. `audits.payloads` measures the impact.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the order id: from the first string value that starts with a digit to the payload's last quote.
ORDER_ID_PATTERN = r'(?s)":"([0-9].*)"'
# Captures the sphere: from the first {" to the last ":{. The atomic group prevents backtracking to
# other start positions, which keeps matching linear on long payloads.
SPHERE_PATTERN = r'(?s)\A(?>.*?\{")(.*)":\{'

MIN_ORDER_ID_LENGTH = 11


def first_capture(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match, returning null rather than an empty string if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def payload_order_id(payload: Column | str, pattern: str = ORDER_ID_PATTERN) -> Column:
    return first_capture(payload, pattern)


def payload_sphere(payload: Column | str, pattern: str = SPHERE_PATTERN) -> Column:
    sphere = first_capture(payload, pattern)
    # A cheap substring check skips the default regex for the many payloads that have no nested object.
    return (
        F.when(F.contains(payload, F.lit('":{')), sphere)
        if pattern == SPHERE_PATTERN
        else sphere
    )


def payload_text(payload: Column | str, key: str) -> Column:
    """Extract the raw text between the first `"key":"` and the next double quote; null if either is missing."""
    return first_capture(payload, f'"{re.escape(key)}":"([^"]*+)"')


def is_valid_order_id(order_id: Column | str) -> Column:
    """Check that the id has at least `MIN_ORDER_ID_LENGTH` characters; false for null."""
    return F.coalesce(F.length(order_id), F.lit(0)) >= MIN_ORDER_ID_LENGTH
