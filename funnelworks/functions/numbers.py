"""Arithmetic and aggregation helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.terms import SHARE_TYPE


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that satisfy `condition`, returning 0 if there are none."""
    return sum_or_zero(F.when(condition, as_column(value)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def whole(value: Column | str) -> Column:
    """Round to the nearest integer, with ties away from zero (HALF_UP). A plain cast would truncate."""
    return F.round(value).cast("bigint")


def equal_share(value: Column | str, num_parts: Column) -> Column:
    """Return `value / num_parts` rounded to two decimal places, with ties away from zero (HALF_UP).

    Casting the operands to narrow decimal types leaves the quotient enough scale to avoid double rounding.
    """
    return F.round(
        as_column(value).cast("decimal(24,4)") / num_parts.cast("decimal(13,0)"), 2
    ).cast(SHARE_TYPE)
