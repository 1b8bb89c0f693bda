"""Deduplicate to one row per key.

These operators use aggregates rather than ranking windows: partial aggregation reduces each input partition
to one candidate per key before the shuffle, so a hot key's rows are never all sent to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_sort_key(order: Sequence[str], carry: Sequence[str] = ()) -> Column:
    """Build a struct that sorts by the `order` columns, nulls last, and also includes the `carry` columns."""
    sort_fields = [
        f"`{column}` IS NULL AS `{column}_is_null`, `{column}`" for column in order
    ]
    return F.expr(
        f"struct({', '.join(sort_fields + [f'`{column}`' for column in carry])})"
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the `order` and `carry` columns of the first row per key, sorted by `order` ascending with nulls last.

    Any additional `aggregates` are computed over all rows of the key.
    """
    return _select_row_per_key(
        df, keys, F.min(nulls_last_sort_key(order, carry)), [*order, *carry], aggregates
    )


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Like `keep_first`, but keep the greatest row by `order`. Non-null values still take precedence over nulls."""
    return _select_row_per_key(
        df, keys, F.max(F.struct(*order, *carry)), [*order, *carry], aggregates
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    columns: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            row_selector.alias("_picked"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, *(f"_picked.{column}" for column in columns), *aggregates)
    )
