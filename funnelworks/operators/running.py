"""Running sums, minima and maxima over groups that may be too large for one task.

A plain window sorts a whole group in a single task. Here each group is split into blocks along its
sort order, such as hourly blocks per device. A first window, over one pre-aggregated row per block,
computes the aggregate of all preceding blocks. That result is prepended to each block as a seed
row, and a second window then processes each block independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions.numbers import as_column
from funnelworks.operators.stacking import union_by_name


class RunningAggregate(NamedTuple):
    """An input column and an aggregate function that can also be used to merge its own partial results."""

    value: Column
    aggregate: Callable[[str], Column]


def total(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.sum)


def least(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min)


def greatest(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    include_current: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the key's rows up to the current row.

    Rows are ordered by `block`, then by `order`. Null keys form a group like any other. An aggregate
    over no rows, or over only nulls, is null.
    """
    values_df = df.withColumns(
        {"_block": block, **{name: spec.value for name, spec in aggregates.items()}}
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        values_df.groupBy(*keys, "_block")
        .agg(*(spec.aggregate(name).alias(name) for name, spec in aggregates.items()))
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_blocks_window)
                for name, spec in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_opening", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.desc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        union_by_name(values_df, seed_df)
        .withColumns(
            {
                name: spec.aggregate(name).over(running_window)
                for name, spec in aggregates.items()
            }
        )
        .filter(F.isnull("_opening"))
        .drop("_block", "_opening")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, ordered by `block` and then by `order`."""
    return with_running_aggregates(
        df, keys, block, order, **{output_col: total(F.lit(1))}
    )
