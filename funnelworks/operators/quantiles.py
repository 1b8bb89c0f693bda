"""Exact quantiles of integers, without collecting a group's values in a single task.

Rows are first counted per value. Cumulative ranks are then computed over the histogram in blocks of
values, so a quantile becomes an ordinary aggregate: the smallest value that reaches the required rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.operators.running import with_running_aggregates, total
from funnelworks.operators.skew import null_safe_join

VALUES_PER_BLOCK = 65_536


def build_ranked_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    few_values: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Build a histogram with one row per key and value, to be aggregated by key with `quantile` or `median`.

    `frequency` is the row count for the value; null values are kept with a frequency of 0. Any additional
    `aggregates` are computed per value. Set `few_values` for low-cardinality values, such as day
    counts, to rank with a single window per key.
    """
    histogram = df.groupBy(*keys, value).agg(
        F.count(value).alias("frequency"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    key_window = Window.partitionBy(*keys)
    if few_values:
        return histogram.withColumns(
            {
                "_rank": F.sum("frequency").over(key_window.orderBy(value)),
                "_size": F.sum("frequency").over(key_window),
            }
        )
    histogram = histogram.withColumn("_range", F.floor(F.col(value) / VALUES_PER_BLOCK))
    group_sizes = (
        histogram.groupBy(*keys, "_range")
        .agg(F.sum("frequency").alias("_size"))
        .withColumn("_size", F.sum("_size").over(key_window))
    )
    ranked = with_running_aggregates(
        histogram, keys, F.col("_range"), [value], _rank=total("frequency")
    )
    return null_safe_join(ranked, group_sizes, [*keys, "_range"]).drop("_range")


def quantile(value: str, percent: int) -> Column:
    """Return the smallest value with at least `percent`% of the group's values at or below it."""
    return F.min(F.when(F.col("_rank") * 100 >= F.col("_size") * percent, F.col(value)))


def median(value: str) -> Column:
    """Return the middle value, or the mean of the two middle values for an even count."""
    upper_median = F.min(F.when(F.col("_rank") * 2 > F.col("_size"), F.col(value)))
    return (quantile(value, 50).cast("double") + upper_median) / 2
