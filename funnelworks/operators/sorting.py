"""Global sort with consecutive row numbers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.scratch import materialize_preserving_partitions

# monotonically_increasing_id stores the row offset within a partition in this many low bits.
ROW_OFFSET_BITS = 33


def sort_and_number(
    df: DataFrame, sort_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Sort by `sort_cols`, which should have few ties, and prepend a 1-based row number column.

    A row's number is its position in its partition plus the row count of all preceding partitions. The sort
    is therefore the only shuffle, and only one count per partition is collected to the driver.
    """
    sorted_df = materialize_preserving_partitions(df.orderBy(*sort_cols))
    row_counts = dict(
        sorted_df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    return sorted_df.select(
        (
            partition_offset + F.monotonically_increasing_id() % 2**ROW_OFFSET_BITS
        ).alias(output_col),
        "*",
    )
