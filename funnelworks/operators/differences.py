"""Table diff operators: net sums, changed rows and new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.skew import materialize_keys
from funnelworks.operators.stacking import union_by_name


def compute_net_sums(
    keys: Sequence[str], gained: DataFrame, lost: DataFrame | None = None
) -> DataFrame:
    """Sum each non-key column of `gained` per key and subtract its sum in `lost`, preserving data types."""
    measure_types = {name: dtype for name, dtype in gained.dtypes if name not in keys}
    if lost is not None:
        gained = union_by_name(
            gained,
            lost.withColumns(
                {name: -F.col(name) for name in lost.columns if name in measure_types}
            ),
        )
    sum_exprs = [
        F.expr(f"CAST(sum(`{name}`) AS {dtype}) AS `{name}`")
        for name, dtype in measure_types.items()
    ]
    return gained.groupBy(*keys).agg(*sum_exprs)


def find_changed_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two tables, with non-key columns in `_before` and `_after` structs.

    Both tables must be unique by key. A struct is null if its table lacks the key. Key and value comparisons are null-safe.
    """
    value_struct = F.struct(*(column for column in after.columns if column not in keys))
    combined = union_by_name(
        before.select(*keys, value_struct.alias("_before")),
        after.select(*keys, value_struct.alias("_after")),
    )
    paired = combined.groupBy(*keys).agg(
        F.max("_before").alias("_before"), F.max("_after").alias("_after")
    )
    return paired.filter("_before IS DISTINCT FROM _after")


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing_df`, using null-safe comparison.

    A semi-join on row hashes filters out nearly all of `existing_df` before the shuffle that compares full rows.
    """
    row_hash = F.xxhash64(*df.columns)
    existing_df = existing_df.join(
        materialize_keys(df.select(row_hash.alias("_hash"))),
        row_hash == F.col("_hash"),
        "semi",
    )
    grouped = union_by_name(df, existing_df.withColumn("_seen", F.lit(True))).groupBy(
        *df.columns
    )
    return (
        grouped.agg(F.count("_seen").alias("_seen")).filter("_seen = 0").drop("_seen")
    )
