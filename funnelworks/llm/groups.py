"""Salted joins that attach group aggregates to rows without collecting a whole group in one task.

Each row is hashed to one of 64 salts. A group's aggregates are computed map-side along with a bitmask of the salts
its rows use, then replicated once per used salt. A single-row group costs one copy and a large group is split 64
ways, with no need to detect hot keys. Both sides reach the join through a plain shuffle, which lets Spark split
skewed partitions further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64


def with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)).cast("int")
    )


def collect_salt_mask() -> Column:
    """Aggregate the `salt` values into a bitmask named `salts`."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each row once for every `salt` set in its `salts` bitmask."""
    single_salt_sql = "array(bit_count(salts - 1))"
    multi_salt_sql = (
        f"filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    salts = F.expr(
        f"if(salts > 0 AND bit_count(salts) = 1, {single_salt_sql}, {multi_salt_sql})"
    )
    return groups.withColumn("salt", F.explode(salts)).drop("salts")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Join each row to its group's aggregates, keeping only groups that satisfy `having`. `key` must not be null."""
    salted = with_salt(rows, spread_by)
    groups = salted.groupBy(key).agg(
        collect_salt_mask(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted.join(explode_salts(groups.filter(having)), [key, "salt"]).drop("salt")
