"""Skew-resistant aggregations, joins and writes for data in which a few hot keys hold most of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.stacking import union_by_name
from funnelworks.scratch import materialize
from funnelworks.sizing import (
    BROADCAST_KEYS_CONF,
    ROWS_PER_TASK_CONF,
    broadcast_if_small,
    get_shuffle_partitions,
    get_size_setting,
)

# Approximate number of rows that hot key detection samples from a key large enough to fill one task.
SAMPLES_PER_TASK = 100
# Cap on a key's salts per shuffle partition. More salts would not improve the distribution.
SALTS_PER_PARTITION = 8
# Spark measures partitions in compressed bytes and so underestimates duplicate rows. Each value is therefore pre-split
# into up to WRITE_BUCKETS buckets, each fed by runs of PARTITIONS_PER_BUCKET consecutive input partitions.
WRITE_BUCKETS = 8
PARTITIONS_PER_BUCKET = 8


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash (`_key`) and required task count (`_tasks`) of each key that is too large for one task.

    Counts are estimated from a sample. The estimate only affects partitioning, never query results,
    so the output can be passed as `hot` to several steps, which would otherwise each sample the data.
    """
    sample_interval = math.ceil(
        get_size_setting(df.sparkSession, ROWS_PER_TASK_CONF) / SAMPLES_PER_TASK
    )
    sample_df = df.select(F.xxhash64(*keys).alias("_key")).sample(
        fraction=1 / sample_interval, seed=0
    )
    return _tasks_needed(
        sample_df.groupBy("_key").agg((F.count("*") * sample_interval).alias("rows"))
    )


def find_hot_fan_out_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `hot_keys`, but for the output rows of `fan_out_join`, which are counted rather than sampled."""
    key_hash = F.xxhash64(*keys).alias("_key")
    combined_df = union_by_name(
        left_df.select(key_hash, "copies"),
        right_df.select(key_hash, F.lit(1).alias("partners")),
    )
    output_row_count = F.expr(
        "coalesce(sum(double(copies)), 1) * coalesce(sum(partners), 1) AS rows"
    )
    return _tasks_needed(combined_df.groupBy("_key").agg(output_row_count))


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Compute `transform(rows)` with fewer shuffles. All of its groupings and windows must include `keys`.

    Non-skewed keys are shuffled once, and every step of the transform reuses that partitioning. Hot keys
    are shuffled once per step instead, with partial aggregation before each shuffle.
    """
    hot = hot_keys(rows, keys) if hot is None else hot
    is_hot_key = F.xxhash64(*keys) == F.col("_key")
    non_skewed_df = rows.join(hot, is_hot_key, "anti").repartition(*keys)
    return union_by_name(
        transform(non_skewed_df), transform(rows.join(hot, is_hot_key, "semi"))
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, in which any key may be hot, to a `lookup_df` that has few rows per key.

    Each hot key is salted across as many tasks as it needs, and only the lookup rows of hot keys
    are replicated. The salt comes from a row's input partition ID rather than its content or a
    random number, so identical rows are distributed too and task retries are deterministic.
    The lookup table has no broadcast hint, so Spark broadcasts it only if its measured size is small.
    """
    if how not in ("left", "inner", "semi"):
        raise ValueError(f"a {how} join cannot be salted")
    hot = hot_keys(rows, keys) if hot is None else hot
    join_keys = [*keys, "_salt"]
    rows = _with_salt_count(rows, keys, hot).withColumn(
        "_salt", F.spark_partition_id() % F.col("_tasks")
    )
    lookup_df = _replicate_per_salt(lookup_df, keys, hot)
    joined_df = (
        null_safe_join(rows, lookup_df, join_keys, how)
        if null_safe
        else rows.join(lookup_df, join_keys, how)
    )
    return joined_df.drop("_tasks", "_salt")


def fan_out_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Left join two DataFrames when the output may be far larger than the input.

    Each distinct row of `left_df` represents `copies` identical rows, and a key may also have many rows
    in `right_df`. The output has one row per copy and match; `copy` is the 0-based index of the copy.

    Spark sizes tasks by their input, so it would produce all output rows of a key in one task. Here the
    output rows are counted first, and the copies of a hot key are distributed across several tasks.
    Rows are exploded only after the last shuffle. Counting requires an extra scan of both sides,
    unless the result of `find_hot_fan_out_keys` is passed as `hot`.
    """
    hot = find_hot_fan_out_keys(left_df, right_df, keys) if hot is None else hot
    num_tasks = F.col("_tasks")
    first_copy = F.col("_first_copy")
    last_copy = F.col("copies") - 1
    return (
        _with_salt_count(left_df, keys, hot)
        .withColumn(
            "_first_copy",
            F.explode(F.sequence(F.lit(0), F.least(last_copy, num_tasks - 1))),
        )
        .withColumn(
            "_salt",
            F.pmod(F.hash(*left_df.columns) + first_copy, num_tasks).cast("int"),
        )
        .repartition(get_shuffle_partitions(left_df.sparkSession), *keys, "_salt")
        .join(_replicate_per_salt(right_df, keys, hot), [*keys, "_salt"], "left")
        .withColumn("copy", F.explode(F.sequence(first_copy, last_copy, num_tasks)))
        .drop("_first_copy", "_tasks", "_salt")
    )


def materialize_keys(rows: DataFrame) -> DataFrame:
    """Deduplicate and materialize keys for a semi join with a large table, broadcasting them if they are small.

    Otherwise Spark would shuffle the large table before discovering that the key set is small.
    """
    return broadcast_if_small(materialize(rows.distinct(), "keys"))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def cluster_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by `partition_col` so that a partitioned write produces few files.

    Rows are rebalanced by measured size, which splits a skewed value across several tasks.
    """
    bucket = F.floor(F.spark_partition_id() / PARTITIONS_PER_BUCKET) % WRITE_BUCKETS
    return (
        df.withColumn("_lane", bucket)
        .hint("rebalance", partition_col, "_lane")
        .drop("_lane")
    )


def _tasks_needed(rows_per_key: DataFrame) -> DataFrame:
    """Compute task counts for hot keys eagerly, so both join sides agree. Spark prunes joins with an empty result."""
    spark = rows_per_key.sparkSession
    rows_per_task = get_size_setting(spark, ROWS_PER_TASK_CONF)
    max_tasks = SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    hot = rows_per_key.filter(F.col("rows") > rows_per_task).selectExpr(
        "_key", f"int(least(ceil(rows / {rows_per_task}), {max_tasks})) AS _tasks"
    )
    broadcast_limit = get_size_setting(spark, BROADCAST_KEYS_CONF)
    collected_keys = hot.limit(broadcast_limit + 1).toArrow()
    if len(collected_keys) > broadcast_limit:
        return materialize(hot, "hot-keys")
    return spark.createDataFrame(collected_keys, hot.schema).hint("broadcast")


def _with_salt_count(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    joined_df = rows.join(hot, F.xxhash64(*keys) == F.col("_key"), "left")
    return joined_df.withColumn("_tasks", F.expr("coalesce(_tasks, 1)")).drop("_key")


def _replicate_per_salt(
    df: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    return (
        _with_salt_count(df, keys, hot)
        .withColumn("_salt", F.expr("explode(sequence(0, _tasks - 1))"))
        .drop("_tasks")
    )
