"""Shuffle partition sizing and broadcast thresholds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from funnelworks.sources.folders import Folder

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024

# A stored table is broadcast only if its total file size is below this threshold.
BROADCAST_BYTES_CONF = "spark.funnelworks.broadcastBytes"
# Maximum row count for broadcasting a computed DataFrame of keys.
BROADCAST_KEYS_CONF = "spark.funnelworks.broadcastKeys"
# Keys with more rows than this are treated as skewed and split across tasks.
ROWS_PER_TASK_CONF = "spark.funnelworks.rowsPerTask"
# Maximum number of keys to push down as literals in a scan filter.
PUSHDOWN_KEYS_CONF = "spark.funnelworks.pushedKeys"

SIZING_DEFAULTS = {
    BROADCAST_BYTES_CONF: 10 * 1024 * 1024,
    BROADCAST_KEYS_CONF: 100_000,
    ROWS_PER_TASK_CONF: 100_000,
    PUSHDOWN_KEYS_CONF: 20_000,
}


def get_size_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(SIZING_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    )


def derive_partition_settings(
    spark: SparkSession, folders: Iterable[str]
) -> dict[str, int]:
    """Return settings that scale the shuffle partition count to the input size, or {} if it is already configured."""
    if spark.conf.get(INITIAL_PARTITIONS_CONF, None) or spark.conf.get(
        SHUFFLE_PARTITIONS_CONF, None
    ):
        return {}
    size_bytes = sum(Folder(spark, path).size() for path in folders)
    return {
        SHUFFLE_PARTITIONS_CONF: max(
            size_bytes // INPUT_BYTES_PER_PARTITION,
            spark.sparkContext.defaultParallelism,
        )
    }


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the input size of `df` from plan statistics, without running a job. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def broadcast_if_small(
    lookup_df: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a stored table of distinct rows if it is small; larger tables use a shuffle join.

    For a computed lookup, pass a stored table with about the same row count as `bounded_by` to use its size instead.
    """
    size_bytes = estimate_size_bytes(lookup_df if bounded_by is None else bounded_by)
    return (
        lookup_df.hint("broadcast")
        if size_bytes < get_size_setting(lookup_df.sparkSession, BROADCAST_BYTES_CONF)
        else lookup_df
    )
