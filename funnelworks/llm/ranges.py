"""Deterministic range partitioning.

Spark's range partitioner samples randomly, so its bounds vary between runs. Here, candidate bounds are sampled by key
hash with probability proportional to row size, which gives reproducible ranges of roughly equal size in bytes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.shipping import ship_package

SAMPLES_PER_RANGE = 16
KEY_DTYPE = np.dtype([("unnamed", "?"), ("id", "i8"), ("tag", "i8")])


def compute_range_bounds(
    sizes: DataFrame, range_bytes: int, min_ranges: int
) -> np.ndarray:
    """Compute range bounds from rows of `key` (see `KeyedRows`) and `size`. Collects about 16 keys per range."""
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    num_samples = SAMPLES_PER_RANGE * max(
        min_ranges, math.ceil(total_bytes / range_bytes)
    )
    hash_fraction = F.pmod(F.xxhash64("key"), F.lit(1 << 52)) / (1 << 52)
    sampled_keys = (
        sizes.filter(hash_fraction < F.col("size") * (num_samples / total_bytes))
        .select("key")
        .toArrow()
    )
    return np.sort(keys_to_bounds(sampled_keys["key"].combine_chunks()))[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]


def count_preceding_bounds(bounds: np.ndarray, inclusive: bool = True) -> Column:
    """Count the bounds less than each row's `key`, or less than or equal to it if `inclusive`."""
    ship_package(SparkSession.active())

    def count(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                bounds, keys_to_bounds(keys), "right" if inclusive else "left"
            ),
            pa.int32(),
        )

    return F.arrow_udf(count, "int")("key")


def partition_by_range(df: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Add the `range` index of each row's key and repartition to one partition per range."""
    return df.withColumn("range", count_preceding_bounds(bounds)).repartitionById(
        len(bounds) + 1, "range"
    )


def keys_to_bounds(keys: pa.StructArray) -> np.ndarray:
    return np.rec.fromarrays(
        [keys.field("unnamed"), keys.field("id").fill_null(0), keys.field("tag")],
        KEY_DTYPE,
    )
