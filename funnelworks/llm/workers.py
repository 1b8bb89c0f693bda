"""Helpers for running vectorized Python functions over texts on the executors, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.shipping import ship_package

# Intermediate arrays take about 20x the text size, so this bounds worker memory regardless of Spark's batch size.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return slices of consecutive rows whose sizes sum to about `target_size`. Rows are never split."""
    bounds = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *bounds.tolist(), len(sizes)])
        if start < end
    ]


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def valid_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_text(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF of type `return_type`, passing it arrays of complete, non-null texts."""
    ship_package(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(valid_text(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
