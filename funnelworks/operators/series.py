"""Gap-filled daily time series. A series has one element per day in the date range, so it always fits in a row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.numbers import sums
from funnelworks.functions.times import date_sequence
from funnelworks.sizing import get_shuffle_partitions


def to_daily_series(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], start: date, end: date
) -> DataFrame:
    """Return one row per key with data in the date range, with each measure as a zero-filled array of daily sums."""
    daily_df = (
        df.filter(F.col("date").between(start, end))
        .groupBy(*keys, "date")
        .agg(*sums(*measures))
    )
    # Each entry is padded with zeros for the missing days before it, so the arrays are built in linear time.
    sorted_days = F.sort_array(
        F.collect_list(
            F.struct(F.datediff("date", F.lit(start)).alias("day"), *measures)
        )
    )
    num_days = (end - start).days + 1
    filled_arrays = [
        F.expr(
            f"""concat(
            flatten(transform(_days, (entry, i) -> array_append(
                array_repeat(CAST(0 AS {dtype}), entry.day - coalesce(get(_days, i - 1).day, -1) - 1),
                coalesce(entry.{measure}, CAST(0 AS {dtype}))))),
            array_repeat(CAST(0 AS {dtype}), {num_days} - element_at(_days, -1).day - 1)) AS {measure}"""
        )
        for measure, dtype in daily_df.select(*measures).dtypes
    ]
    # Gap filling multiplies the work, so fix the partition count to stop AQE from coalescing the small input.
    partitioned_df = daily_df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    )
    return (
        partitioned_df.groupBy(*keys)
        .agg(sorted_days.alias("_days"))
        .select(*keys, *filled_arrays)
    )


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], start: date, end: date
) -> DataFrame:
    """Return the result of `to_daily_series` exploded to one row per key and day."""
    series_df = to_daily_series(df, keys, measures, start, end).withColumn(
        "date", date_sequence(start, end)
    )
    return series_df.select(*keys, F.inline(F.arrays_zip("date", *measures)))
