"""Data quality and late-arrival checks for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import sum_or_zero, sum_where
from funnelworks.functions.times import DAY, HOUR, WEEK, whole_seconds_between
from funnelworks.operators.quantiles import quantile, build_ranked_histogram
from funnelworks.operators.stacking import union_by_name
from funnelworks.sources.schemas import RAW_TABLES, InputError, TableSpec
from funnelworks.sources.tables import Tables
from funnelworks.sources.validation import is_in_period, is_malformed

ROW_STATUSES = ("rejected", "undated", "early", "usable")

MAX_REJECTED_SHARE = 0.02


def check_inputs(
    tables: Tables, calendar: Calendar, max_rejected_share: float = MAX_REJECTED_SHARE
) -> None:
    """Raise InputError if a raw table has no valid rows for the last completed day, or too many malformed rows.

    In the report, both problems look like a low-traffic day, so run this before publishing. It needs no large shuffle.
    """
    summaries = [
        tables[spec].agg(
            F.lit(spec.name).alias("table_name"),
            F.count_if(~is_malformed(spec) & (spec.day() == calendar.last_day)).alias(
                "last_day_rows"
            ),
            F.zeroifnull(F.avg(is_malformed(spec).cast("int"))).alias("rejected_share"),
        )
        for spec in RAW_TABLES
    ]
    errors = []
    for table_name, last_day_rows, rejected_share in union_by_name(
        *summaries
    ).collect():
        if not last_day_rows:
            errors.append(f"{table_name} has no rows for {calendar.last_day}")
        if rejected_share > max_rejected_share:
            errors.append(f"{rejected_share:.1%} of {table_name} is malformed")
    if errors:
        raise InputError("; ".join(errors))


def summarize_row_quality(
    raw_df: DataFrame, spec: TableSpec, calendar: Calendar
) -> DataFrame:
    """Return a one-row summary of a raw table with counts of rows per status, duplicate rows and missing days."""
    row_status = (
        F.when(is_malformed(spec), "rejected")
        .when(spec.day().isNull(), "undated")
        .when(~is_in_period(spec, calendar), "early")
        .otherwise("usable")
    )
    daily_counts = (
        raw_df.groupBy(*spec.columns)
        .count()
        .groupBy(row_status.alias("verdict"), spec.day().alias("day"))
        .agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_rows"))
    )
    is_usable = F.col("verdict") == "usable"
    day = F.col("day")
    covered_days = F.count_if(
        is_usable & day.between(calendar.report_start, calendar.last_day)
    )
    return daily_counts.agg(
        F.lit(spec.name).alias("table_name"),
        sum_or_zero("rows").alias("input_rows"),
        *(
            sum_where(F.col("verdict") == status, "rows").alias(f"{status}_rows")
            for status in ROW_STATUSES
        ),
        sum_where(is_usable & (day >= calendar.run_day), "rows").alias(
            "unfinished_rows"
        ),
        sum_or_zero(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (calendar.report_days - covered_days).alias("missing_days"),
    )


def input_quality_report(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the malformed, undated, too-early, usable and duplicate rows in each of the six raw tables."""
    tables = Tables.from_folder(spark, data_dir)
    return union_by_name(
        *(summarize_row_quality(tables[spec], spec, calendar) for spec in RAW_TABLES)
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Profile the daily arrival delay of events and installs in seconds, to show how far back metrics can change."""
    tables = Tables.from_folder(spark, data_dir)
    delay_dfs = [
        tables[spec]
        .filter(
            (spec.day() >= calendar.report_start) & F.col(spec.received_at).isNotNull()
        )
        .select(
            F.lit(spec.name).alias("table_name"),
            spec.day().alias("date"),
            whole_seconds_between(spec.dated_by, spec.received_at).alias("delay"),
        )
        for spec in RAW_TABLES
        if spec.received_at
    ]
    group_keys = ["table_name", "date"]
    delay = F.col("delay")
    return (
        build_ranked_histogram(union_by_name(*delay_dfs), group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("row_count"),
            sum_where(delay < 0, "frequency").alias("negative_rows"),
            sum_where(delay > HOUR, "frequency").alias("over_hour"),
            sum_where(delay > DAY, "frequency").alias("over_day"),
            sum_where(delay > WEEK, "frequency").alias("over_week"),
            quantile("delay", 50).alias("delay_p50"),
            quantile("delay", 99).alias("delay_p99"),
        )
    )
