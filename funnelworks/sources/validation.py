"""Validate raw rows and quarantine malformed records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.config import Calendar
from funnelworks.operators.stacking import union_by_name
from funnelworks.sources.schemas import TableSpec


def is_malformed(spec: TableSpec) -> Column:
    """Return a predicate for raw rows with any malformed date or number."""
    checks = [
        text_format.is_malformed(column)
        for column, text_format in spec.text_formats.items()
    ]
    return reduce(or_, checks) if checks else F.lit(False)


def is_in_period(spec: TableSpec, calendar: Calendar) -> Column:
    """Return a predicate for raw rows with a non-null date on or after the table's start date, if it has one."""
    start_date = spec.first_day(calendar)
    return spec.day().isNotNull() if start_date is None else spec.day() >= start_date


def get_valid_rows(raw_df: DataFrame, spec: TableSpec, calendar: Calendar) -> DataFrame:
    """Return the well-formed rows within the period, with date and numeric strings cast to their types."""
    cast_exprs = {
        column: text_format.convert(column)
        for column, text_format in spec.text_formats.items()
    }
    # Invalid calendar dates parse to null and fail the period filter, so pattern checks suffice for the rest.
    format_checks = [
        F.isnull(column) | text_format.fits(column)
        for column, text_format in spec.text_formats.items()
    ]
    return raw_df.filter(
        reduce(and_, format_checks, is_in_period(spec, calendar))
    ).withColumns(cast_exprs)


def get_rejected_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return malformed rows unchanged, adding `table_name` and a `reason` that lists the invalid columns alphabetically."""
    reasons = [
        F.when(spec.text_formats[column].is_malformed(column), column)
        for column in sorted(spec.text_formats)
    ]
    return raw_df.filter(is_malformed(spec)).select(
        F.lit(spec.name).alias("table_name"),
        F.concat_ws(",", *reasons).alias("reason"),
        *spec.columns,
    )


def quarantine(raw_tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union the malformed rows of several tables, filling missing columns with null."""
    return union_by_name(
        *(
            get_rejected_rows(df, spec)
            for spec, df in raw_tables.items()
            if spec.text_formats
        )
    )
