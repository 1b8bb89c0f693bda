"""Audit ad spend that has no matching traffic or installs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import sum_or_zero, sum_where
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.sources.schemas import SOURCE_LABELS
from funnelworks.terms import CHANNEL_KEY, CHANNEL_DAY_KEY, MONEY_TYPE


def unmatched_spend(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sum the spend per source and platform on days with no matching clicks, visits or installs.

    Spend is joined on its raw source value, so a misspelled source never matches its traffic.
    `likely_source` is the source code whose name or label matches after normalization. If it equals
    the source itself, a broader rule may be capturing the traffic; see `source_rule_coverage`.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    active_keys = (
        union_by_name(funnel.daily_traffic, funnel.daily_installs)
        .select(*CHANNEL_DAY_KEY)
        .distinct()
    )
    source_lookup = (
        funnel.tables[SOURCE_LABELS]
        .withColumn(
            "letters",
            F.explode(F.array(_normalize_name("source"), _normalize_name("label"))),
        )
        .groupBy("letters")
        .agg(F.min("source").alias("likely_source"))
    )
    is_unmatched = F.isnull("is_active")
    return (
        funnel.in_period(funnel.daily_spend)
        .join(
            active_keys.withColumn("is_active", F.lit(True)),
            list(CHANNEL_DAY_KEY),
            "left",
        )
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("*").alias("days"),
            F.count_if(is_unmatched).alias("unmatched_days"),
            sum_or_zero("cost").cast(MONEY_TYPE).alias("cost"),
            sum_where(is_unmatched, "cost").cast(MONEY_TYPE).alias("unmatched_cost"),
        )
        .filter(F.col("unmatched_days") > 0)
        .join(source_lookup, _normalize_name("source") == F.col("letters"), "left")
        .drop("letters")
    )


def _normalize_name(column: str) -> Column:
    return F.regexp_replace(F.lower(column), r"\P{L}", "")
