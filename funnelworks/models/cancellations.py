"""Predict the probability that an order is cancelled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.models.regression import (
    encode_category,
    fit_logistic_regression,
    get_last_training_day,
)
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize


def build_order_features(training_df: DataFrame) -> list[Column]:
    """Build features from the attributes known at order time: category, channel, weekday and value.

    The log value is clipped to the 0.5th to 99.5th percentile of the training orders, so a typo cannot dominate.
    """
    categorical_cols = (F.col("sphere"), F.lower("sourcetype"))
    log_total = F.log(F.col("total").cast("double"))
    low, median, high = training_df.agg(
        F.percentile_approx(log_total, [0.005, 0.5, 0.995])
    ).first()[0] or (0.0, 0.0, 0.0)
    return [
        *(
            indicator
            for column in categorical_cols
            for indicator in encode_category(training_df, column)
        ),
        F.weekday("first_date") >= 5,
        log_total.isNull(),
        F.least(
            F.greatest(F.coalesce(log_total, F.lit(median)), F.lit(low)), F.lit(high)
        )
        - median,
    ]


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    training_end: date | None = None,
) -> DataFrame:
    """Predict cancellation probability, training on closed and cancelled orders placed up to `training_end`.

    All later orders are scored. `cancelled` holds the actual outcome and is null while the order is open.
    """
    training_end = training_end or get_last_training_day(calendar)
    funnel = Funnel.open(spark, data_dir, calendar)
    orders_df = funnel.crm_state.select(
        "id",
        "sphere",
        "sourcetype",
        "total",
        "first_date",
        F.when(funnel.business.is_cancelled(), True)
        .when(funnel.business.is_closed(), False)
        .alias("cancelled"),
    )
    orders_df = materialize(orders_df, "orders")
    training_df = orders_df.filter(
        (F.col("first_date") <= training_end) & F.col("cancelled").isNotNull()
    )
    probability = fit_logistic_regression(
        training_df, build_order_features(training_df), F.col("cancelled")
    )
    return orders_df.filter(F.col("first_date") > training_end).select(
        "id", "cancelled", probability.alias("probability")
    )
