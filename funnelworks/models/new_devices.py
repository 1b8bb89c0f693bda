"""Predict booking propensity and commission for new devices from their early activity.

Both models train on devices installed up to a cut-off date and score later devices whose outcome is
already known, so each prediction can be compared with the actual result.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.business import Business
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.rules import INSTALL_RULES
from funnelworks.functions.times import DAY, HOUR, seconds, whole_seconds_between
from funnelworks.models.regression import (
    fit_logistic_regression,
    fit_poisson_regression,
    get_last_training_day,
    one_hot,
)
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.terms import (
    CHECKOUT_EVENT,
    COMMISSION_TYPE,
    DEVICE,
    MOBILE,
    SLOT_SELECT_EVENT,
    VENUE_VIEW_EVENT,
)

# Events counted as early-activity features, in addition to bookings, keyed by output column.
COUNTED_EVENTS = {
    "opens": "app_open",
    "push_opens": "push_open",
    "searches": "search",
    "venue_views": VENUE_VIEW_EVENT,
    "favorites": "favorite_add",
    "slots": SLOT_SELECT_EVENT,
    "checkouts": CHECKOUT_EVENT,
    "payment_errors": "payment_error",
}

# Cap on event count features, because shared tablets produce extreme outliers.
COUNT_CAP = 50
# Cap on a device's value in training, as a multiple of the median, because mistyped totals can reach billions.
VALUE_CAP_IN_MEDIANS = 25


def summarize_early_activity(
    devices: DataFrame, events: DataFrame, observation_days: int, business: Business
) -> DataFrame:
    """Return each device with aggregates of its events in the first `observation_days` days after install."""
    summary = (
        salted_join(
            events.select(DEVICE, "event_datetime", "event_name"),
            devices,
            [DEVICE],
            "inner",
        )
        .filter(
            (F.col("event_datetime") - F.col("install_datetime")).between(
                seconds(0), seconds(observation_days * DAY)
            )
        )
        .withColumn("age", whole_seconds_between("install_datetime", "event_datetime"))
        .groupBy(DEVICE)
        .agg(
            *(
                F.count_if(F.col("event_name") == event).alias(name)
                for name, event in COUNTED_EVENTS.items()
            ),
            F.count_if(business.is_booking()).alias("early_bookings"),
            F.count_if(F.col("age") > HOUR).alias("later_events"),
            (F.max("age") / (observation_days * DAY)).alias("last_seen"),
        )
    )
    return devices.join(summary, DEVICE, "left").fillna(0, summary.columns[1:])


def build_device_features(funnel: Funnel, count_cap: int) -> list[Column]:
    """Build feature expressions from the output columns of `summarize_early_activity`."""
    return [
        *one_hot(F.col("source"), funnel.rules.sources(INSTALL_RULES)),
        F.col("ad_category") == MOBILE,
        *(
            F.log1p(F.least(count_col, F.lit(count_cap)))
            for count_col in (*COUNTED_EVENTS, "early_bookings", "later_events")
        ),
        F.col("last_seen"),
    ]


def _select_observed_devices(
    funnel: Funnel, observation_days: int, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return devices acquired in the period whose `horizon_days` have elapsed, and the events for their features."""
    last_install_day = funnel.calendar.last_day - timedelta(days=horizon_days)
    devices = funnel.first_touch.filter(
        F.col("date").between(funnel.calendar.report_start, last_install_day)
    )
    events = funnel.events.filter(
        F.col("date") <= last_install_day + timedelta(days=observation_days)
    )
    devices = devices.select(
        DEVICE, "install_datetime", "date", "source", "ad_category"
    )
    return materialize(devices, "new-devices"), events


def _filter_days_after_install(
    df: DataFrame, devices: DataFrame, time_col: str, start_day: int, end_day: int
) -> DataFrame:
    time_since_install = F.col(time_col) - F.col("install_datetime")
    joined = salted_join(
        df, devices.select(DEVICE, "install_datetime"), [DEVICE], "inner"
    )
    return joined.filter(
        (time_since_install > seconds(start_day * DAY))
        & (time_since_install <= seconds(end_day * DAY))
    )


def booking_propensity(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    training_end: date | None = None,
    count_cap: int = COUNT_CAP,
) -> DataFrame:
    """Predict from a new device's first day the probability that it books in the rest of its first two weeks.

    Scoring starts two weeks after `training_end`, once all training labels are known.
    Event count features are capped at `count_cap`.
    """
    observation_days, horizon_days = 1, 14
    funnel = Funnel.open(spark, data_dir, calendar)
    training_end = training_end or get_last_training_day(calendar)
    devices, events = _select_observed_devices(funnel, observation_days, horizon_days)
    bookings = materialize(
        funnel.valid_bookings.select(DEVICE, "event_datetime"), "bookings"
    )
    horizon_bookings = _filter_days_after_install(
        bookings, devices, "event_datetime", observation_days, horizon_days
    )
    labelled_df = (
        summarize_early_activity(devices, events, observation_days, funnel.business)
        .join(
            horizon_bookings.select(DEVICE)
            .distinct()
            .withColumn("booked", F.lit(True)),
            DEVICE,
            "left",
        )
        .fillna({"booked": False})
    )
    labelled_df = materialize(labelled_df, "labelled-devices")
    train_df = labelled_df.filter(F.col("date") <= training_end)
    probability = fit_logistic_regression(
        train_df, build_device_features(funnel, count_cap), F.col("booked")
    )
    holdout_df = labelled_df.filter(
        F.col("date") > training_end + timedelta(days=horizon_days)
    )
    return holdout_df.select(DEVICE, "booked", probability.alias("probability"))


def device_value_forecast(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    training_end: date | None = None,
    count_cap: int = COUNT_CAP,
    value_cap_in_medians: float = VALUE_CAP_IN_MEDIANS,
) -> DataFrame:
    """Predict from a new device's first three days the commission it generates in the rest of its first 30.

    The model predicts the order count, which is far less noisy than order value, and multiplies it by
    the average commission per order. Event count features are capped at `count_cap`. When computing
    the average, each device's commission is capped at `value_cap_in_medians` times the median.
    """
    observation_days, horizon_days = 3, 30
    funnel = Funnel.open(spark, data_dir, calendar)
    training_end = training_end or get_last_training_day(calendar)
    devices, events = _select_observed_devices(funnel, observation_days, horizon_days)
    outcomes = (
        _filter_days_after_install(
            funnel.app_orders, devices, "booked_at", observation_days, horizon_days
        )
        .join(funnel.crm_state.select("id", "comission"), "id", "left")
        .groupBy(DEVICE)
        .agg(F.count("*").alias("orders"), F.sum("comission").alias("actual"))
    )
    labelled_df = (
        summarize_early_activity(devices, events, observation_days, funnel.business)
        .join(outcomes, DEVICE, "left")
        .withColumns(
            {
                "orders": F.zeroifnull("orders"),
                "actual": F.zeroifnull("actual").cast(COMMISSION_TYPE),
            }
        )
    )
    labelled_df = materialize(labelled_df, "labelled-devices")
    train_df = labelled_df.filter(F.col("date") <= training_end)
    predicted_orders = fit_poisson_regression(
        train_df, build_device_features(funnel, count_cap), F.col("orders")
    )
    predicted_commission = predicted_orders * _estimate_commission_per_order(
        train_df, value_cap_in_medians
    )
    return labelled_df.filter(F.col("date") > training_end).select(
        DEVICE, "actual", predicted_commission.alias("predicted")
    )


def _estimate_commission_per_order(train_df: DataFrame, cap_in_medians: float) -> float:
    commission = F.col("actual").cast("double")
    median_commission = (
        train_df.filter(commission > 0)
        .agg(F.percentile_approx(commission, 0.5))
        .first()[0]
    )
    if median_commission is None:
        return 0.0
    capped_commission = F.least(
        F.greatest(commission, F.lit(0.0)), F.lit(median_commission * cap_in_medians)
    )
    return train_df.agg(F.sum(capped_commission) / F.sum("orders")).first()[0]
