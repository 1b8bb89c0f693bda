"""Estimate final counts for recent days, accounting for late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio
from funnelworks.functions.payloads import is_valid_order_id
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.sources.schemas import APP_EVENTS, INSTALLS

# A day is considered settled, with no more late rows expected, after this many days.
SETTLING_DAYS = 35


def nowcast_recent_days(
    arrivals: DataFrame, calendar: Calendar, settling_days: int = SETTLING_DAYS
) -> DataFrame:
    """Divide each unsettled day's count by the completeness that settled days had reached at the same age.

    `arrivals` has one row per counted record, with its `measure`, event `date` and `received_on` date.
    """
    age = F.datediff(F.lit(calendar.last_day), "date")
    delay = F.greatest(F.datediff("received_on", "date"), F.lit(0))
    is_settled = age >= settling_days
    measure_window = Window.partitionBy("measure")
    completeness = ratio(
        F.sum("settled").over(measure_window.orderBy("days")),
        F.sum("settled").over(measure_window),
    )
    return (
        arrivals.filter(
            (F.col("received_on") <= calendar.last_day) & (delay <= settling_days)
        )
        .groupBy("measure", F.when(is_settled, delay).otherwise(age).alias("days"))
        .agg(
            F.count_if(is_settled).alias("settled"),
            F.count_if(~is_settled).alias("received"),
        )
        .withColumn("completeness", completeness)
        .filter(F.col("received") > 0)
        .select(
            "measure",
            F.date_sub(F.lit(calendar.last_day), "days").alias("date"),
            "received",
            "completeness",
            ratio("received", "completeness").alias("expected"),
        )
    )


def late_row_nowcast(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the last five weeks' install and app booking counts received before the run day, with expected final counts."""
    funnel = Funnel.open(spark, data_dir, calendar)
    inputs_by_measure = {
        "bookings": (
            APP_EVENTS,
            funnel.events.filter(
                funnel.business.is_booking() & is_valid_order_id("id")
            ),
        ),
        "installs": (
            INSTALLS,
            funnel.installs.filter(F.col("install_timestamp").isNotNull()),
        ),
    }
    arrivals = [
        df.select(
            F.lit(measure).alias("measure"),
            "date",
            spec.arrival_day().alias("received_on"),
        )
        for measure, (spec, df) in inputs_by_measure.items()
    ]
    return nowcast_recent_days(funnel.in_period(union_by_name(*arrivals)), calendar)
