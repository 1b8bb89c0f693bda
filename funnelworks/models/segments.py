"""Audience segments for targeting: devices clustered by volume, frequency and recency of app usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.business import Business
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.times import day_of
from funnelworks.operators.skew import apply_per_key
from funnelworks.plans.events import deduplicate_events
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import APP_EVENTS
from funnelworks.terms import DEVICE

SEGMENT_FEATURES = ("events", "active_days", "bookings", "idle_days")


def compute_segment_features(
    events: DataFrame, calendar: Calendar, business: Business
) -> DataFrame:
    """Count each device's distinct events, active days, bookings and days since last activity, using complete days only."""
    event_date = day_of("event_datetime")
    return (
        deduplicate_events(
            events.filter(F.col(DEVICE).isNotNull() & (event_date < calendar.run_day))
        )
        .groupBy(DEVICE)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(event_date).alias("active_days"),
            F.count_if(business.is_booking()).alias("bookings"),
            F.datediff(F.lit(calendar.last_day), F.max(event_date)).alias("idle_days"),
        )
    )


def fit_segments(devices: DataFrame, num_segments: int) -> Column:
    """Fit k-means on the standardised log features and return an expression for a device's segment.

    The features are small integers, so many devices have the same feature vector. The model is fitted
    on the distinct vectors, weighted by device count. Segments are numbered by increasing activity.
    """
    log_features = [F.log1p(feature) for feature in SEGMENT_FEATURES]
    stats = devices.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return F.lit(0)
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    distinct_points = (
        devices.groupBy(*SEGMENT_FEATURES)
        .count()
        .select(F.array(*scaled_features).alias("features"), "count")
    )
    train_df = materialize(distinct_points, "points").withColumn(
        "features", array_to_vector("features")
    )
    model = KMeans(
        k=min(num_segments, train_df.count()),
        weightCol="count",
        maxIter=100,
        tol=0.005,
        seed=0,
    ).fit(train_df)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(scaled_features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def device_segments(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    num_segments: int = 5,
) -> DataFrame:
    """Return each device with its activity, booking and recency features and its assigned segment."""
    funnel = Funnel.open(spark, data_dir, calendar)
    features_df = apply_per_key(
        funnel.usable(APP_EVENTS),
        [DEVICE],
        lambda df: compute_segment_features(df, calendar, funnel.business),
    )
    features_df = materialize(features_df, "traits")
    return features_df.withColumn("segment", fit_segments(features_df, num_segments))
