"""Cross-device identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.operators.components import connected_components
from funnelworks.operators.picking import keep_first
from funnelworks.operators.skew import salted_join
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize
from funnelworks.terms import DEVICE

# An all-zero order id is a placeholder sent by unrelated devices.
PLACEHOLDER_ID = r"\A0+\z"


def build_device_edges(order_devices: DataFrame) -> DataFrame:
    """Build edges from each device of a shared order to the order's minimum device id, avoiding all-pairs edges."""
    valid_order_devices = order_devices.filter(~F.col("id").rlike(PLACEHOLDER_ID))
    shared_orders = (
        valid_order_devices.groupBy("id")
        .agg(F.min(DEVICE).alias("b"), F.count("*").alias("devices"))
        .filter("devices > 1")
    )
    return salted_join(valid_order_devices, shared_orders, ["id"], "inner").select(
        F.col(DEVICE).alias("a"), "b"
    )


def cluster_devices(funnel: Funnel) -> DataFrame:
    """Return each booking device with its cluster's id (minimum device id), size, and first install source and time."""
    order_devices = materialize(
        funnel.valid_bookings.select("id", DEVICE).dropna().distinct(), "order-reports"
    )
    components = connected_components(
        build_device_edges(order_devices)
    ).withColumnRenamed("node", DEVICE)
    members = (
        order_devices.select(DEVICE)
        .distinct()
        .join(components, DEVICE, "left")
        .join(funnel.first_touch, DEVICE, "left")
        .select(
            DEVICE,
            F.coalesce("component", DEVICE).alias("component"),
            "install_datetime",
            "source",
        )
    )
    members = materialize(members, "cluster-members")
    clusters = keep_first(
        members,
        ["component"],
        ["install_datetime", DEVICE],
        ["source"],
        cluster_id=F.min(DEVICE),
        size=F.count("*"),
    ).selectExpr(
        "component",
        "cluster_id",
        "size AS cluster_size",
        "source AS cluster_source",
        "install_datetime",
    )
    return salted_join(
        members.select(DEVICE, "component"), clusters, ["component"], "inner"
    ).drop("component")


def device_identity_clusters(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Cluster booking devices into customers by shared orders, with each cluster's first-touch source."""
    return cluster_devices(Funnel.open(spark, data_dir, calendar)).drop(
        "install_datetime"
    )
