"""Snapshot the report directory that dashboards read after each job that updates it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.jobs.backfill import funnel_report_backfill
from funnelworks.jobs.publish import read_delivered_report
from funnelworks.jobs.refresh import refresh_report
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.scratch import materialize, create_scratch_dir
from funnelworks.sources.store import Store


def dashboard_report_folder(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Return snapshots of `<store>/report`, labeled by `stage`.

    The stages are an initial run as of two days before the run day, a refresh, a backfill and a rerun of the backfill.
    """
    funnel, store_dir = Funnel.open(
        spark, data_dir, calendar
    ), store_dir or create_scratch_dir(spark, "store")
    earlier_funnel = funnel.as_of(calendar.run_day - timedelta(days=2))
    jobs = {
        "first": lambda: refresh_report(earlier_funnel, Store(spark, store_dir)),
        "refresh": lambda: refresh_report(funnel, Store(spark, store_dir)),
        "backfill": lambda: funnel_report_backfill(
            spark, data_dir, calendar, store_dir
        ),
        "rerun": lambda: funnel_report_backfill(spark, data_dir, calendar, store_dir),
    }
    snapshots = []
    for stage, run_job in jobs.items():
        run_job()
        report_df = read_delivered_report(Store(spark, store_dir))
        snapshots.append(
            materialize(report_df.select(F.lit(stage).alias("stage"), "*"), "dashboard")
        )
    return union_by_name(*snapshots)
