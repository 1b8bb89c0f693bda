"""Load each raw table into a validated, typed and classified table partitioned by date.

Each load validates its input against the declared schema, writes malformed rows to
`<table>_rejected`, filters out erased devices, overwrites the previous run's output and returns
the stored table. Without a `store_dir`, it is a dry run that writes to a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.jobs.erasure import drop_erasure_requested_rows
from funnelworks.plans.funnel import Funnel
from funnelworks.sources import schemas
from funnelworks.sources.store import Store
from funnelworks.sources.tables import Tables
from funnelworks.sources.validation import get_rejected_rows
from funnelworks.terms import DEVICE


def with_loaded_tables(store: Store, base_tables: Tables) -> Tables:
    """Return `base_tables` with each raw table replaced by its loaded version in `store`, where one exists.

    Each loaded file contains a single date, so a job over a date range can skip all other files.
    """
    return base_tables.replacing(
        {
            spec: store.read(spec.name)
            for spec in schemas.RAW_TABLES
            if store.has(spec.name)
        }
    )


def _load_table(
    funnel: Funnel, spec: schemas.TableSpec, df: DataFrame, store_dir: str | None
) -> DataFrame:
    store = Store.at(df.sparkSession, store_dir)
    with store.commit() as txn:
        txn.replace(
            spec.name,
            drop_erasure_requested_rows(df, txn) if DEVICE in spec.columns else df,
            split_by="date",
        )
        if spec.text_formats:
            txn.replace(
                f"{spec.name}_rejected", get_rejected_rows(funnel.tables[spec], spec)
            )
    return store.read(spec.name)


def load_app_events(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Load app events from the report start date onward, with the order id and venue category of each payload."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return _load_table(funnel, schemas.APP_EVENTS, funnel.events, store_dir)


def load_installs(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Load installs from the lookback start date onward, with their source and platform."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return _load_table(funnel, schemas.INSTALLS, funnel.installs, store_dir)


def load_tracker_clicks(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Load tracking-link clicks from the report start date onward, with their source and platform."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return _load_table(funnel, schemas.TRACKER_CLICKS, funnel.clicks, store_dir)


def load_web_sessions(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the web analytics export from the report start date onward, with its order and visit sources."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return _load_table(funnel, schemas.WEB_SESSIONS, funnel.web_sessions, store_dir)


def load_ad_spend(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the ad platforms' spend export, with the platform of each campaign."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return _load_table(funnel, schemas.AD_SPEND, funnel.spend, store_dir)


def load_crm_orders(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Load CRM records from the lookback start date onward, with their venue category and commission."""
    funnel = Funnel.open(spark, data_dir, calendar)
    return _load_table(funnel, schemas.CRM_ORDERS, funnel.crm_records, store_dir)
