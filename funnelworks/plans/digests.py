"""Incrementally update the report totals for inserted and deleted rows, without a full recompute.

Clicks, installs and spend are additive. Bookings are not: a late-arriving install reattributes all bookings
of its device, and a CRM record affects every day on which its order was booked. A *digest* of previously
processed rows is therefore kept as state. Bookings affected by a change are recomputed from it twice,
before and after the change, and the delta is applied to the totals.

The digest and the totals are each a single table, with `stage` as the discriminator column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelworks.operators.differences import compute_net_sums
from funnelworks.operators.lookup import lookup_by_keys
from funnelworks.operators.picking import keep_first
from funnelworks.operators.skew import materialize_keys
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.bookings import select_bookings
from funnelworks.plans.crm import OUTCOME_TYPES
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.inputs import classify_installs
from funnelworks.plans.installs import INSTALL_ORDER
from funnelworks.plans.traffic import aggregate_spend_by_channel
from funnelworks.scratch import materialize
from funnelworks.sources.schemas import APP_EVENTS, INSTALLS, TableSpec
from funnelworks.terms import CHANNEL_KEY, CHANNEL_DAY_KEY, DEVICE, REPORT_CELL_KEY

WEB_BOOKING_KEY = (
    "id",
    *CHANNEL_DAY_KEY,
    "device_category",
    "utm_source",
    "traffic_source",
)

# The funnel stages stored in a digest, and the columns that the report needs from each.
DIGEST_STAGES = {
    "booking_events": (DEVICE, "event_timestamp", "date", "id", "sphere", "is_valid"),
    "first_touch": (DEVICE, *INSTALL_ORDER, *CHANNEL_KEY),
    "web_bookings": (*WEB_BOOKING_KEY, "bookings"),
    "crm_records": (
        "id",
        "date",
        "status",
        "basesphere",
        "total",
        "sourcetype",
        "sphere",
        "comission",
    ),
}
# Maps each index name to its key column, followed by the stages that the index covers.
DIGEST_INDEXES = {
    "install": (DEVICE, "first_touch"),
    "device": (DEVICE, "booking_events"),
    "order": ("id", "booking_events", "web_bookings"),
    "crm": ("id", "crm_records"),
}
LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
BOOKING_TOTALS = {
    "booking_tally": (*CHANNEL_DAY_KEY, "sphere", "is_valid", "events"),
    "order_cells": (*REPORT_CELL_KEY, "order_rows", "ym_bookings", *OUTCOME_TYPES),
}
DAILY_TOTALS = {
    "daily_installs": (*CHANNEL_DAY_KEY, "installs"),
    "daily_traffic": (*CHANNEL_DAY_KEY, "clicks"),
    "daily_spend": (*CHANNEL_DAY_KEY, "clicks", "cost"),
}
TOTALS_KEY = ("stage", *REPORT_CELL_KEY, "sphere", "is_valid")

StageColumns = Mapping[str, Sequence[str]]


def get_arrival_day(spec: TableSpec) -> Column:
    """Return a raw row's arrival date, falling back to its own date, as days since the Unix epoch."""
    return F.unix_date(F.coalesce(spec.arrival_day(), spec.day()))


def build_digest(funnel: Funnel) -> DataFrame:
    """Build the digest of a funnel's rows by `arrival` day. Non-booking events and traffic are excluded."""
    events_df = funnel.events.withColumn("arrival", get_arrival_day(APP_EVENTS))
    installs_df = (
        funnel.usable(INSTALLS)
        .filter(F.col(DEVICE).isNotNull())
        .withColumn("arrival", get_arrival_day(INSTALLS))
    )
    stage_dfs = {
        "booking_events": select_bookings(
            events_df, funnel.business, carry=["arrival"]
        ),
        "first_touch": classify_installs(
            keep_first(installs_df, [DEVICE, "arrival"], INSTALL_ORDER), funnel.rules
        ),
        "web_bookings": funnel.web_bookings.withColumn("arrival", F.unix_date("date")),
        "crm_records": funnel.crm_records.withColumn("arrival", F.unix_date("date")),
    }
    return _union_stages(
        funnel.with_stages(**stage_dfs),
        {name: (*DIGEST_STAGES[name], "arrival") for name in stage_dfs},
    )


def compute_daily_totals(funnel: Funnel) -> DataFrame:
    """Compute the totals that are additive across batches. Future-dated spend is kept, since later reports need it."""
    return _union_stages(
        funnel.with_stages(
            daily_spend=aggregate_spend_by_channel(funnel.spend, date.max)
        ),
        DAILY_TOTALS,
    )


def compute_booking_deltas(
    funnel: Funnel,
    kept: DataFrame | None,
    added_df: DataFrame,
    lost: DataFrame | None = None,
) -> DataFrame:
    """Compute booking total deltas from a digest's retained (`kept`, indexed, if any), added and deleted (`lost`) rows.

    `added_df` is read several times, so it should be materialized.
    """
    if kept is None:
        return compute_net_sums(TOTALS_KEY, _booking_totals(funnel, added_df))
    lost = added_df.limit(0) if lost is None else lost
    affected_df = select_affected_rows(kept, union_by_name(added_df, lost))
    before_df = materialize(
        union_by_name(affected_df.withColumn("stays", F.lit(True)), lost), "touched"
    )
    after_df = union_by_name(before_df.filter("stays"), added_df)
    # Both versions share the affected rows, so sample all rows once and reuse the hot keys for both.
    skew_aware_funnel = funnel.with_stages(
        hot_keys=_build_funnel_from_digest(
            funnel, union_by_name(before_df, added_df)
        ).hot_keys
    )
    old_totals_df, new_totals_df = (
        _booking_totals(_build_funnel_from_digest(skew_aware_funnel, df), df)
        for df in (before_df, after_df)
    )
    deltas_df = compute_net_sums(TOTALS_KEY, new_totals_df, old_totals_df)
    return deltas_df.filter(
        " OR ".join(
            f"{measure} != 0"
            for measure in deltas_df.columns
            if measure not in TOTALS_KEY
        )
    )


def index_digest(digest: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Index a digest by emitting each `row` once for every `key` by which a later update may look it up.

    Rows are serialized as JSON, so fetching one costs a single read instead of one per column. The `carry` columns are
    also kept at the top level. A digest that is not stored sorted by key should carry `stage`, so lookups can filter on it.
    """
    keys = [
        F.when(F.col("stage").isin(*stages), _key(index_name))
        for index_name, (_, *stages) in DIGEST_INDEXES.items()
    ]
    keyed_df = digest.withColumn("key", F.explode(F.array(*keys))).filter(
        "key IS NOT NULL"
    )
    return keyed_df.select(
        "key",
        *carry,
        F.to_json(F.struct(*digest.columns), LOSSLESS_JSON_OPTIONS).alias("row"),
    )


def select_affected_rows(kept: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return the retained bookings affected by `changed_df`, plus the installs and CRM records for those and for changed bookings.

    `kept` is an indexed digest (see `index_digest`) and is accessed only through three key lookups. It is not shuffled,
    and little of it is scanned if it is stored sorted by key.
    """
    reattributed_devices_df = materialize_keys(
        _find_devices_with_changed_first_install(kept, changed_df)
    )
    changed_orders_df = _rows(changed_df, "crm_records", "web_bookings")
    matched_df = _lookup_indexed_rows(
        kept, changed_df.schema, device=reattributed_devices_df, order=changed_orders_df
    )
    is_device_match = F.col("key").eqNullSafe(_key("device"))
    bookings_df = union_by_name(
        matched_df.filter(is_device_match),
        matched_df.filter(~is_device_match).join(
            reattributed_devices_df, DEVICE, "anti"
        ),
    )
    probe_df = union_by_name(
        matched_df, _rows(changed_df, "booking_events", "web_bookings")
    )
    return union_by_name(
        bookings_df,
        _lookup_indexed_rows(kept, changed_df.schema, install=probe_df, crm=probe_df),
    ).drop("key")


def build_funnel_from_totals(funnel: Funnel, totals_df: DataFrame) -> Funnel:
    """Return a funnel whose report is computed from `totals_df` alone."""
    return funnel.with_stages(**_split_stages(totals_df, BOOKING_TOTALS | DAILY_TOTALS))


def _build_funnel_from_digest(funnel: Funnel, digest: DataFrame) -> Funnel:
    """Return a funnel that reads the stages of a materialized digest without materializing the bookings again."""
    stage_dfs = _split_stages(digest, DIGEST_STAGES)
    return funnel.with_stages(**stage_dfs, stored_bookings=stage_dfs["booking_events"])


def _booking_totals(funnel: Funnel, digest: DataFrame) -> DataFrame:
    stage_dfs = _split_stages(digest, DIGEST_STAGES)
    stage_dfs["first_touch"] = keep_first(
        stage_dfs["first_touch"], [DEVICE], INSTALL_ORDER, CHANNEL_KEY
    )
    stage_dfs["web_bookings"] = compute_net_sums(
        WEB_BOOKING_KEY, stage_dfs["web_bookings"]
    )
    return _union_stages(funnel.with_stages(**stage_dfs), BOOKING_TOTALS)


def _find_devices_with_changed_first_install(
    kept: DataFrame, changed_df: DataFrame
) -> DataFrame:
    candidates_df = _rows(changed_df, "first_touch")
    existing_df = _lookup_indexed_rows(kept, changed_df.schema, install=candidates_df)
    installs_df = union_by_name(
        existing_df.withColumn("is_changed", F.lit(False)),
        candidates_df.withColumn("is_changed", F.lit(True)),
    )
    return (
        keep_first(installs_df, [DEVICE], [*INSTALL_ORDER, "is_changed"])
        .filter("is_changed")
        .select(DEVICE)
    )


def _lookup_indexed_rows(
    kept: DataFrame, schema: StructType, **probe_dfs: DataFrame
) -> DataFrame:
    """Look up each DataFrame's devices or orders in the named index, returning `key` and the rows parsed with `schema`."""
    keys_df = union_by_name(
        *(
            df.select(_key(index_name).alias("key"))
            for index_name, df in probe_dfs.items()
        )
    )
    if "stage" in kept.columns:
        kept = _rows(
            kept,
            *(
                stage
                for index_name in probe_dfs
                for stage in DIGEST_INDEXES[index_name][1:]
            ),
        )
    return (
        lookup_by_keys(kept, keys_df)
        .withColumn("row", F.from_json("row", schema, LOSSLESS_JSON_OPTIONS))
        .select("key", "row.*")
    )


def _key(index_name: str) -> Column:
    return F.concat(F.lit(f"{index_name} "), DIGEST_INDEXES[index_name][0])


def _rows(table: DataFrame, *stages: str) -> DataFrame:
    return table.filter(F.col("stage").isin(*stages))


def _union_stages(funnel: Funnel, stages: StageColumns) -> DataFrame:
    return union_by_name(
        *(
            getattr(funnel, name).select(*stages[name], F.lit(name).alias("stage"))
            for name in stages
        )
    )


def _split_stages(table: DataFrame, stages: StageColumns) -> dict[str, DataFrame]:
    return {
        name: _rows(table, name).select(*columns) for name, columns in stages.items()
    }
