"""Test that incremental updates to the totals read only the digest rows affected by new data."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnelworks import Funnel, Store
from funnelworks.operators import lookup
from funnelworks.plans import digests
from funnelworks.scratch import materialize
from funnelworks.streaming.report import SORTED_DIGEST
from funnelworks.terms import DEVICE
from tests.building import ROOMS, booking, crm_record, install, write_tables
from tests.comparing import assert_same_rows


def test_reinstall_or_new_booking_does_not_affect_existing_bookings(spark, tmp_path):
    orders = {
        device: f"10000000000{number}"
        for number, device in enumerate(["moved", "closed", "reinstalled"])
    }
    existing_dir = write_tables(
        tmp_path / "earlier",
        app_events=[
            booking(device, "2022-11-01 10:00", ROOMS, order)
            for device, order in orders.items()
        ],
        installs=[install(device, "2022-06-01 10:00", "unknown") for device in orders],
    )
    new_dir = write_tables(
        tmp_path / "new",
        app_events=[
            booking("reinstalled", "2022-11-02 10:00", ROOMS, orders["reinstalled"])
        ],
        installs=[
            install("moved", "2022-05-01 10:00", "MyTarget"),
            install("reinstalled", "2022-07-01", "MyTarget"),
        ],
        crm_orders=[crm_record(orders["closed"], "2022-11-09", 10, ROOMS, 1000)],
    )
    existing_df, new_df = (
        digests.build_digest(Funnel.open(spark, data_dir))
        for data_dir in (existing_dir, new_dir)
    )
    affected_df = digests.select_affected_rows(
        digests.index_digest(existing_df), new_df
    )
    assert_same_rows(
        affected_df.filter(F.col("stage") == "booking_events").select(DEVICE),
        [("moved",), ("closed",)],
    )


def test_stored_digest_round_trips_exactly_with_filter_pushdown(
    spark, tmp_path, monkeypatch
):
    device = 'a "b"\n🎸'
    order = "100000000001"
    pushed_filters = []
    rows = {
        "installs": [install(device, "2022-03-13 02:30:00.000001", "")],
        "crm_orders": [
            crm_record(order, "9999-12-31", 10, ROOMS, "99999999999999.9999")
        ],
    }
    existing_df = digests.build_digest(
        Funnel.open(spark, write_tables(tmp_path / "earlier", **rows))
    )
    store = Store(spark, tmp_path / "store")
    with store.commit() as txn:
        SORTED_DIGEST.add(txn, digests.index_digest(existing_df))

    def spy_materialize(df, purpose):
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        pushed_filters.append(scan.metadata().apply("PushedFilters"))
        return materialize(df, purpose)

    monkeypatch.setattr(lookup, "materialize", spy_materialize)
    new_dir = write_tables(
        tmp_path / "new", app_events=[booking(device, "2022-11-01 10:00", ROOMS, order)]
    )
    result = digests.select_affected_rows(
        SORTED_DIGEST.read(store), digests.build_digest(Funnel.open(spark, new_dir))
    )
    assert_same_rows(result.select(*existing_df.columns), existing_df)
    assert len(pushed_filters) == 1 and f"crm {order}" in pushed_filters[0]
