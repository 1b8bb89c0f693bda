"""Test the funnel report against hand-computed results and check its query plan."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from funnelworks import Calendar, Funnel, Tables, plain_sql
from funnelworks.operators import skew
from funnelworks.plans import queries
from funnelworks.sources.schemas import INSTALLS, LOOKUP_TABLES, RAW_TABLES, InputError
from funnelworks.terms import (
    BOOKING_EVENT,
    CHANNEL_DAY_KEY,
    PAID_LABEL,
    UNKNOWN_CHANNEL,
    UNKNOWN_SPHERE,
    UNPAID_LABEL,
)
from tests.building import (
    HALLS,
    ROOMS,
    STUDIOS,
    at,
    booking,
    crm_record,
    event,
    install,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)


def test_report_matches_hand_computed_results(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        installs=[
            install("d1", "2022-11-01 08:00", "MyTarget_app"),
            install("d1", "2022-11-01 09:00", "unknown"),
            install("d2", "2022-11-01 08:30", "MyTarget_app"),
            install("d3", "2022-06-01 12:00", "telegram_posev_QR"),
        ],
        app_events=[
            booking("d1", "2022-11-01 10:00", ROOMS, "100000000001"),
            booking("d1", "2022-11-01 11:00", ROOMS, "100000000002"),
            booking("d2", "2022-11-01 12:00", HALLS, "100000000003"),
            booking("d3", "2022-11-01 13:00", STUDIOS, "100000000004"),
            booking("d9", "2022-11-01 14:00", ROOMS, "100000000005"),
            event("d2", "2022-11-01 15:00", "search", '{"id":"100000000006"}'),
            booking("d2", "2022-10-24 10:00", ROOMS, "100000000007"),
        ],
        tracker_clicks=[(at("2022-11-01 07:00"), "MyTarget_app")] * 10
        + [(at("2022-11-03 07:00"), "MyTarget_app")],
        web_sessions=[
            ("2022-11-01", "200000000001", "desktop", "yandex", "ad", "1"),
            ("2022-11-01", None, "desktop", "Yandex_cpc", "ad", "19"),
            ("2022-11-01", None, "mobile", None, "direct", "7"),
        ],
        ad_spend=[
            ("2022-11-01", "mytarget", "app_iOS", "60", "600.00"),
            ("2022-11-01", "mytarget", "app_android", "40", "400.00"),
            ("2022-11-01", "yandex", "search", "30", "250.50"),
            ("2022-10-01", "yandex", "studios", "5", "50.00"),
        ],
        crm_orders=[
            crm_record("100000000001", "2022-11-01", 10, ROOMS, 1000),
            crm_record("100000000002", "2022-11-01", 11, ROOMS, 500),
            crm_record("100000000003", "2022-11-02", 10, HALLS, 804),
            crm_record("100000000005", "2022-11-01", 10, ROOMS, 2000),
            crm_record("200000000001", "2022-11-01", 1, STUDIOS, 3000),
            crm_record("200000000001", "2022-11-02", 10, STUDIOS, 3000),
            crm_record("300000000001", "2022-11-01", 10, ROOMS, 9999),
        ],
    )
    calendar = Calendar(
        report_start=date(2022, 10, 25),
        lookback_start=date(2022, 1, 1),
        run_day=date(2022, 11, 3),
    )
    day = date(2022, 11, 1)
    assert_same_rows(
        queries.funnel_report(spark, data_dir, calendar),
        [
            (
                day,
                "Баннеры",
                PAID_LABEL,
                "mobile",
                ROOMS,
                7,
                67,
                1,
                2,
                667,
                1,
                1,
                1000,
                500,
                1500,
                124,
            ),
            (
                day,
                "Баннеры",
                PAID_LABEL,
                "mobile",
                HALLS,
                3,
                33,
                1,
                1,
                333,
                0,
                1,
                804,
                0,
                804,
                101,
            ),
            (
                day,
                "Каналы",
                UNPAID_LABEL,
                "web QR",
                STUDIOS,
                0,
                0,
                0,
                1,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
            ),
            (
                day,
                UNKNOWN_CHANNEL,
                UNPAID_LABEL,
                UNKNOWN_CHANNEL,
                ROOMS,
                0,
                0,
                0,
                1,
                0,
                0,
                1,
                2000,
                0,
                2000,
                248,
            ),
            (
                day,
                "Сами",
                UNPAID_LABEL,
                "mobile",
                UNKNOWN_SPHERE,
                0,
                0,
                1,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
            ),
            (
                day,
                "Поиск",
                PAID_LABEL,
                "web",
                STUDIOS,
                20,
                30,
                0,
                2,
                251,
                0,
                1,
                3000,
                0,
                6000,
                297,
            ),
            (
                day,
                "direct",
                UNPAID_LABEL,
                "web",
                UNKNOWN_SPHERE,
                7,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
                0,
            ),
            (
                date(2022, 10, 1),
                "Поиск",
                PAID_LABEL,
                "mobile",
                UNKNOWN_SPHERE,
                0,
                5,
                0,
                0,
                50,
                0,
                0,
                0,
                0,
                0,
                0,
            ),
        ],
    )


@pytest.fixture(scope="module")
def figures(spark, tmp_path_factory):
    """Return a function that selects report columns by day of November 2022, with one edge case per day."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("cases"),
        app_events=[
            *[booking("a", "2022-11-01 10:00", ROOMS, "100000000001")] * 2,
            booking("tie", "2022-11-02 10:00", ROOMS, "100000000002"),
            booking("early", "2022-11-03 10:00", ROOMS, "100000000003"),
            booking("untimed", "2022-11-04 10:00", ROOMS, "100000000004"),
            booking("a", "2022-11-05 10:00", ROOMS, "100000000005"),
            booking("a", "2022-11-06 10:00", ROOMS, "100000000006"),
            event("a", "2022-11-07 10:00", BOOKING_EVENT, '{"id":"100000000007"}'),
            *(
                booking("a", "2022-11-08 10:00", sphere, "100000000008")
                for sphere in (ROOMS, HALLS, STUDIOS)
            ),
            booking("a", "2022-11-10 10:00", ROOMS, "100000000010"),
        ],
        installs=[
            install("a", "2022-06-01 10:00", "MyTarget"),
            install("a", "2021-06-01 10:00", "before the lookback"),
            install("tie", "2022-06-01 10:00", "b"),
            install("tie", "2022-06-01 10:00", "a"),
            install("early", "2022-12-01 10:00", "later"),
            ("untimed", None, at("2022-11-04 09:00"), "no clock", None),
        ],
        crm_orders=[
            *(
                crm_record(f"10000000000{case}", "2022-11-20", 10, ROOMS, 1000)
                for case in (1, 3, 4, 5, 5, 6, 7)
            ),
            crm_record("100000000006", "2022-11-20", 10, ROOMS, 7000, "import"),
            crm_record("100000000010", "2022-11-20", 1, ROOMS, 3_000_000_000),
        ],
        ad_spend=[
            ("2022-11-08", "mytarget", "ios", None, "100"),
            ("2022-11-09", "tg_ads", "posts", None, "1"),
            ("2022-11-09", "Каналы", "posts", None, "2"),
            ("2022-11-11", "yandex", "search", "n/a", "5"),
        ],
    )
    report_rows = queries.funnel_report(spark, data_dir).collect()
    return lambda day, *columns: sorted(
        tuple(row[column] for column in columns)
        for row in report_rows
        if row.date == date(2022, 11, day)
    )


def test_duplicate_event_doubles_bookings_and_revenue(figures):
    assert figures(1, "bookings", "closed", "closed_total") == [(2, 2, 2000)]


def test_install_timestamp_ties_are_broken_by_tracker_name(figures):
    assert figures(2, "source") == [("a",)]


def test_booking_before_only_install_is_attributed_to_that_install(figures):
    assert figures(3, "source", "bookings", "closed") == [("later", 1, 1)]


def test_install_without_timestamp_is_credited_with_booking_but_not_revenue(figures):
    assert figures(4, "source", "installs", "bookings", "closed") == [
        ("no clock", 0, 1, 0)
    ]


def test_duplicate_crm_record_doubles_value_but_not_commission(figures):
    assert figures(5, "closed", "closed_total", "comission") == [(2, 2000, 124)]


def test_crm_records_are_deduplicated_across_entry_channels(figures):
    assert figures(6, "closed", "closed_total", "comission") == [(1, 1000, 124)]


def test_booking_without_sphere_reports_revenue_under_crm_sphere(figures):
    assert figures(7, "spheres", "bookings", "closed") == [
        (ROOMS, 0, 1),
        (UNKNOWN_SPHERE, 1, 0),
    ]


def test_rounded_allocations_may_not_sum_to_total(figures):
    assert figures(8, "cost") == [(33,), (33,), (33,)]


def test_raw_source_matching_a_label_stays_in_separate_row(figures):
    assert figures(9, "source", "cost") == [("Каналы", 1), ("Каналы", 2)]


def test_totals_may_exceed_32_bits(figures):
    assert figures(10, "total") == [(3_000_000_000,)]


def test_malformed_row_is_excluded(figures):
    assert figures(11, "cost") == []


def test_report_contains_no_nulls(spark, awkward_dir):
    rows = collect_rows(queries.funnel_report(spark, awkward_dir))
    assert rows and all(None not in row for row in rows)


def test_allocated_costs_sum_to_spend_within_rounding_tolerance(spark, awkward_dir):
    spend_by_key = {
        row[:3]: row.cost
        for row in queries.daily_ad_spend(spark, awkward_dir)
        .dropna(subset="cost")
        .collect()
    }
    allocated_df = queries.allocate_fanout_measures(spark, awkward_dir).dropna(
        subset="cost"
    )
    totals = (
        allocated_df.groupBy(*CHANNEL_DAY_KEY)
        .agg(F.sum("cost").alias("cost"), F.count("*").alias("rows"))
        .collect()
    )
    assert len(totals) == len(spend_by_key)
    assert all(
        200 * abs(row.cost - spend_by_key[row[:3]]) <= row.rows for row in totals
    )


def test_tables_can_be_loaded_from_catalog(spark, awkward_dir):
    file_tables = Tables.from_folder(spark, awkward_dir)
    view_names = {spec.name: f"raw_{spec.name}" for spec in (INSTALLS, *LOOKUP_TABLES)}
    for spec in (INSTALLS, *LOOKUP_TABLES):
        file_tables[spec].withColumn("further", F.lit(1)).createOrReplaceTempView(
            view_names[spec.name]
        )
    daily_installs = Funnel(Tables.from_catalog(spark, view_names)).daily_installs
    assert_matches_sql(
        daily_installs, awkward_dir, plain_sql.build_statement("daily_installs")
    )


def test_schema_validation_reports_missing_and_mistyped_columns(spark, awkward_dir):
    funnel = Funnel.open(spark, awkward_dir)
    invalid_df = (
        funnel.tables[INSTALLS]
        .drop("tracker_name")
        .withColumn("install_timestamp", F.lit("1"))
    )
    with pytest.raises(
        InputError, match="install_timestamp is string.*tracker_name is missing"
    ):
        funnel.over({INSTALLS: invalid_df}).usable(INSTALLS)


def test_with_stages_rejects_unknown_stage_name(spark, awkward_dir):
    with pytest.raises(ValueError, match="first_tuoch"):
        Funnel.open(spark, awkward_dir).with_stages(first_tuoch=spark.range(0))


def test_plan_scans_events_once_and_stays_distributed(
    spark, sample_dir, capsys, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    queries.funnel_report(spark, sample_dir("sf0.001")).explain("formatted")
    plans = capsys.readouterr().out
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plans)

    scans = re.findall(r"\(\d+\) Scan parquet.*?ReadSchema.*?\n", plans, re.S)
    (event_scan,) = [scan for scan in scans if "event_json" in scan]
    assert f"EqualTo(event_name,{BOOKING_EVENT})" in event_scan
    assert "GreaterThanOrEqual(event_datetime" in event_scan
    assert "event_receive_datetime" not in event_scan


def test_report_samples_once_and_joins_bookings_once(
    spark, awkward_dir, as_if_large, monkeypatch
):
    samples = []
    original_tasks_needed = skew._tasks_needed
    monkeypatch.setattr(
        skew,
        "_tasks_needed",
        lambda counts: samples.append(counts) or original_tasks_needed(counts),
    )
    report_df = queries.funnel_report(spark, awkward_dir)
    report_df.collect()
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        len(samples) == 1
        and len(re.findall(r"FileScan parquet \[[^]]*is_valid", plan)) == 1
    )


def test_row_ids_are_unique_for_exact_duplicates(spark, awkward_dir):
    rows = queries.assign_row_identity(spark, awkward_dir).collect()
    assert len({row.row_id for row in rows} - {None}) == len(rows)
    assert_same_rows(
        [row[1:] for row in rows],
        fetch_sql_rows(awkward_dir, plain_sql.build_statement("scan_app_events")),
    )


def test_duplicates_in_small_file_fan_out_across_all_partitions_by_default(
    spark, tmp_path
):
    days = [str(date(2022, 11, 1) + timedelta(days=offset)) for offset in range(100)]
    data_dir = write_tables(
        tmp_path,
        app_events=[booking("d", "2022-11-01 10:00", ROOMS, "100000000001")] * 300_000,
        crm_orders=[crm_record("100000000001", day, 10, ROOMS, 1000) for day in days],
    )
    orders_df = queries.enrich_with_crm(spark, data_dir)
    partition_sizes = [
        row_count
        for _, row_count in orders_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 30_000_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 7_500_000
    )


def test_fact_rows_reuse_materialized_aggregates(spark, awkward_dir, capsys):
    queries.allocate_fanout_measures(spark, awkward_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 4 and plan.count("Exchange hashpartitioning") <= 2
