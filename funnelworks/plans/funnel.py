"""The dependency graph of the funnel stages."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.business import Business
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.rules import RuleBook
from funnelworks.operators.skew import hot_keys, find_hot_fan_out_keys, apply_per_key
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans import (
    blend,
    bookings,
    crm,
    inputs,
    installs,
    orders,
    report,
    traffic,
)
from funnelworks.scratch import materialize
from funnelworks.sources import schemas
from funnelworks.sources.tables import Tables
from funnelworks.sources.validation import get_valid_rows
from funnelworks.terms import DEVICE

# Each report date depends on that date's rows in these stages, and on all installs and CRM records.
DAILY_STAGES = (
    "booking_events",
    "web_bookings",
    "daily_installs",
    "daily_traffic",
    "daily_spend",
)


class Funnel:
    """The pipeline from raw tables to report, with each stage exposed as a lazily built DataFrame.

    Stages with multiple downstream consumers are materialized to scratch storage on first access,
    so the raw logs are scanned only once.
    """

    def __init__(
        self,
        tables: Tables,
        calendar: Calendar = DEFAULT_CALENDAR,
        rules: RuleBook | None = None,
    ) -> None:
        self.tables = tables
        self.calendar = calendar
        self._rules = rules
        self._usable: dict[schemas.TableSpec, DataFrame] = {}
        self._given: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        calendar: Calendar = DEFAULT_CALENDAR,
        business: Business | None = None,
    ) -> Funnel:
        """Create a funnel from a directory of Parquet tables."""
        return cls(Tables.from_folder(spark, data_dir, business), calendar)

    def over(self, table_overrides: Mapping[schemas.TableSpec, DataFrame]) -> Funnel:
        """Return a new funnel with some input tables replaced, for example by one batch of a feed."""
        return Funnel(
            self.tables.replacing(table_overrides), self.calendar, self._rules
        )

    def as_of(self, run_day: date) -> Funnel:
        """Return a point-in-time funnel that uses only the rows available at the start of `run_day`."""
        return Funnel(
            self.tables.known_before(run_day),
            replace(self.calendar, run_day=run_day),
            self.rules,
        )

    def afresh(self) -> Funnel:
        """Return a copy without cached stages, for a job whose scratch storage is removed when it ends."""
        return self.with_stages()

    def under(self, rules: RuleBook) -> Funnel:
        """Return a new funnel that uses the given source classification rules."""
        return Funnel(self.tables, self.calendar, rules)

    def with_stages(self, **stages: DataFrame) -> Funnel:
        """Return a funnel with the named stages overridden and downstream stages derived from them."""
        unknown_stages = [
            name
            for name in stages
            if not isinstance(getattr(Funnel, name, None), cached_property)
        ]
        if unknown_stages:
            raise ValueError(f"not stages of the funnel: {', '.join(unknown_stages)}")
        funnel = Funnel(self.tables, self.calendar, self._rules)
        funnel._given = self._given | stages
        # Hot keys affect only performance, not results, so reuse them if they are already computed.
        cached_stages = {"hot_keys": self.hot_keys} if "hot_keys" in vars(self) else {}
        vars(funnel).update(cached_stages | funnel._given)
        return funnel

    def sharing(self, *stages: str) -> Funnel:
        """Return a funnel with the named stages materialized, for a query that reads them more than once."""
        return self.with_stages(
            **{stage: materialize(getattr(self, stage), stage) for stage in stages}
        )

    def on_days(self, days: Collection[date]) -> Funnel:
        """Return a funnel whose report covers only `days`. The date range is pushed down to the file scans."""
        date_col = F.col("date")
        date_filter = (
            date_col.between(min(days), max(days)) & date_col.isin(*days)
            if days
            else F.lit(False)
        )
        return self.with_stages(
            **{
                stage: getattr(self, stage).filter(date_filter)
                for stage in DAILY_STAGES
            }
        )

    @property
    def business(self) -> Business:
        return self.tables.business

    @property
    def rules(self) -> RuleBook:
        if self._rules is None:
            self._rules = RuleBook.from_table(self.tables[schemas.SOURCE_RULES])
        return self._rules

    def usable(self, spec: schemas.TableSpec) -> DataFrame:
        """Return a raw table's valid, typed rows within its date range."""
        if spec not in self._usable:
            self._usable[spec] = get_valid_rows(self.tables[spec], spec, self.calendar)
        return self._usable[spec]

    def in_period(self, df: DataFrame) -> DataFrame:
        """Filter to dates from the report start through the last completed day."""
        return df.filter(
            F.col("date").between(self.calendar.report_start, self.calendar.last_day)
        )

    # The six inputs, validated and classified.

    @cached_property
    def events(self) -> DataFrame:
        return inputs.parse_events(self.usable(schemas.APP_EVENTS), self.business)

    @cached_property
    def installs(self) -> DataFrame:
        return inputs.classify_installs(self.usable(schemas.INSTALLS), self.rules)

    @cached_property
    def clicks(self) -> DataFrame:
        return inputs.classify_clicks(self.usable(schemas.TRACKER_CLICKS), self.rules)

    @cached_property
    def web_sessions(self) -> DataFrame:
        return inputs.classify_web_sessions(
            self.usable(schemas.WEB_SESSIONS), self.rules
        )

    @cached_property
    def spend(self) -> DataFrame:
        return inputs.classify_spend(self.usable(schemas.AD_SPEND))

    @cached_property
    def crm_records(self) -> DataFrame:
        sphere_lookup = self.tables[schemas.VENUE_SPHERES]
        return inputs.enrich_crm_records(
            self.usable(schemas.CRM_ORDERS), sphere_lookup, self.business
        )

    # Installs, traffic and spend.

    @cached_property
    def distinct_installs(self) -> DataFrame:
        return installs.deduplicate_installs(self.usable(schemas.INSTALLS), self.rules)

    @cached_property
    def first_touch(self) -> DataFrame:
        first_installs = inputs.classify_installs(
            installs.get_first_installs(self.usable(schemas.INSTALLS)), self.rules
        )
        return first_installs.select(
            DEVICE,
            "install_timestamp",
            "install_datetime",
            "date",
            "tracker_name",
            "source",
            "ad_category",
        )

    @cached_property
    def daily_installs(self) -> DataFrame:
        return installs.count_daily(
            self.usable(schemas.INSTALLS), self.rules, self.calendar.report_start
        )

    @cached_property
    def daily_visits(self) -> DataFrame:
        return traffic.sum_visits(self.usable(schemas.WEB_SESSIONS), self.rules)

    @cached_property
    def daily_clicks(self) -> DataFrame:
        return traffic.count_clicks(self.usable(schemas.TRACKER_CLICKS), self.rules)

    @cached_property
    def daily_traffic(self) -> DataFrame:
        return self.daily_visits.unionByName(self.daily_clicks)

    @cached_property
    def daily_spend(self) -> DataFrame:
        return traffic.aggregate_spend_by_channel(self.spend, self.calendar.run_day)

    # Bookings.

    @cached_property
    def booking_events(self) -> DataFrame:
        return bookings.select_bookings(
            self.events, self.business, carry=["event_name"]
        )

    @cached_property
    def valid_bookings(self) -> DataFrame:
        return self.booking_events.filter("is_valid")

    @cached_property
    def stored_bookings(self) -> DataFrame:
        return materialize(self.booking_events, "bookings")

    @cached_property
    def attributed_bookings(self) -> DataFrame:
        return bookings.attribute_to_first_install(
            self.stored_bookings, self.first_touch
        )

    @cached_property
    def booking_tally(self) -> DataFrame:
        return bookings.aggregate_bookings(
            bookings.attribute_to_first_install(
                self.stored_bookings, self.first_touch, self.hot_keys
            )
        )

    @cached_property
    def daily_app_bookings(self) -> DataFrame:
        return bookings.count_daily(self.booking_tally, F.col("events"))

    @cached_property
    def web_bookings(self) -> DataFrame:
        return bookings.count_web_orders(self.usable(schemas.WEB_SESSIONS), self.rules)

    @cached_property
    def conversions(self) -> DataFrame:
        return bookings.combine_conversions(self.attributed_bookings, self.web_bookings)

    @cached_property
    def conversion_groups(self) -> DataFrame:
        return orders.conversion_groups(self.booking_tally, self.web_bookings)

    # Orders and their CRM outcomes.

    @cached_property
    def hot_keys(self) -> DataFrame:
        """Skewed device and order ids, sampled once and reused by every step from bookings to CRM outcomes."""
        return hot_keys(union_by_name(*self._join_keys()), ["key"])

    def _join_keys(self) -> tuple[DataFrame, DataFrame]:
        """Return the booking keys (device and order ids) and CRM keys (order ids), approximated from plain scans."""
        web_keys, crm_keys = (
            (
                self._given[stage] if stage in self._given else self.tables[spec]
            ).selectExpr("id AS key")
            for stage, spec in (
                ("web_bookings", schemas.WEB_SESSIONS),
                ("crm_records", schemas.CRM_ORDERS),
            )
        )
        return (
            union_by_name(
                self.stored_bookings.selectExpr(f"explode(array({DEVICE}, id)) AS key"),
                web_keys.dropna(),
            ),
            crm_keys,
        )

    def _ledger(self, hot_keys_df: DataFrame | None = None) -> DataFrame:
        return apply_per_key(
            self.crm_records,
            ["id"],
            lambda records: crm.ledger(records, self.business),
            hot_keys_df,
        )

    @cached_property
    def crm_ledger(self) -> DataFrame:
        return self._ledger()

    @cached_property
    def crm_state(self) -> DataFrame:
        return crm.get_current_state(self.crm_records)

    @cached_property
    def crm_outcomes(self) -> DataFrame:
        return orders.select_joinable_outcomes(self._ledger(self.hot_keys))

    @cached_property
    def order_cells(self) -> DataFrame:
        return orders.order_cells(
            orders.order_groups(
                self.conversion_groups, self.crm_outcomes, self.hot_keys
            )
        )

    @cached_property
    def order_rows(self) -> DataFrame:
        # An order can have a large join fan-out but too few input rows to appear in a sample, so count the keys instead.
        booking_keys, crm_keys = self._join_keys()
        hot_keys_df = find_hot_fan_out_keys(
            booking_keys.withColumn("copies", F.lit(1)), crm_keys, ["key"]
        )
        funnel = self.with_stages(
            stored_bookings=self.stored_bookings, hot_keys=hot_keys_df
        )
        return orders.order_rows(
            funnel.conversion_groups, funnel.crm_outcomes, hot_keys_df
        )

    @cached_property
    def app_orders(self) -> DataFrame:
        return materialize(
            orders.get_first_order_events(self.valid_bookings).drop(
                "reports", "devices"
            ),
            "app-orders",
        )

    @cached_property
    def order_credits(self) -> DataFrame:
        return orders.attribute_unique_orders(
            self.app_orders, self.first_touch, self.web_bookings
        )

    @cached_property
    def credited_orders(self) -> DataFrame:
        return orders.with_crm_state(self.order_credits, self.crm_state)

    # The report.

    @cached_property
    def cells(self) -> DataFrame:
        return blend.build_fact_cells(
            self.order_cells,
            self.daily_app_bookings,
            self.daily_installs,
            self.daily_traffic,
            self.daily_spend,
        )

    @cached_property
    def rollup(self) -> DataFrame:
        return report.aggregate_report(
            blend.allocate_measures(self.cells), self.business
        )

    @cached_property
    def report(self) -> DataFrame:
        # Filter early: Spark would push this predicate into only one of booking_tally's two consumers and compute it twice.
        booking_counts = report.filter_before_run_day(
            self.booking_tally, self.calendar.run_day
        )
        filtered_rollup = report.filter_before_run_day(
            self.with_stages(booking_tally=booking_counts).rollup, self.calendar.run_day
        )
        return report.format_report_columns(
            report.label(filtered_rollup, self.tables[schemas.SOURCE_LABELS])
        )
