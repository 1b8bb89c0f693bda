"""The row-level fact table, for tracing a report metric back to its orders.

All columns that a fact row needs are joined to its order group first. The groups are exploded into
rows last, so the rows are never shuffled or materialized in intermediate steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.operators.running import with_running_aggregates, total
from funnelworks.operators.skew import fan_out_join, find_hot_fan_out_keys, salted_join
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans import blend
from funnelworks.plans.crm import OUTCOME_TYPES
from funnelworks.plans.funnel import Funnel
from funnelworks.plans.orders import ORDER_SPHERE_KEY, order_groups
from funnelworks.scratch import materialize
from funnelworks.sizing import get_shuffle_partitions
from funnelworks.terms import CHANNEL_DAY_KEY, REPORT_CELL_KEY

FACT_COLUMNS = (
    *REPORT_CELL_KEY,
    "clicks",
    "ad_clicks",
    "installs",
    "ym_bookings",
    "am_bookings",
    "cost",
    *OUTCOME_TYPES,
)

# The measures that are repeated across fact rows, and the grain at which each is defined.
MEASURE_GRAINS = {
    "installs": CHANNEL_DAY_KEY,
    "am_bookings": REPORT_CELL_KEY,
    "clicks": CHANNEL_DAY_KEY,
    "ad_clicks": CHANNEL_DAY_KEY,
    "cost": CHANNEL_DAY_KEY,
}


class FactTable:
    """A funnel's order rows combined with its app funnel and, optionally, its traffic and spend."""

    def __init__(
        self, funnel: Funnel, with_traffic: bool = True, with_spend: bool = True
    ) -> None:
        funnel = funnel.sharing("booking_tally")
        self._ledger = materialize(funnel.crm_outcomes, "ledger")
        groups_df = order_groups(
            funnel.conversion_groups.filter(F.col("copies") > 0),
            self._ledger,
            funnel.hot_keys,
        )
        self._groups = materialize(
            groups_df.drop(*OUTCOME_TYPES).withColumnRenamed("bookings", "ym_bookings"),
            "order-groups",
        )
        self._cells = blend.build_fact_cells(
            self._groups.groupBy(*REPORT_CELL_KEY).agg(
                F.expr("sum(copies * rows_per_copy) AS order_rows")
            ),
            funnel.daily_app_bookings,
            funnel.daily_installs,
            funnel.daily_traffic if with_traffic else None,
            funnel.daily_spend if with_spend else None,
        )

    def rows(self) -> DataFrame:
        """Return the fact rows, each with the full, unallocated values of its daily measures."""
        return _select_fact_columns(
            self._expand(self._cells, self._groups, self._ledger)
        )

    def allocated(self) -> DataFrame:
        """Return the fact rows with the repeated measures allocated equally among them."""
        return _select_fact_columns(
            self._expand(
                blend.allocate_measures(self._cells), self._groups, self._ledger
            )
        )

    def numbered(self) -> DataFrame:
        """Return the fact rows with an rn_ column per repeated measure, which numbers its occurrences from 1.

        A row number is the sum of the row counts of preceding cells, preceding groups in the cell and preceding
        copies in the group, plus the row's position among its order's ledger rows. No window runs over fact rows.
        """
        cell_offsets = {}
        for measure, dimensions in MEASURE_GRAINS.items():
            measure_window = Window.partitionBy(*dimensions, measure).orderBy(
                "spheres", "side"
            )
            cell_offsets[f"rn_{measure}"] = F.sum("fact_rows").over(
                measure_window
            ) - F.col("fact_rows")

        columns = self._groups.columns
        block = F.pmod(
            F.xxhash64(*columns),
            F.lit(get_shuffle_partitions(self._groups.sparkSession)),
        )
        row_count = total(F.col("copies") * F.col("rows_per_copy"))
        groups_df = with_running_aggregates(
            self._groups,
            REPORT_CELL_KEY,
            block,
            columns,
            include_current=False,
            in_earlier_groups=row_count,
        )

        line_number = F.row_number().over(
            Window.partitionBy(*ORDER_SPHERE_KEY).orderBy("keydate", "status")
        )
        facts_df = self._expand(
            self._cells.withColumns(cell_offsets),
            groups_df,
            self._ledger.withColumn("line", line_number),
        )
        position_in_cell = "coalesce(in_earlier_groups, 0) + coalesce(copy * rows_per_copy, 0) + coalesce(line, 1)"
        return facts_df.selectExpr(
            *FACT_COLUMNS,
            *(f"{name} + {position_in_cell} AS {name}" for name in cell_offsets),
        )

    def _expand(
        self, cells_df: DataFrame, groups_df: DataFrame, ledger_df: DataFrame
    ) -> DataFrame:
        """Explode order groups into rows with their cell's measures, and append the cells that have no orders."""
        cells_df = materialize(cells_df, "cells")
        has_orders = F.col("order_rows").isNotNull()
        groups_df = salted_join(
            groups_df, cells_df.filter(has_orders), REPORT_CELL_KEY, null_safe=True
        )
        hot_keys_df = find_hot_fan_out_keys(
            self._groups, self._ledger, ORDER_SPHERE_KEY
        )
        return union_by_name(
            fan_out_join(groups_df, ledger_df, ORDER_SPHERE_KEY, hot_keys_df),
            cells_df.filter(~has_orders),
        )


def _select_fact_columns(facts_df: DataFrame) -> DataFrame:
    return facts_df.select(
        *(column for column in FACT_COLUMNS if column in facts_df.columns)
    )
