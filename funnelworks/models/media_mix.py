"""Media mix model: estimate incremental orders per paid source and allocate next month's budget.

For each source, daily orders are modelled as

    orders = a + b * day + c * unpaid orders that day + ceiling * adstock / (adstock + half_saturation)

where *adstock* (the `pressure` column) is exponentially smoothed spend with decay rate `carry_over`.
Unpaid orders control for weekday and holiday effects. The last term is the incremental effect of spend.

The curve is selected by leave-one-week-out cross-validation, and the variation across folds gives a
confidence interval. If spend does not improve on the controls-only baseline, or the interval includes
zero, the source is credited with no incremental orders and its budget is unchanged. The data is
observational rather than experimental, so changes to the other budgets are bounded.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.numbers import ratio
from funnelworks.operators.picking import keep_first
from funnelworks.operators.series import fill_missing_days
from funnelworks.operators.stacking import union_by_name
from funnelworks.plans.funnel import Funnel
from funnelworks.shipping import ship_package
from funnelworks.sources.literals import create_small_df
from funnelworks.terms import SPONSORED_POST_SOURCES

# Hyperparameter grid searched for each source. Half saturation is in multiples of the source's mean daily spend.
CARRY_OVER_RATES = (0.0, 0.2, 0.4, 0.6, 0.7, 0.8, 0.9)
HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0, 8.0)
MAX_LAG_DAYS = 42

# Confidence interval half-width in standard errors. Wider than usual because the curve is the best of many candidates.
SIGNIFICANCE_STANDARD_ERRORS = 3
# Minimum weeks of data for an effect to count as significant.
MIN_WEEKS = 4

FIT_SCHEMA = (
    "source string, carry_over double, half_saturation double, cost double, orders bigint, recent_cost double, "
    "held_out_error double, held_out_gain double, is_shown boolean, ceiling double, "
    "added_orders double, added_low double, added_high double"
)

# The current budget is the mean spend over the last RECENT_DAYS; proposals stay within BUDGET_BOUNDS multiples of it.
RECENT_DAYS = 28
BUDGET_BOUNDS = (0.5, 2.0)


def build_paid_source_days(
    spend: DataFrame, orders: DataFrame, sources: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return one row per complete day for each of `sources` with spend, with cost history and the day's unpaid orders."""
    source = F.when(F.col("source").isin(sources), F.col("source")).alias("source")
    spend_and_orders = union_by_name(
        spend.select("date", source, F.col("cost").cast("double")).dropna(),
        orders.select("date", source, F.lit(1).alias("orders")),
    )
    first_day = calendar.report_start - timedelta(days=MAX_LAG_DAYS)
    source_window = Window.partitionBy("source")
    return (
        fill_missing_days(
            spend_and_orders,
            ["source"],
            ["cost", "orders"],
            first_day,
            calendar.last_day,
        )
        .withColumn("cost", F.greatest("cost", F.lit(0.0)))
        .withColumn(
            "history",
            F.collect_list("cost").over(
                source_window.orderBy("date").rowsBetween(-MAX_LAG_DAYS, 0)
            ),
        )
        .filter(F.col("date") >= calendar.report_start)
        .withColumn("mean_cost", F.avg("cost").over(source_window))
        .withColumn(
            "unpaid",
            F.expr("sum(if(mean_cost > 0, 0, orders))").over(
                Window.partitionBy("date")
            ),
        )
        .filter("mean_cost > 0")
    )


def fit_response_curves(
    spend: DataFrame, orders: DataFrame, sources: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return the response curve with the lowest cross-validation error for each of `sources` with spend."""
    adstock = F.expr(
        "aggregate(history, 0D, (past, cost) -> carry_over * past + (1 - carry_over) * cost)"
    )
    candidates = (
        build_paid_source_days(spend, orders, sources, calendar)
        .withColumn("carry_over", F.explode(F.lit(list(CARRY_OVER_RATES))))
        .withColumn("pressure", adstock)
        .withColumn("multiple", F.explode(F.lit(list(HALF_SATURATIONS))))
        .withColumn("half_saturation", F.col("multiple") * F.col("mean_cost"))
        .withColumn("effect", F.expr("pressure / (pressure + half_saturation)"))
        .withColumn("days_ago", F.datediff(F.lit(calendar.last_day), "date"))
        .select(
            "source",
            "carry_over",
            "half_saturation",
            "days_ago",
            "cost",
            "orders",
            "unpaid",
            "effect",
        )
    )
    ship_package(spend.sparkSession)
    fits = candidates.groupBy("source", "carry_over", "half_saturation").applyInArrow(
        _fit_curve, FIT_SCHEMA
    )
    order_cols = ["held_out_error", "carry_over", "half_saturation"]
    return keep_first(
        fits,
        ["source"],
        order_cols,
        [column for column in fits.columns[1:] if column not in order_cols],
    )


def _fit_curve(days: pa.Table) -> pa.Table:
    """Fit one candidate curve to a source's daily rows. `held_out_gain` is the relative error reduction from spend."""
    days_ago, cost, orders, unpaid_orders, effect = (
        days.sort_by("days_ago")[name].to_numpy()
        for name in ("days_ago", "cost", "orders", "unpaid", "effect")
    )
    controls = np.column_stack([np.ones(len(days)), days_ago, unpaid_orders])
    baseline_mse, _ = _cross_validate_by_week(controls, orders, days_ago // 7)
    mse, ceilings = _cross_validate_by_week(
        np.column_stack([controls, effect]), orders, days_ago // 7
    )

    # Uses the jackknife standard error. Incremental orders cannot be negative or exceed the source's total orders.
    margin = SIGNIFICANCE_STANDARD_ERRORS * ceilings.std() * (len(ceilings) - 1) ** 0.5
    low, estimate, high = np.clip(
        (ceilings.mean() + np.array([-margin, 0, margin])) * effect.sum(),
        0,
        orders.sum(),
    )
    gain = 0.0 if np.isclose(baseline_mse, 0) else 1 - mse / baseline_mse
    is_significant = bool(len(ceilings) >= MIN_WEEKS and low > 0 and gain > 0)
    fit = {
        **days.select(["source", "carry_over", "half_saturation"])
        .slice(0, 1)
        .to_pylist()[0],
        **{
            "cost": cost.sum(),
            "orders": orders.sum(),
            "recent_cost": cost[:RECENT_DAYS].mean(),
        },
        **{"held_out_error": mse, "held_out_gain": gain, "is_shown": is_significant},
        **{
            "ceiling": estimate / effect.sum() if is_significant else 0.0,
            "added_orders": estimate if is_significant else 0.0,
        },
        **{"added_low": low if is_significant else 0.0, "added_high": high},
    }
    return pa.Table.from_pylist([fit])


def _cross_validate_by_week(
    features: np.ndarray, orders: np.ndarray, weeks: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the leave-one-week-out mean squared error and the last feature's coefficient in each fold."""
    coefs = np.array(
        [
            np.linalg.lstsq(features[weeks != week], orders[weeks != week])[0]
            for week in np.unique(weeks)
        ]
    )
    return np.mean((orders - (features * coefs[weeks]).sum(1)) ** 2), coefs[:, -1]


def optimize_budget_split(
    current_budgets: np.ndarray, ceiling: np.ndarray, half_saturation: np.ndarray
) -> np.ndarray:
    """Return the daily budgets that maximise orders within the bounds, preserving the total of `current_budgets`.

    At the optimum, the marginal return is equal across all sources that are not at a bound.
    That marginal return is found by bisection.
    """
    if not ceiling.any():
        return current_budgets
    # Floor the ceiling so that a source with no effect still receives the budget that the others cannot absorb.
    slope = np.sqrt(np.maximum(ceiling, 1e-12 * ceiling.max()) * half_saturation)
    min_budgets, max_budgets = (current_budgets * bound for bound in BUDGET_BOUNDS)

    def allocate(scale: float) -> np.ndarray:
        return np.clip(slope * scale - half_saturation, min_budgets, max_budgets)

    low = 0.0
    high = float(((max_budgets + half_saturation) / slope).max())
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if allocate(mid).sum() < current_budgets.sum() else (low, mid)
        )
    return allocate(high)


def plan_budget(curves: DataFrame, days: int) -> DataFrame:
    """Return each source's fit with its current and proposed budgets for `days` days and their incremental orders."""
    fitted_curves = curves.collect()
    significant_curves = [curve for curve in fitted_curves if curve.is_shown]
    optimizer_args = (
        np.array([curve[name] for curve in significant_curves])
        for name in ("recent_cost", "ceiling", "half_saturation")
    )
    optimized_budgets = dict(
        zip(significant_curves, optimize_budget_split(*optimizer_args).tolist())
    )
    budgets = [
        optimized_budgets.get(curve, curve.recent_cost) for curve in fitted_curves
    ]
    rows = [(*curve, budget) for curve, budget in zip(fitted_curves, budgets)]

    def predict_incremental_orders(budget_col: str) -> Column:
        return days * F.expr(
            f"ceiling * {budget_col} / ({budget_col} + half_saturation)"
        )

    return create_small_df(
        curves.sparkSession, rows, f"{curves.schema.toDDL()}, budget double"
    ).select(
        *(
            "source",
            "cost",
            "orders",
            "is_shown",
            "added_orders",
            "added_low",
            "added_high",
        ),
        *("carry_over", "half_saturation", "held_out_gain"),
        (days * F.col("recent_cost")).alias("current_budget"),
        (days * F.col("budget")).alias("proposed_budget"),
        ratio("budget", F.lit(sum(budgets))).alias("budget_share"),
        predict_incremental_orders("recent_cost").alias("orders_at_current"),
        predict_incremental_orders("budget").alias("orders_at_proposed"),
    )


def media_mix_budget(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate incremental orders per paid source, with carry-over and saturation, and allocate next month's budget.

    A source is paid if it appears in the rules and has spend. Sponsored post rules take priority, so
    their orders are attributed to the same source as their spend rather than to the network's ads.
    """
    funnel = Funnel.open(spark, data_dir, calendar)
    funnel = funnel.under(funnel.rules.promote(SPONSORED_POST_SOURCES))
    sources = sorted({rule.source for rule in funnel.rules.rules})
    curves = fit_response_curves(funnel.spend, funnel.order_credits, sources, calendar)
    next_month = calendar.last_day.replace(day=28) + timedelta(days=4)
    return plan_budget(curves, days=monthrange(next_month.year, next_month.month)[1])
