"""Generalised linear models, fitted by Spark ML and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.config import Calendar
from funnelworks.scratch import materialize

# Light L2 regularisation, which shrinks estimates for rare categories towards the average.
RIDGE_PENALTY = 0.01
# The most frequent values of a category are one-hot encoded; the rest are hashed into a few shared buckets.
DEDICATED_INDICATORS = 32
SHARED_INDICATORS = 16
# Models train on records that started at least this many days before the run day, and score later ones.
HOLDOUT_DAYS = 60


def get_last_training_day(calendar: Calendar) -> date:
    return calendar.run_day - timedelta(days=HOLDOUT_DAYS)


def one_hot(column: Column, levels: Sequence[object]) -> list[Column]:
    """Return one indicator column per level. All indicators are false for null and unseen values."""
    return [column.eqNullSafe(level) for level in levels]


def encode_category(train_df: DataFrame, column: Column) -> list[Column]:
    """Encode a categorical column as a bounded number of indicators. Each non-null value sets exactly one."""
    counts = train_df.groupBy(column.alias("level")).count().dropna()
    top_levels = [
        row.level
        for row in counts.orderBy(F.desc("count"), "level").take(DEDICATED_INDICATORS)
    ]
    hash_bucket = F.when(
        column.isNotNull() & ~column.isin(top_levels),
        F.pmod(F.xxhash64(column), F.lit(SHARED_INDICATORS)),
    )
    return [
        *one_hot(column, top_levels),
        *one_hot(hash_bucket, range(SHARED_INDICATORS)),
    ]


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return an expression for the probability that `label` is true."""
    return _fit_glm(train_df, features, label, "binomial")


def fit_poisson_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a Poisson regression on the counts in `label` and return an expression for the expected count."""
    return _fit_glm(train_df, features, label, "poisson")


def _fit_glm(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    feature_exprs = {
        f"x{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    columns = {**feature_exprs, "label": label.cast("double")}
    examples = materialize(
        train_df.select(*(expr.alias(name) for name, expr in columns.items())),
        "examples",
    )
    summary = examples.selectExpr(
        "avg(label) AS mean",
        *(f"min({name}) < max({name}) AS {name}" for name in columns),
    )
    stats = summary.first()
    # Drop constant features, such as a source absent from the training data, which would make the system singular.
    varying_features = [name for name in feature_exprs if stats[name]]
    if not (varying_features and stats["label"]):
        return F.lit(stats["mean"] or 0.0)

    regression = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-4
    )
    model = regression.fit(
        examples.select(
            array_to_vector(F.array(*varying_features)).alias("features"), "label"
        )
    )
    score = model.intercept + sum(
        feature_exprs[name] * weight
        for name, weight in zip(varying_features, model.coefficients.tolist())
    )
    return 1 / (1 + F.exp(-score)) if family == "binomial" else F.exp(score)
