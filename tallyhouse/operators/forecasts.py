"""Forecast each issuer's sales one month ahead.

Most issuers have too few months of sales for a per-issuer model. A single pooled regression is
therefore fitted on log sales, predicting the next month from the level and regularity of an
issuer's earlier sales.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.functions.days import clamp, month_number
from tallyhouse.functions.money import fill_zero, ratio, sum_money
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.trends import monthly_sales
from tallyhouse.storage import materialize

# Every earlier month is a training target. Its sample weight is this factor times the weight of
# the following month.
_TRAINING_DECAY = 0.7
# Monthly decay factors for the short-term and long-term exponential moving averages.
_SHORT_MEMORY, _LONG_MEMORY = 0.6, 0.9
_RIDGE_PENALTY = 1.0
# Exceeds the log of any total the money type can hold; keeps extreme extrapolations finite.
_MAX_LOG_SALES = 60


def _log_sales(total: str) -> str:
    """Return SQL for ``ln(1 + total)``, treating negative totals (net returns) as 0."""
    return f"log1p(greatest(double({total}), 0))"


def _exponential_moving_average(value: str, decay: float) -> str:
    return (
        f"sum({value} * pow({decay}, age - 1) * (1 - {decay})) FILTER (WHERE age > 0)"
    )


# Aggregates over an issuer's monthly sales. ``age`` is 1 for the month before the target month.
_FEATURES = {
    "constant": "1D",
    "latest": f"sum(if(age = 1, {_log_sales('total')}, 0))",
    "short_level": _exponential_moving_average(_log_sales("total"), _SHORT_MEMORY),
    "long_level": _exponential_moving_average(_log_sales("total"), _LONG_MEMORY),
    "long_level_squared": f"pow({_exponential_moving_average(_log_sales('total'), _LONG_MEMORY)}, 2)",
    "regularity": _exponential_moving_average("1", _LONG_MEMORY),
}


def _build_history_features(sales: DataFrame, month: date) -> DataFrame:
    """Build per-issuer features for predicting ``month`` (``months_back`` 0) and each earlier month."""
    monthly = derive_columns(
        monthly_sales(sales),
        months_ago=f"{month_number.sql(literal(month))} - month_no",
    )
    rolling_origins = monthly.where("months_ago >= 0").selectExpr(
        "*", "explode(sequence(0, months_ago)) AS months_back"
    )
    aggregates = alias_columns(
        previous_total=sum_money("total", where="age = 1"),
        actual_total=sum_money("total", where="age = 0"),
        **_FEATURES,
    )
    return (
        derive_columns(rolling_origins, age="months_ago - months_back")
        .groupBy("issuer_tax_id", "months_back")
        .agg(*aggregates)
        .where("regularity IS NOT NULL")
    )


def _fit_ridge(training: DataFrame) -> list[float]:
    """Fit a weighted ridge regression. Spark aggregates the normal equations into a single row."""
    terms = [*_FEATURES, _log_sales("actual_total")]
    weight = f"pow({_TRAINING_DECAY}, months_back - 1)"
    sums = [
        fill_zero(f"sum({weight} * {name} * {term})")
        for name in _FEATURES
        for term in terms
    ]
    equations = np.array(training.agg(*sums).first()).reshape(
        len(_FEATURES), len(terms)
    )
    regularized = equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES))
    return np.linalg.solve(regularized, equations[:, -1]).tolist()


def forecast_sales(sales: DataFrame, month: date) -> DataFrame:
    """Return forecast and actual sales in ``month`` for every issuer with earlier sales.

    Sales in or after ``month`` do not leak into the forecast.
    """
    features = materialize(_build_history_features(sales, month))
    coefficients = _fit_ridge(features.where("months_back > 0"))
    log_prediction = " + ".join(
        f"{name} * {coef:e}" for name, coef in zip(_FEATURES, coefficients)
    )
    forecast = f"expm1({clamp.sql(log_prediction, '0', str(_MAX_LOG_SALES))}) AS forecast_total"
    return features.where("months_back = 0").selectExpr(
        "issuer_tax_id", "previous_total", "actual_total", forecast
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing the sum of squared log errors with the best constant baseline."""
    error = (
        f"sum(pow({_log_sales('forecast_total')} - {_log_sales('actual_total')}, 2))"
    )
    baseline = f"var_pop({_log_sales('actual_total')}) * count(*)"
    metrics = alias_columns(
        n_issuers="count(*)",
        error=error,
        baseline_error=baseline,
        relative_error=ratio(error, baseline),
    )
    return forecasts.agg(*metrics)
