"""Aggregates for correlation and prediction error. Each uses a fixed-size buffer and supports map-side aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count_if,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from hearthline.functions.numbers import is_finite
from hearthline.functions.rules import is_satisfied


def has_multiple_values(value: Column) -> Column:
    """Return true if the group has multiple distinct values. Variance is unreliable here: it is rarely exactly 0."""
    return F.min(value) < F.max(value)


def has_multiple_values_null_safe(value: Column) -> Column:
    """Like `has_multiple_values`, but counts null as a value.

    Compares 64-bit hashes because strings would force a sort-based aggregation.
    """
    return has_multiple_values(xxhash64(value, value.isNull()))


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns; null rather than an error if either is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), correlation)


def error_metrics(prediction: Column, actual: Column) -> dict[str, Column]:
    """Return RMSE, MAE, R-squared (null for a constant target) and MAPE (as a fraction), keyed by metric name."""
    error = prediction - actual
    mse = avg(error * error)
    return {
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(has_multiple_values(actual), 1 - try_divide(mse, var_pop(actual))),
        "mape": avg(F.abs(try_divide(error, actual))),
    }


def count_invalid_prices(price: Column) -> Column:
    """Count prices that are null, non-finite or non-positive."""
    return count_if(~is_satisfied(is_finite(price) & (price > 0)))
