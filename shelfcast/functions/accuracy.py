"""Forecast error metrics, aggregated over all rows in a group. Each returns 0 for empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero, safe_divide, total


def wape(actual: Column, predicted: Column) -> Column:
    """Return total absolute error as a percentage of total absolute demand, treating a zero denominator as 1."""
    total_abs_error = total(F.abs(actual - predicted))
    return safe_divide(total_abs_error, total(F.abs(actual)), total_abs_error) * 100


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return or_zero(F.avg(F.abs(actual - predicted)))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return or_zero(F.sqrt(F.avg(F.pow(actual - predicted, 2))))


def improvement_pct(baseline_error: Column, model_error: Column) -> Column:
    """Return the percentage reduction in error relative to the baseline, treating a zero denominator as 1."""
    error_reduction = baseline_error - model_error
    return safe_divide(error_reduction, baseline_error, error_reduction) * 100
