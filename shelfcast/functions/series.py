"""Expressions over a short weekly time series, represented as a list of columns in chronological order."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.config import BASELINE_LAG


def row_sum(values: Sequence[Column]) -> Column:
    """Sum the columns from left to right, so the result is independent of partitioning."""
    return reduce(add, values) if values else F.lit(0.0)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean, or 0 if ``values`` is empty."""
    return row_sum(values) / max(len(values), 1)


def row_stddev(values: Sequence[Column], ddof: int) -> Column:
    """Return the row-wise sample (``ddof=1``) or population (``ddof=0``) standard deviation."""
    mean = row_mean(values)
    return F.sqrt(
        row_sum([F.pow(value - mean, 2) for value in values]) / (len(values) - ddof)
    )


def value_at(series: Column, index: Column | int) -> Column:
    """Return the array element at a 0-based index as a double, or 0 if the index is out of bounds."""
    return F.coalesce(F.get(series, index).cast("double"), F.lit(0.0))


def seasonal_naive(series: Column, origin: Column | int, horizon: int) -> Column:
    """Return the seasonal naive forecast for ``horizon`` weeks after index ``origin``.

    Uses the value four weeks before the target, or eight weeks before if the four-week lag is not yet observed.
    """
    cycles = (horizon - 1) // BASELINE_LAG + 1
    return value_at(series, origin + horizon - cycles * BASELINE_LAG)


def fill_gaps(entries: Column, length: int) -> Column:
    """Convert sorted sparse ``(index, value)`` structs to a dense, zero-filled array of size ``length``.

    Each entry expands to its leading zeros followed by its value, so the cost is linear in ``length``.
    """

    def zeros_after(entry: Column, end_index: Column | int) -> Column:
        return F.array_repeat(
            F.lit(0).cast("long"), end_index - F.coalesce(entry["index"] + 1, F.lit(0))
        )

    def pad_entry(entry: Column, position: Column) -> Column:
        return F.concat(
            zeros_after(F.get(entries, position - 1), entry["index"]),
            F.array(entry["value"]),
        )

    trailing_zeros = zeros_after(F.try_element_at(entries, F.lit(-1)), length)
    return F.coalesce(
        F.concat(F.flatten(F.transform(entries, pad_entry)), trailing_zeros),
        trailing_zeros,
    )
