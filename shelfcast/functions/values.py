"""Arithmetic, aggregate and label expressions with explicit handling of nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.config import NO_PROMO, UNKNOWN

MONEY = "decimal(28,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from the source header."""
    return F.col("`" + name.replace("`", "``") + "`")


def or_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def or_unknown(label: Column | str) -> Column:
    """Replace null labels with ``Unknown``."""
    return F.coalesce(label, F.lit(UNKNOWN))


def floor_at_zero(value: Column | str) -> Column:
    """Replace negative values and nulls with 0."""
    return F.greatest(value, F.lit(0))


def clamp_to_unit(value: Column) -> Column:
    """Clamp the value to the interval [0, 1]."""
    return F.least(floor_at_zero(value), F.lit(1))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid the precision loss of decimal division. Return null for a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: Column | float
) -> Column:
    """Divide two columns, returning ``default`` for a zero denominator."""
    return F.coalesce(ratio(numerator, denominator), F.lit(default))


def exact(value: Column | str) -> Column:
    """Cast an integer to a wide decimal to avoid overflow and precision loss in multiplication."""
    return as_column(value).cast("decimal(38,0)")


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(value))


def money_total(value: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or 0 if there are none."""
    return total(value).cast(MONEY)


def line_totals() -> list[Column]:
    """Return the ``line_count``, ``units`` and ``revenue`` aggregates for a group of sales lines."""
    return [
        F.count("*").alias("line_count"),
        total("quantity").alias("units"),
        money_total("total_value").alias("revenue"),
    ]


def combined_line_totals() -> list[Column]:
    """Return aggregates that roll up pre-aggregated ``line_count``, ``units`` and ``revenue`` columns."""
    return [
        total("line_count").alias("line_count"),
        total("units").alias("units"),
        money_total("revenue").alias("revenue"),
    ]


def has_promotion(promo_id: Column) -> Column:
    """Check whether a sales line's promotion code is neither null nor the ``NO_PROMO`` placeholder."""
    return promo_id.isNotNull() & (promo_id != NO_PROMO)


def record(**fields: Column | str | float) -> Column:
    """Build a struct of named fields, treating non-Column values as literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
