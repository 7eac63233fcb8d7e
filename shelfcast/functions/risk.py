"""Formulas for risk scores, recommended actions and financial impact, based on stock, recent demand and forecasts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_POLICY, HEALTHY, MARKDOWN, REORDER, WATCH
from shelfcast.functions.values import clamp_to_unit, floor_at_zero, ratio, safe_divide


def weeks_cover(
    stock: Column,
    weekly_demand: Column,
    default: float = DEFAULT_POLICY.no_demand_cover,
) -> Column:
    """Return weeks of stock cover, or ``default`` when demand is zero, even if stock is also zero."""
    return safe_divide(stock, weekly_demand, default)


def stockout_risk(
    cover: Column, target_weeks: Column | float = DEFAULT_POLICY.target_weeks
) -> Column:
    """Return a risk score that decreases linearly from 1 at zero cover to 0 at ``target_weeks``."""
    return clamp_to_unit(1 - cover / target_weeks)


def overstock_ratio(stock: Column, forecast: Column) -> Column:
    """Return surplus stock as a multiple of the forecast. A zero forecast yields 0, so dead stock is not detected."""
    return floor_at_zero(ratio(stock, forecast) - 1)


def overstock_risk(
    surplus_ratio: Column, saturation: float = DEFAULT_POLICY.overstock_saturation
) -> Column:
    """Return a risk score that increases linearly from 0 with no surplus to 1 at a surplus ratio of ``saturation``."""
    return clamp_to_unit(surplus_ratio / saturation)


def action(
    stockout: Column,
    overstock: Column,
    threshold: Column | float = DEFAULT_POLICY.threshold,
) -> Column:
    """Return the recommended action for the given stockout and overstock risk scores."""
    is_low = stockout >= threshold
    is_excess = overstock >= threshold
    return (
        F.when(is_low & is_excess, WATCH)
        .when(is_low, REORDER)
        .when(is_excess, MARKDOWN)
        .otherwise(HEALTHY)
    )


def sales_at_risk(
    stockout: Column,
    weekly_demand: Column,
    price: Column,
    n_weeks: Column | float = DEFAULT_POLICY.target_weeks,
) -> Column:
    """Return revenue over ``n_weeks`` weeks, weighted by the stockout risk."""
    return stockout * weekly_demand * price * n_weeks


def capital_locked(stock: Column, forecast: Column, unit_cost: Column) -> Column:
    """Return the purchase cost of stock in excess of the forecast."""
    return floor_at_zero(stock - forecast) * unit_cost
