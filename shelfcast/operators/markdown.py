"""Markdown depth optimisation for clearing surplus stock."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import HORIZON_WEEKS, MARKDOWN
from shelfcast.functions.values import floor_at_zero, or_unknown, ratio
from shelfcast.operators.joins import join_dimension
from shelfcast.sources.scratch import measured

CLEARS_SURPLUS = "clears_surplus"
LEAST_LOSS = "least_loss"


@dataclass(frozen=True)
class ClearancePolicy:
    """Constraints for choosing a markdown.

    Attributes:
        weeks: Target number of weeks to clear the surplus.
        step_pct: Discounts are multiples of this, or equal to ``max_discount_pct``.
        max_discount_pct: Maximum discount, even if it does not clear the surplus.
    """

    weeks: int = 12
    step_pct: float = 5
    max_discount_pct: float = 60

    def rung(self, steps: Column) -> Column:
        """Return the discount for the given number of steps, clamped between 0 and ``max_discount_pct``."""
        return F.least(
            floor_at_zero(steps) * self.step_pct, F.lit(self.max_discount_pct)
        ).cast("double")


DEFAULT_CLEARANCE_POLICY = ClearancePolicy()


def optimize_markdown_depth(
    risk: DataFrame,
    response: DataFrame,
    promotions: DataFrame,
    policy: ClearancePolicy = DEFAULT_CLEARANCE_POLICY,
) -> DataFrame:
    """For each product to mark down, find the discount that clears its surplus in time with the least margin loss.

    The surplus is the stock in excess of the six-week forecast. Demand is the forecast, raised by the category's
    measured lift per discount point; a category without a positive lift falls back to the average of the others.
    ``needed_discount_pct`` is the minimum that clears the surplus, and is null if discounts have no known effect.

    If the policy allows that discount, ``advice`` is ``clears_surplus`` and it is rounded up to an allowed step, since
    a deeper one would sell the same units for less. Otherwise it is ``least_loss``, with the discount that minimises
    the margin loss plus the retail value of the leftover units. ``beyond_experience`` flags a discount
    deeper than any campaign's, for which the lift is an extrapolation.

    Args:
        risk: The risk table.
        response: The result of :func:`~shelfcast.operators.promotions.discount_response`.
    """
    category_lifts = measured(
        response.filter((F.col("slope") > 0) & (F.col("intercept") > 0)).select(
            "category", "skus", ratio("slope", "intercept").alias("own_lift")
        )
    )
    mean_lift = category_lifts.agg(
        ratio(F.sum(F.col("own_lift") * F.col("skus")), F.sum("skus"))
    ).scalar()
    max_observed_discount = promotions.agg(
        floor_at_zero(F.max("discount_pct"))
    ).scalar()
    overstocked = risk.filter(F.col("action") == MARKDOWN).withColumn(
        "category", or_unknown("category")
    )
    markdowns = join_dimension(overstocked, category_lifts, "category").withColumns(
        {
            "lift_per_point": F.coalesce("own_lift", mean_lift, F.lit(0.0)),
            "surplus_units": F.col("stock_on_hand") - F.col("forecast_6w_units"),
        }
    )

    surplus = F.col("surplus_units")
    lift = F.col("lift_per_point")
    needed_discount = F.col("needed_discount_pct")
    baseline_demand = F.col("forecast_6w_units") * policy.weeks / HORIZON_WEEKS
    needed_discount_expr = F.when(surplus <= baseline_demand, 0.0).otherwise(
        F.round(ratio(ratio(surplus, baseline_demand) - 1, lift), 9)
    )
    can_clear = F.coalesce(needed_discount <= policy.max_discount_pct, F.lit(False))
    discount_expr = F.when(
        can_clear, policy.rung(F.ceil(needed_discount / policy.step_pct))
    ).otherwise(_min_loss_discount(lift, policy))
    markdowns = markdowns.withColumn(
        "needed_discount_pct", needed_discount_expr
    ).withColumn("discount_pct", discount_expr)

    discount = F.col("discount_pct")
    demand = baseline_demand * (1 + lift * discount)
    price_cut = F.col("unit_price") * discount / 100
    expected_units = F.when(can_clear, surplus).otherwise(demand)
    return markdowns.select(
        "sku_id",
        "category",
        "stock_on_hand",
        surplus,
        lift,
        needed_discount,
        F.when(can_clear, CLEARS_SURPLUS).otherwise(LEAST_LOSS).alias("advice"),
        discount,
        (F.col("unit_price") - price_cut).alias("markdown_price"),
        (ratio(surplus, demand) * policy.weeks).alias("weeks_to_clear"),
        expected_units.alias("expected_units"),
        (surplus - expected_units).alias("leftover_units"),
        (expected_units * price_cut).alias("margin_loss"),
        (F.col("unit_price") - price_cut < F.col("cost_price")).alias("below_cost"),
        (discount > max_observed_discount).alias("beyond_experience"),
    )


def _min_loss_discount(lift: Column, policy: ClearancePolicy) -> Column:
    """Return the allowed discount that maximises revenue, assuming stock does not run out."""

    def revenue(discount: Column) -> Column:
        return (100 - discount) * (1 + lift * discount)

    # Price falls and demand rises linearly with the discount, so revenue is a parabola with its maximum here.
    optimal_steps = floor_at_zero(50 - ratio(F.lit(0.5), lift)) / policy.step_pct
    lower = policy.rung(F.floor(optimal_steps))
    upper = policy.rung(F.ceil(optimal_steps))
    return F.when(revenue(upper) > revenue(lower), upper).otherwise(lower)
