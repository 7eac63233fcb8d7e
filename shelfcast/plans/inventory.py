"""Inventory risk scoring and replenishment planning jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import job
from shelfcast.config import AVERAGE_WEEKS, DEFAULT_POLICY, RiskPolicy
from shelfcast.operators import (
    budgeting,
    demand,
    double_listings,
    level_planning,
    reorder_replay,
    replenishment,
    risk,
    similarity,
)
from shelfcast.plans.inputs import Inputs
from shelfcast.sources.tables import ResultFolder


@job
def inventory_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum each product's stock, reorder point and safety stock across all stores."""
    return risk.compute_inventory_position(Inputs(spark, input_dir).inventory)


@job
def risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Save each stocked product's stockout and overstock risk, action and financial impact, most urgent first."""
    scores = risk.sort_by_urgency(Inputs(spark, input_dir).risk(policy))
    return ResultFolder(spark, output_dir, table_format).save("risk_scores", scores)


@job
def store_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Save risk scores per store and product, to expose local shortages that chain-level totals hide."""
    inputs = Inputs(spark, input_dir)
    scores = risk.score_store_risk(
        inputs.inventory, inputs.sales, inputs.products, inputs.weeks, policy
    )
    return ResultFolder(spark, output_dir, table_format).save(
        "store_risk_scores", scores
    )


@job
def category_exposure(
    spark: SparkSession, input_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate inventory risk by category: products per action, stock value, weeks of cover and financial impact."""
    return risk.category_exposure(Inputs(spark, input_dir).risk(policy), policy)


@job
def impact_ranked_actions(
    spark: SparkSession, input_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rank the products that need action by financial impact, with the cumulative share of the total."""
    return risk.rank_by_impact(Inputs(spark, input_dir).risk(policy))


@job
def level_shift_risk(
    spark: SparkSession, input_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rescore stocked products with a demand level shift in the last 13 weeks, assuming the new level persists."""
    inputs = Inputs(spark, input_dir)
    return level_planning.score_level_shift_risk(
        inputs.history(), inputs.inventory, policy
    )


@job
def double_listing_risk(
    spark: SparkSession, input_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report which actions would change if products with near-duplicate names pooled their stock and demand."""
    inputs = Inputs(spark, input_dir)
    inventory = double_listings.add_unstocked_products(
        inputs.inventory, inputs.products
    )
    scores = risk.score_risk(
        inventory, risk.build_demand_outlook(inputs.recent_history()), policy
    )
    return double_listings.compare_pooled_actions(
        scores, similarity.find_similar_names(inputs.products), policy
    )


@job
def risk_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the sensitivity of action counts and sales at risk to the cover target and risk threshold."""
    return risk.sweep_thresholds(Inputs(spark, input_dir).risk())


@job
def reorder_point_breaches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List store inventory positions that are out of stock, below safety stock, or at or below the reorder point."""
    return replenishment.reorder_point_breaches(Inputs(spark, input_dir).inventory)


@job
def replenishment_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Save an order for each product that needs reordering, with the unmet demand during the two-week lead time."""
    inputs = Inputs(spark, input_dir)
    orders = replenishment.replenishment_orders(
        inputs.inventory, inputs.recent_history(), policy=policy
    )
    return ResultFolder(spark, output_dir, table_format).save(
        "replenishment_orders", orders
    )


@job
def budgeted_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
    budget: float | None = None,
) -> DataFrame:
    """Save the orders that maximize expected revenue across all stocked products, subject to ``budget``.

    The budget defaults to half the total cost of ``replenishment_orders``.
    """
    inputs = Inputs(spark, input_dir)
    history = inputs.recent_history().checkpointed()
    if budget is None:
        budget = budgeting.compute_half_order_cost(
            replenishment.replenishment_orders(inputs.inventory, history)
        )
    orders = budgeting.allocate_order_budget(
        risk.score_risk(inputs.inventory, risk.build_demand_outlook(history)), budget
    )
    return ResultFolder(spark, output_dir, table_format).save("budgeted_orders", orders)


@job
def budget_frontier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute expected revenue and marginal return at several budget levels, to help set the purchasing budget."""
    return budgeting.compute_budget_frontier(Inputs(spark, input_dir).risk())


@job
def reorder_policy_simulation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate the 'Reorder Now' policy on past demand, and summarize lost sales, orders and stock per product.

    Saves the weekly simulation results as ``reorder_course``.
    """
    inputs = Inputs(spark, input_dir)
    demand.require_weeks(inputs.weeks, reorder_replay.MIN_WEEKS)
    stocked_products = inputs.products.join(
        risk.compute_inventory_position(inputs.inventory), "sku_id"
    )
    simulation = reorder_replay.simulate_weekly_inventory(
        inputs.history(stocked_products), policy
    )
    return reorder_replay.summarize_simulation(
        ResultFolder(spark, output_dir, table_format).save("reorder_course", simulation)
    )


@job
def safety_stock_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each product's safety stock and reorder point from its forecast error, alongside the current levels."""
    inputs = Inputs(spark, input_dir)
    history = inputs.recent_history(replenishment.ERROR_WEEKS + AVERAGE_WEEKS)
    return replenishment.safety_stock_targets(inputs.inventory, history)


@job
def stock_runout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each product's stock over the forecast horizon to estimate stockout timing and unmet demand."""
    inputs = Inputs(spark, input_dir)
    return replenishment.project_stock_depletion(inputs.inventory, inputs.forecast())


@job
def dead_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """List stock with no forecast demand, which the overstock score misses, with its idle time and tied-up capital."""
    inputs = Inputs(spark, input_dir)
    return replenishment.dead_stock(inputs.risk(), inputs.raw_sales, inputs.products)


@job
def store_forecast_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each product's six-week forecast to stores by their share of its recent sales."""
    inputs = Inputs(spark, input_dir)
    return replenishment.allocate_to_stores(inputs.forecast(), inputs.sales)


@job
def store_transfers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose transfers from stores above their reorder point to stores below it, before ordering new stock."""
    inputs = Inputs(spark, input_dir)
    return replenishment.plan_store_transfers(inputs.inventory, inputs.stores)
