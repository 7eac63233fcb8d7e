"""Promotion jobs: calendar features, redemption audits, uplift analysis and markdown recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import job
from shelfcast.config import HORIZON_WEEKS
from shelfcast.operators import markdown, promotions
from shelfcast.operators.markdown import DEFAULT_CLEARANCE_POLICY, ClearancePolicy
from shelfcast.plans.inputs import Inputs


@job
def promo_use_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each promotion code redeemed at the point of sale against the campaign's dates and target."""
    inputs = Inputs(spark, input_dir)
    return promotions.promo_use_audit(
        inputs.sales, inputs.products, inputs.promotions, inputs.raw_sales
    )


@job
def promo_week_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build promotion calendar features per product and week, covering the history and the forecast horizon."""
    inputs = Inputs(spark, input_dir)
    return promotions.promo_week_features(
        inputs.products, inputs.promotions, inputs.weeks.extend(HORIZON_WEEKS)
    )


@job
def promo_uplift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare daily demand for the promoted products during each campaign with the preceding four weeks."""
    inputs = Inputs(spark, input_dir)
    return promotions.promo_uplift(
        inputs.sales, inputs.products, inputs.promotions, inputs.days
    )


@job
def discount_response(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the sensitivity of weekly demand to the advertised discount for each category."""
    return _compute_discount_response(Inputs(spark, input_dir))


@job
def markdown_depth(
    spark: SparkSession,
    input_dir: str,
    policy: ClearancePolicy = DEFAULT_CLEARANCE_POLICY,
) -> DataFrame:
    """Recommend the discount that clears each overstocked product's excess stock with the smallest margin loss."""
    inputs = Inputs(spark, input_dir)
    return markdown.optimize_markdown_depth(
        inputs.risk(), _compute_discount_response(inputs), inputs.promotions, policy
    )


def _compute_discount_response(inputs: Inputs) -> DataFrame:
    products = promotions.with_promo_calendars(
        inputs.products, inputs.promotions, inputs.weeks
    )
    return promotions.discount_response(inputs.history(products))
