"""Approximate aggregations with known error bounds, for cases where an exact result is not worth the shuffle."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import job
from shelfcast.operators import demand, sketches
from shelfcast.plans.inputs import Inputs
from shelfcast.sources.tables import ResultFolder


@job
def approx_customer_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a customer sketch per category and month, and estimate all distinct counts from the sketches."""
    inputs = Inputs(spark, input_dir)
    sketch_df = sketches.customer_sketches(
        inputs.with_category(inputs.raw_sales["sku_id", "customer_id", "sold_at"])
    )
    return sketches.estimate_distinct_customers(
        ResultFolder(spark, output_dir).save("customer_sketches", sketch_df)
    )


@job
def approx_demand_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of sales line value and weekly product demand per category."""
    inputs = Inputs(spark, input_dir)
    weekly = demand.weekly_units(inputs.sales, keep_undated=True).join(
        inputs.products, "sku_id"
    )
    return sketches.estimate_demand_quantiles(
        inputs.with_category(inputs.sales, "inner"), weekly
    )


@job
def approx_top_sellers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each month's heavy-hitter SKUs directly from raw sales, without aggregating every SKU."""
    return sketches.find_heavy_hitter_skus(Inputs(spark, input_dir).raw_sales)
