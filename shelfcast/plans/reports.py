"""KPIs and chart data for the management report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.catalog import job
from shelfcast.operators import demand, forecasting, reporting
from shelfcast.operators.demand import DemandHistory
from shelfcast.plans.inputs import Inputs
from shelfcast.sources.tables import ResultFolder

TOP_SELLER_COUNT = 10
OUTLOOK_WEEKS = 20


def load_top_seller_history(inputs: Inputs, sku_volume: DataFrame) -> DemandHistory:
    """Load recent demand for the product master's top SKU by units sold. The SKU filter is pushed down to the scan."""
    top_sku = demand.select_top_skus(
        sku_volume.join(inputs.products.select("sku_id"), "sku_id"), 1
    )
    product = inputs.products.filter(
        F.col("sku_id").isin([row.sku_id for row in top_sku.collect()])
    )
    return inputs.recent_history(OUTLOOK_WEEKS, product)


@job
def kpi_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a one-row summary of sales totals, action counts and financial exposure, without training a model."""
    inputs = Inputs(spark, input_dir)
    summary = reporting.build_business_summary(inputs.sales, inputs.risk())
    return ResultFolder(spark, output_dir).save_record("summary", summary)


@job
def monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the cleaned sales by calendar month."""
    return reporting.monthly_revenue(Inputs(spark, input_dir).sales)


@job
def top_sellers(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ten products with the most units sold."""
    return demand.select_top_skus(
        demand.compute_sku_volume(Inputs(spark, input_dir).sales), TOP_SELLER_COUNT
    )


@job
def best_seller_outlook(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the best seller's last twenty weeks of demand, followed by its moving-average forecast."""
    inputs = Inputs(spark, input_dir)
    history = load_top_seller_history(inputs, demand.compute_sku_volume(inputs.sales))
    return reporting.combine_history_and_forecast(
        history, forecasting.moving_average_forecast(history).table()
    )
