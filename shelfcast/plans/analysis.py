"""Sales analysis by product, category, channel, store and customer."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import job
from shelfcast.config import HOLDOUT_WEEKS
from shelfcast.models import assortment
from shelfcast.operators import analysis, baskets, cleaning, demand, returns, trips
from shelfcast.plans.inputs import Inputs
from shelfcast.sources.schemas import SALES
from shelfcast.sources.scratch import measured


@job
def category_channel_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate revenue, units and receipts by month, category and channel, with all subtotals."""
    inputs = Inputs(spark, input_dir)
    num_partitions = cleaning.plan_sales_partitioning(inputs.raw_sales).tasks
    return analysis.category_channel_cube(
        inputs.with_category(inputs.sales), num_partitions
    )


@job
def product_margin_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up revenue, gross margin and returns over the product hierarchy, from product level to grand total."""
    inputs = Inputs(spark, input_dir)
    return analysis.product_margin_rollup(inputs.sales, inputs.products)


@job
def store_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare stores by revenue, receipts, customers and basket value, ranked within each store format."""
    inputs = Inputs(spark, input_dir)
    return analysis.store_performance(inputs.sales, inputs.stores)


@job
def customer_segment_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare customer segments per year by buyers, repeat buyers, revenue and reliance on promotions."""
    inputs = Inputs(spark, input_dir)
    return analysis.customer_segment_sales(inputs.with_segment(inputs.sales))


@job
def category_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with month-over-month and year-over-year growth."""
    inputs = Inputs(spark, input_dir)
    return analysis.category_growth(inputs.sales, inputs.products, inputs.days)


@job
def category_seasonality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how each category's demand varies by weekday and by month of the year."""
    inputs = Inputs(spark, input_dir)
    return analysis.category_seasonality(inputs.sales, inputs.products, inputs.days)


@job
def sku_abc_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes, to show how concentrated sales are."""
    inputs = Inputs(spark, input_dir)
    return analysis.abc_classes(inputs.sales, inputs.products)


@job
def products_bought_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find product pairs that co-occur on three or more receipts, to show what else a stockout or markdown affects."""
    return baskets.find_frequent_pairs(Inputs(spark, input_dir).raw_sales)


@job
def shopping_trips(
    spark: SparkSession, input_dir: str, gap_minutes: int = trips.TRIP_GAP_MINUTES
) -> DataFrame:
    """Sessionize each customer's sales lines into shopping trips, with a default inactivity gap of 30 minutes.

    One visit often produces several receipts, so trips are used to measure visit frequency and value.
    """
    return trips.shopping_trips(Inputs(spark, input_dir).sales, gap_minutes)


@job
def unexplained_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare stores by refunds that have no matching purchase by the customer in the previous 90 days."""
    raw_sales = Inputs(spark, input_dir).raw_sales
    # Duplicate purchases do not affect matching, so only the small set of returns needs deduplication.
    deduped_returns = returns.select_returns(raw_sales).distinct().select(SALES.names)
    return returns.summarize_returns_by_store(
        returns.match_returns(
            measured(deduped_returns), returns.select_purchases(raw_sales)
        )
    )


@job
def store_range_gaps(
    spark: SparkSession,
    input_dir: str,
    settings: assortment.RangeSettings = assortment.RangeSettings(),
) -> DataFrame:
    """Recommend 50 products that each store has never sold, based on sales at stores with a similar assortment.

    The last nine weeks are held out from training, and ``sold_later`` flags recommendations that sold in that period.
    """
    inputs = Inputs(spark, input_dir).sized_for_sales()
    demand.require_weeks(inputs.weeks, HOLDOUT_WEEKS + 1)
    store_assortments = assortment.store_ranges(
        inputs.sales, inputs.products, inputs.stores, inputs.weeks.tail(HOLDOUT_WEEKS)
    )
    return assortment.recommend_assortment_gaps(store_assortments, settings)
