"""Data-quality reports on the raw extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.catalog import job
from shelfcast.config import NO_PROMO
from shelfcast.operators import quality, similarity
from shelfcast.operators.joins import union_all
from shelfcast.plans.inputs import Inputs


@job
def sales_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every column of the raw sales for missing, dominant, negative and padded values."""
    return quality.profile_columns(Inputs(spark, input_dir).raw_sales).drop(
        "text_length"
    )


@job
def orphan_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the foreign keys in sales or inventory that are missing from their master table, with row counts."""
    inputs = Inputs(spark, input_dir)
    shared_keys = {
        "sku_id": inputs.products.select("sku_id"),
        "store_id": inputs.stores.select("store_id"),
    }
    sales_keys = {
        "customer_id": inputs.customers.select("cust_id"),
        "promo_id": inputs.promotions.select("promo_id"),
    }
    sales = inputs.raw_sales.withColumn(
        "promo_id", F.nullif("promo_id", F.lit(NO_PROMO))
    )
    orphans = {
        "sales_transactions": quality.orphan_keys(sales, shared_keys | sales_keys),
        "inventory_snapshot": quality.orphan_keys(inputs.inventory, shared_keys),
    }
    return union_all(
        [
            df.select(F.lit(table).alias("source_table"), "*")
            for table, df in orphans.items()
        ]
    )


@job
def sku_id_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest the master ID for each mistyped SKU ID, with the sales it currently excludes from the demand table."""
    inputs = Inputs(spark, input_dir)
    return quality.sku_id_repairs(inputs.sales, inputs.products)


@job
def similar_product_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group products whose names are within an edit distance of two, as potential duplicate listings.

    A duplicate listing splits one product's demand and stock. Matching normalizes case and whitespace.
    """
    return similarity.find_similar_names(Inputs(spark, input_dir).products)


@job
def master_data_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the product and inventory records that would silently distort forecasts and risk scores."""
    inputs = Inputs(spark, input_dir)
    return quality.master_data_faults(inputs.products, inputs.inventory)


@job
def demand_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile line counts, units and revenue between the raw sales and the weekly demand table."""
    inputs = Inputs(spark, input_dir)
    return quality.demand_reconciliation(inputs.raw_sales, inputs.products)


@job
def line_value_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the sales lines whose revenue is inconsistent with their quantity, price and discount."""
    return quality.line_value_mismatches(Inputs(spark, input_dir).sales)


@job
def store_feed_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate, undated and late-arriving (after week close) sales lines per store and month."""
    return quality.store_feed_quality(
        Inputs(spark, input_dir).sized_for_sales().raw_sales
    )


@job
def posting_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the completeness of weekly sales at week close and in the following weeks."""
    return quality.posting_completeness(Inputs(spark, input_dir).sales)


@job
def store_sales_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the date ranges in which a store reported no sales, which the demand table would treat as zero demand."""
    inputs = Inputs(spark, input_dir)
    return quality.store_sales_gaps(inputs.raw_sales, inputs.stores, inputs.days)
