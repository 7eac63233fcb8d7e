"""Jobs that transform raw sales lines into clean sales, weekly demand and model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.catalog import job
from shelfcast.functions.calendar import month_label
from shelfcast.functions.values import line_totals, or_unknown
from shelfcast.operators import (
    cleaning,
    demand,
    enrichment,
    features,
    level_planning,
    level_shifts,
    patterns,
)
from shelfcast.plans.inputs import Inputs
from shelfcast.sources.prepared import (
    get_extract_fingerprint,
    read_prepared_sales,
    write_prepared_sales,
)
from shelfcast.sources.tables import ResultFolder

MASTER_TABLES = ("sku_master", "store_master", "customer_master")


@job
def clean_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate sales lines and label those without a promotion."""
    return Inputs(spark, input_dir).sales_with_extras


@job
def prepare_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the clean sales lines for downstream jobs, and return their monthly control totals.

    If they are written to the input directory, downstream jobs skip deduplication until the extract changes.
    """
    # Take the fingerprint first, so that a file arriving mid-run marks the prepared copy as stale.
    fingerprint = get_extract_fingerprint(spark, input_dir)
    sales = cleaning.clean_sales(Inputs(spark, input_dir).raw_sales)
    prepared = write_prepared_sales(
        sales, fingerprint, ResultFolder(spark, output_dir).root
    )
    return prepared.groupBy(
        or_unknown(month_label(F.col("sold_at"))).alias("month")
    ).agg(*line_totals())


@job
def merged_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Save the clean sales lines enriched with product, store, customer and calendar attributes."""
    inputs = Inputs(spark, input_dir)
    prepared = read_prepared_sales(spark, input_dir)
    sales, clean_fn = (
        (inputs.raw_sales, cleaning.clean_sales)
        if prepared is None
        else (prepared, None)
    )
    enriched = enrichment.enrich_sales(
        sales, *map(inputs.table, MASTER_TABLES), clean=clean_fn
    )
    return ResultFolder(spark, output_dir, table_format, compact=True).save(
        "merged_sales", enriched
    )


@job
def weekly_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum units per product id and week, without zero-filling. Includes ids missing from the product master."""
    return demand.weekly_units(Inputs(spark, input_dir).sales)


@job
def weekly_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Save the dense product-by-week demand table with its lag, rolling, calendar and price features."""
    demand_table = features.build_demand_table(Inputs(spark, input_dir).history())
    return ResultFolder(spark, output_dir, table_format).save(
        "weekly_demand", demand_table
    )


@job
def next_week_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each product's features for the first forecast week from its last eight weeks of history."""
    return features.build_next_week_features(Inputs(spark, input_dir).recent_history())


@job
def sku_forecast_routing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank products by all-time units, and assign each to the random forest or the moving average."""
    inputs = Inputs(spark, input_dir)
    return demand.assign_forecast_methods(
        demand.compute_sku_volume(inputs.sales), inputs.products
    )


@job
def demand_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag weekly demand far above a product's prior eight weeks, such as bulk orders that would inflate a forecast."""
    return patterns.detect_demand_spikes(Inputs(spark, input_dir).history())


@job
def demand_level_shifts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect sustained level shifts in each product's weekly demand, to show how much history is still relevant.

    Returns one row per product and constant-level segment of at least four weeks, with the previous segment's level.
    """
    return level_shifts.segment_demand(Inputs(spark, input_dir).history())


@job
def level_shift_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the demand level since each product's last shift against the moving average on a six-week horizon."""
    inputs = Inputs(spark, input_dir)
    return level_planning.backtest(inputs.history(inputs.products.select("sku_id")))


@job
def demand_intermittency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify products by demand intermittency and variability, to show which can be forecast."""
    inputs = Inputs(spark, input_dir)
    return patterns.demand_intermittency(
        demand.weekly_units(inputs.sales), inputs.products, inputs.weeks
    )
