"""Stock history jobs: the stock ledger, sales lost to stockouts, and risk score backtesting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.catalog import job
from shelfcast.config import DEFAULT_POLICY, RiskPolicy
from shelfcast.operators import stock
from shelfcast.plans.inputs import Inputs
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import ResultFolder


@job
def stock_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a ledger of point-in-time stock levels per product and store, and quarantine incomplete readings.

    Uses the latest recorded reading for each day, and forward-fills days without a reading.
    """
    history = Inputs(spark, input_dir).stock_history
    results = ResultFolder(spark, output_dir)
    ledger, _ = run_concurrently(
        spark,
        lambda: results.save("stock_ledger", history.ledger()),
        lambda: results.save(
            "quarantined_readings", history.readings.filter(~stock.is_complete())
        ),
    )
    return ledger


@job
def lost_sales_estimate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the sales lost during stockouts, which forecasts would otherwise treat as zero demand.

    Saves the corrected demand for every product and week, and returns the weeks with at least one stockout day.
    """
    inputs = Inputs(spark, input_dir)
    lost_sales = stock.estimate_weekly_lost_sales(
        inputs.stock_history, inputs.sales, inputs.weeks
    )
    corrected = stock.corrected_demand(
        inputs.history(inputs.products.join(lost_sales, "sku_id", "left"))
    )
    return (
        ResultFolder(spark, output_dir)
        .save("corrected_demand", corrected)
        .filter(F.col("out_store_days") > 0)
    )


@job
def stockout_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report stockout durations per category, including ongoing stockouts."""
    inputs = Inputs(spark, input_dir)
    return stock.stockout_durations(inputs.stock_history, inputs.products)


@job
def stock_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile stock against sales per store and month to identify deliveries and shrinkage."""
    inputs = Inputs(spark, input_dir)
    return stock.reconcile_stock(inputs.stock_history, inputs.sales, inputs.products)


@job
def inventory_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report inventory value, turnover and in-stock rate per category and month."""
    inputs = Inputs(spark, input_dir)
    return stock.compute_turnover(inputs.stock_history, inputs.sales, inputs.products)


@job
def stock_ageing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the age of each store's current stock, and the value of units older than half a year.

    Assumes first in, first out (FIFO). Ages are measured as of the last day of the stock ledger.
    """
    inputs = Inputs(spark, input_dir)
    return stock.compute_stock_ageing(inputs.stock_history, inputs.products)


@job
def phantom_stock(
    spark: SparkSession,
    input_dir: str,
    max_chance: float = stock.PHANTOM_STOCK_MAX_PROBABILITY,
) -> DataFrame:
    """List the store-product pairs to recount because they have stock on record but have stopped selling.

    Phantom stock prevents reordering, and the resulting lost sales bias the forecast downward.
    """
    inputs = Inputs(spark, input_dir)
    # Only whether a day has a sale matters, so the sales do not need to be deduplicated first.
    return stock.detect_phantom_stock(
        inputs.stock_history, inputs.raw_sales, max_chance
    )


@job
def risk_score_backtest(
    spark: SparkSession, input_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest the risk scoring on every past week, counting the stockouts and overstock that followed each action."""
    inputs = Inputs(spark, input_dir)
    return stock.backtest_risk(inputs.stock_history, inputs.history(), policy)
