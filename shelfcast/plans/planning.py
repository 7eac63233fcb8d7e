"""Weekly planning pipeline that builds all main outputs from a single cleaning pass and one fitted model."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import job
from shelfcast.config import (
    BEST_SELLER_FOREST,
    DEFAULT_POLICY,
    HOLDOUT_WEEKS,
    ForestSettings,
    RiskPolicy,
)
from shelfcast.models.validation import fit_before_holdout, score_holdout
from shelfcast.operators import (
    cleaning,
    demand,
    evaluation,
    features,
    forecasting,
    reporting,
    risk,
    views,
)
from shelfcast.plans.demand import merged_sales
from shelfcast.plans.inputs import Inputs
from shelfcast.plans.reports import TOP_SELLER_COUNT, load_top_seller_history
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.sources.schemas import EXTRACTS, SALES
from shelfcast.sources.scratch import measured
from shelfcast.sources.tables import ResultFolder

MASTER_KEYS = {
    "sku_master": "sku_id",
    "store_master": "store_id",
    "customer_master": "cust_id",
}


@job
def full_planning_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_format: str = "parquet",
    settings: ForestSettings = BEST_SELLER_FOREST,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build merged sales, weekly demand, a model, a forecast, inventory risk scores and reports from raw extracts.

    Inputs are validated before anything is written. Every output is fully overwritten, so rerun the job to recover
    from a failure. The summary is written last and returned.
    """
    inputs, results = Inputs(spark, input_dir), ResultFolder(
        spark, output_dir, table_format
    )
    _validate_inputs(inputs)

    # Read the cleaned sales from the saved columnar table so downstream steps do not repeat the deduplication.
    sales = merged_sales(spark, input_dir, results.root, table_format).select(
        SALES.names
    )
    inputs = inputs.with_stored_sales(sales)

    # Aggregate weekly units once for the model, the demand table and the reports. Sorting improves compression.
    weekly = measured(
        demand.weekly_units(sales, keep_undated=True).sortWithinPartitions(
            "sku_id", "date"
        )
    )
    # Force a sort-merge join; Spark would otherwise broadcast this table because of its small on-disk size.
    demand_table = features.build_demand_table(
        demand.build_demand_history(weekly.hint("merge"), inputs.products, inputs.weeks)
    )

    # The model uses only a few cores, so write the large demand table concurrently.
    forecast, _ = run_concurrently(
        spark,
        lambda: _train_and_forecast(inputs, weekly, results, settings),
        lambda: ResultFolder(spark, results.root, table_format, compact=True).save(
            "weekly_demand", demand_table
        ),
    )

    scores = risk.score_risk(
        inputs.inventory,
        risk.build_demand_outlook(inputs.recent_history(), forecast),
        policy,
    )
    scores = results.save("risk_scores", risk.sort_by_urgency(scores))
    _save_reports(inputs, weekly, forecast, scores, results)
    return results.save_record(
        "summary", reporting.build_business_summary(sales, scores)
    )


def _validate_inputs(inputs: Inputs) -> None:
    def validate_extract(name: str) -> None:
        table = inputs.table(name)
        if name in MASTER_KEYS:
            cleaning.require_unique(table, MASTER_KEYS[name], name)

    map_concurrently(inputs.spark, validate_extract, EXTRACTS)
    demand.require_weeks(inputs.weeks, HOLDOUT_WEEKS + 1)


def _train_and_forecast(
    inputs: Inputs, weekly: DataFrame, results: ResultFolder, settings: ForestSettings
) -> DataFrame:
    best_seller_history = demand.build_best_seller_history(
        inputs.sales, inputs.products, inputs.weeks, weekly=weekly
    )
    forest = fit_before_holdout(best_seller_history, settings)
    recent_history = inputs.recent_history()
    forecast, *_ = run_concurrently(
        inputs.spark,
        lambda: results.save(
            "forecast",
            forecasting.hybrid_forecast(
                recent_history, best_seller_history, forest.predict
            ),
        ),
        lambda: results.save_record(
            "metrics",
            evaluation.evaluate(score_holdout(best_seller_history, forest.predict)),
        ),
        lambda: forest.save(results.path("model")),
    )
    return forecast


def _save_reports(
    inputs: Inputs,
    weekly: DataFrame,
    forecast: DataFrame,
    scores: DataFrame,
    results: ResultFolder,
) -> None:
    volume = demand.compute_sku_volume(weekly)
    outlook = reporting.combine_history_and_forecast(
        load_top_seller_history(inputs, volume), forecast
    )
    reports = {
        "monthly_revenue": reporting.monthly_revenue(inputs.sales).orderBy("month"),
        "top_sellers": demand.select_top_skus(volume, TOP_SELLER_COUNT),
        "action_counts": views.action_counts(scores),
        "best_seller_outlook": outlook.orderBy("week"),
    }
    map_concurrently(
        inputs.spark, lambda name: results.save(name, reports[name]), reports
    )
