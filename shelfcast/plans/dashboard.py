"""Data for the planning dashboard.

:class:`Dashboard` queries saved results for one filter value at a time. The jobs save the results they need and
precompute the data for all filter values, for a front end that only does lookups. Each job writes only to its own
directory under ``dashboard``, so it can share an output directory with a planning run.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.catalog import job
from shelfcast.config import ALL
from shelfcast.operators import demand, lines, reporting, views
from shelfcast.operators.joins import combine_single_rows
from shelfcast.operators.views import VIEW_KEYS
from shelfcast.plans.forecasts import fallback_metrics
from shelfcast.plans.inputs import Inputs
from shelfcast.plans.reports import kpi_summary
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.scratch import measured
from shelfcast.sources.tables import ResultFolder

SUMMARY_TILES = ("revenue", "units", "stockout_risk_skus", "capital_locked")
METRIC_TILES = ("baseline_wape", "model_wape", "improvement_pct")
REQUIRED_FORECAST_COLUMNS = ("sku_id", "forecast_week", "forecast_units")


class Dashboard:
    """Read-only access to saved results, such as the output of a planning run.

    Tables may be Parquet or CSV with a header. The risk table requires only ``sku_id``; other columns are optional.
    """

    def __init__(self, results: ResultFolder) -> None:
        self.results = results

    def tiles(self) -> DataFrame:
        """Return the headline KPIs. Filters do not apply to them."""
        summary = self.results.load_record("summary", schemas.SUMMARY)
        metrics = self.results.load_record("metrics", schemas.METRICS)
        return combine_single_rows(
            summary.select(*SUMMARY_TILES), metrics.select(*METRIC_TILES)
        )

    def risk(self, category: str = ALL) -> DataFrame:
        """Return the risk rows for ``category``, with missing labels filled in."""
        return views.filter_category(self._risk, category)

    def forecast(self, category: str = ALL) -> DataFrame:
        """Return the forecast rows for ``category``."""
        return views.filter_forecast_by_category(self._forecast, self.risk(), category)

    def categories(self) -> DataFrame:
        """Return the category filter options in display order."""
        return views.build_category_options(self.risk()).orderBy("filter_position")

    def action_counts(self, category: str = ALL) -> DataFrame:
        """Count products per action for ``category``."""
        return views.action_counts(self.risk(category))

    def worklist(self, category: str = ALL) -> DataFrame:
        """Return the most urgent products for ``category``."""
        return views.worklist(self.risk(category))

    def sku_options(self, category: str = ALL) -> DataFrame:
        """Return the product selector options for ``category``."""
        return views.sku_options(self.forecast(category))

    def timeline(self, usable_sales: DataFrame, sku: str) -> DataFrame:
        """Return one product's weekly history and saved forecast, ordered by week."""
        return _filter_timeline_by_sku(
            reporting.demand_timeline(
                demand.build_active_range_history(usable_sales), self.forecast()
            ),
            sku,
        )

    def panels(self, usable_sales: DataFrame) -> dict[str, DataFrame]:
        """Return each panel's data for all filter values and products, keyed by panel name."""
        forecast = self.forecast()
        by_view = views.explode_risk_by_view(self.risk())
        actuals = demand.build_active_range_history(
            usable_sales, forecast.select("sku_id").distinct()
        )
        return {
            "tiles": self.tiles(),
            "revenue_trend": reporting.revenue_trend(usable_sales),
            "action_counts": views.action_counts(by_view, by=VIEW_KEYS),
            "worklists": views.worklist(by_view, by=VIEW_KEYS),
            "filter_options": views.filter_options(forecast, self.risk()),
            "timelines": reporting.demand_timeline(actuals, forecast),
        }

    def load_once(self) -> None:
        """Materialize only the displayed columns in scratch tables, so that panels do not re-parse the files."""
        risk = self._risk
        forecast = self._forecast.select(*REQUIRED_FORECAST_COLUMNS)
        pruned_risk = risk.select(
            [name for name in risk.columns if name in views.WORKLIST_COLUMNS]
        )
        self._risk, self._forecast = map_concurrently(
            self.results.spark, measured, [pruned_risk, forecast]
        )

    @cached_property
    def _forecast(self) -> DataFrame:
        return self.results.load_by_name(
            "forecast", schemas.HYBRID_FORECAST, REQUIRED_FORECAST_COLUMNS
        )

    @cached_property
    def _risk(self) -> DataFrame:
        return views.fill_missing_labels(
            self.results.load_by_name("risk_scores", schemas.RISK, ["sku_id"])
        )


@job
def dashboard_panels(
    spark: SparkSession, input_dir: str, plan_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save each panel's data from sales and a saved plan, and return an overview per filter value.

    ``plan_dir`` must contain ``risk_scores``, ``forecast``, ``summary.json`` and ``metrics.json``, as written by a
    planning run. If any is missing, the job fails before writing anything.
    """
    dashboard = Dashboard(ResultFolder(spark, plan_dir))
    dashboard.load_once()
    panels = dashboard.panels(Inputs(spark, input_dir).usable_sales)
    results = _get_dashboard_folder(spark, output_dir, "panels")
    saved_panels = map_concurrently(
        spark, lambda name: results.save(name, panels[name]), panels
    )
    return views.build_overview(dashboard.risk(), dict(zip(panels, saved_panels)))


@job
def dashboard_sales_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse raw sales lines leniently: invalid values become null, and lines without a date or value are dropped."""
    return lines.parse_lines_leniently(Inputs(spark, input_dir).file_lines)


@job
def dashboard_tiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the summary and the moving average metrics, and read them back as the headline KPIs."""
    results = _get_dashboard_folder(spark, output_dir, "tiles")
    run_concurrently(
        spark,
        lambda: kpi_summary(spark, input_dir, results.root),
        lambda: fallback_metrics(spark, input_dir, results.root),
    )
    return Dashboard(results).tiles()


@job
def revenue_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return revenue by month end, with empty months filled in. As elsewhere on the dashboard, duplicates are kept."""
    return reporting.revenue_trend(Inputs(spark, input_dir).usable_sales)


@job
def action_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count products per recommended action, overall and per category."""
    results = _get_dashboard_folder(spark, output_dir, "action_counts")
    results.save("risk_scores", Inputs(spark, input_dir).risk())
    return views.action_counts(
        views.explode_risk_by_view(Dashboard(results).risk()), by=VIEW_KEYS
    )


@job
def priority_actions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the 100 most urgent products, overall and per category, from a risk table saved as CSV."""
    results = _get_dashboard_folder(spark, output_dir, "priority_actions", "csv")
    saved_risk = results.save("risk_scores", Inputs(spark, input_dir).risk())
    return views.worklist(
        views.explode_risk_by_view(views.fill_missing_labels(saved_risk)), by=VIEW_KEYS
    )


@job
def category_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the dashboard's forecast rows for each category filter value."""
    inputs = Inputs(spark, input_dir)
    results = _get_dashboard_folder(spark, output_dir, "category_forecast")
    forecast = inputs.forecast().table()
    scores = inputs.risk()
    run_concurrently(
        spark,
        lambda: results.save("forecast", forecast),
        lambda: results.save("risk_scores", scores),
    )
    dashboard = Dashboard(results)
    return views.explode_forecast_by_view(dashboard.forecast(), dashboard.risk())


@job
def filter_options(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the category filter options in display order, each with its first 500 product options."""
    inputs = Inputs(spark, input_dir)
    return views.filter_options(
        inputs.forecast().table(), views.fill_missing_labels(inputs.risk())
    )


@job
def sku_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each product's weekly sales for the dashboard chart, zero-filled between its first and last sale."""
    return demand.build_active_range_history(Inputs(spark, input_dir).usable_sales)


@job
def demand_timeline(
    spark: SparkSession, input_dir: str, sku: str | None = None
) -> DataFrame:
    """Return each product's weekly history and six-week forecast. If ``sku`` is set, filter to it and sort by week."""
    inputs = Inputs(spark, input_dir)
    actuals = demand.build_active_range_history(inputs.usable_sales, inputs.products)
    timeline = reporting.demand_timeline(actuals, inputs.forecast().table())
    return timeline if sku is None else _filter_timeline_by_sku(timeline, sku)


def _get_dashboard_folder(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    table_format: str = "parquet",
) -> ResultFolder:
    return (
        ResultFolder(spark, output_dir, table_format)
        .subfolder("dashboard")
        .subfolder(name)
    )


def _filter_timeline_by_sku(timeline: DataFrame, sku: str) -> DataFrame:
    return timeline.filter(F.col("sku_id") == sku).orderBy(
        F.asc_nulls_last("week"), "series"
    )
