"""End-to-end tests for the planning pipeline, the dashboard built on its outputs, and the CLI."""

import inspect
from pathlib import Path
from statistics import fmean, pstdev

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shelfcast import cli
from shelfcast.catalog import all_jobs
from shelfcast.config import FEATURES, ForestSettings
from shelfcast.errors import InputError
from shelfcast.models.forest import DemandForest
from shelfcast.plans import forests
from shelfcast.plans.dashboard import Dashboard, dashboard_panels, demand_timeline
from shelfcast.plans.inputs import Inputs
from shelfcast.plans.planning import full_planning_run
from shelfcast.session import map_concurrently
from shelfcast.sources import schemas
from shelfcast.sources.tables import ResultFolder
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition, run_sql
from tests.shops import product, make_sale

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

FAST_FOREST_SETTINGS = ForestSettings(trees=6, max_depth=4, groves=2)
NOT_MODELLED_FILTER = (
    "sku_id NOT IN (SELECT sku_id FROM routing WHERE method = 'forest')"
)


@pytest.fixture(scope="module")
def results(spark, messy_shop, tmp_path_factory):
    """Return the outputs of a planning rerun over the partial output of an interrupted run."""
    result_folder = ResultFolder(spark, str(tmp_path_factory.mktemp("planning")))

    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DemandForest, "fit", interrupt)
        full_planning_run(
            spark, messy_shop, result_folder.root, settings=FAST_FOREST_SETTINGS
        )
    full_planning_run(
        spark, messy_shop, result_folder.root, settings=FAST_FOREST_SETTINGS
    )
    return result_folder


def read_result(results, name):
    return results.spark.read.parquet(results.path(name))


def query_subset(folder, name, condition, columns="*"):
    tables = {
        "whole": run_sql_definition(folder, name),
        "routing": run_sql_definition(folder, "sku_forecast_routing"),
    }
    return run_sql(folder, f"SELECT {columns} FROM whole WHERE {condition}", **tables)


@pytest.mark.parametrize(
    "name", ["merged_sales", "weekly_demand", "monthly_revenue", "top_sellers"]
)
def test_model_independent_tables_match_sql_definitions(results, messy_shop, name):
    assert_same_rows(read_result(results, name), run_sql_definition(messy_shop, name))


def test_unmodelled_skus_use_moving_average(results, messy_shop):
    forecast_df = read_result(results, "forecast")
    moving_avg_df = forecast_df.where("method = 'moving_average'").drop("method")
    assert_same_rows(
        moving_avg_df,
        query_subset(messy_shop, "moving_average_forecast", NOT_MODELLED_FILTER),
    )
    expected = run_sql_definition(messy_shop, "moving_average_forecast").drop_columns(
        "forecast_units"
    )
    assert_same_rows(forecast_df.drop("method", "forecast_units"), expected)


def test_top_seller_forecast_matches_recursive_predictions_from_saved_model(
    results, messy_shop
):
    forest = DemandForest.load(results.spark, results.path("model"))
    history = (
        run_sql_definition(messy_shop, "weekly_demand")
        .to_pandas()
        .query("sku_id == 'P000'")
        .sort_values("date")
    )
    units = list(history.quantity)
    prices = list(history[["unit_price", "cost_price"]].iloc[0])
    rows = (
        read_result(results, "forecast")
        .where("sku_id = 'P000' AND method = 'forest'")
        .orderBy("forecast_week")
        .collect()
    )

    assert forest.features == list(FEATURES) and len(rows) == 6
    for row in rows:
        lags = [
            units[-1],
            units[-2],
            units[-4],
            units[-8],
            fmean(units[-4:]),
            fmean(units[-8:]),
            pstdev(units[-8:]),
        ]
        features = Vectors.dense(
            [
                *lags,
                row.forecast_week.month,
                row.forecast_week.isocalendar().week,
                *prices,
            ]
        )
        units.append(
            max(fmean(submodel.predict(features) for submodel in forest.groves), 0)
        )
        assert row.forecast_units == pytest.approx(units[-1])


def test_risk_and_summary_are_consistent_with_saved_forecast(results, messy_shop):
    scores = read_result(results, "risk_scores")
    forecast = read_result(results, "forecast")
    unmodelled_scores = scores.join(
        forecast.where("method = 'forest'"), "sku_id", "left_anti"
    )
    assert_same_rows(
        unmodelled_scores, query_subset(messy_shop, "risk_scores", NOT_MODELLED_FILTER)
    )
    totals = forecast.groupBy("sku_id").agg(
        F.sum("forecast_units").alias("forecast_6w_units")
    )
    assert_same_rows(
        scores.select(totals.columns),
        scores.select("sku_id").join(totals, "sku_id", "left").fillna(0),
    )

    summary = results.load_record("summary", schemas.SUMMARY).first()
    (baseline,) = run_sql_definition(messy_shop, "kpi_summary").to_pylist()
    assert summary[:6] == tuple(baseline.values())[:6]
    low_stock_columns = ("stockout_risk_skus", "watch_skus")
    assert sum(summary[name] for name in low_stock_columns) == sum(
        baseline[name] for name in low_stock_columns
    )
    assert sum(summary[6:10]) == scores.count()


def test_risk_files_are_sorted_by_urgency(results):
    part_files = sorted(Path(results.path("risk_scores")).glob("part-*"))
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    assert rows == sorted(
        rows,
        key=lambda row: (-row["stockout_risk"], -row["overstock_risk"], row["sku_id"]),
    )


def test_standalone_risk_job_with_csv_output_matches_pipeline(
    spark, results, messy_shop
):
    standalone_df = forests.hybrid_risk_scores(
        spark, messy_shop, table_format="csv", settings=FAST_FOREST_SETTINGS
    )
    assert_same_rows(standalone_df, read_result(results, "risk_scores"))


def test_dashboard_filters_saved_results_by_category(spark, results, messy_shop):
    dashboard = Dashboard(results)
    category = "Unknown"
    category_filter = f"category_filter = '{category}'"

    metrics = results.load_record("metrics", schemas.METRICS).first()
    assert dashboard.tiles().first().model_wape == metrics.model_wape > 0
    assert_same_rows(
        dashboard.categories(),
        query_subset(messy_shop, "filter_options", "true", "DISTINCT #1, #2"),
    )
    expected_options = query_subset(
        messy_shop, "filter_options", category_filter, "sku_id, sku_position"
    )
    assert_same_rows(dashboard.sku_options(category), expected_options)
    stocked_skus = query_subset(messy_shop, "risk_views", category_filter, "sku_id")
    assert_same_rows(dashboard.worklist(category).select("sku_id"), stocked_skus)
    counts = [row.skus for row in dashboard.action_counts(category).collect()]
    assert (
        counts == sorted(counts, reverse=True) and sum(counts) == stocked_skus.num_rows
    )
    timeline = dashboard.timeline(
        Inputs(spark, messy_shop).usable_sales, "P000"
    ).collect()
    assert [row.series for row in timeline] == ["Actual"] * 30 + ["Forecast"] * 6


def test_dashboard_jobs_do_not_modify_planning_outputs_in_same_folder(
    spark, results, messy_shop
):
    def get_planning_mtimes():
        entries = (
            entry for entry in Path(results.root).iterdir() if entry.name != "dashboard"
        )
        return {
            path: path.stat().st_mtime_ns
            for entry in entries
            for path in [entry, *entry.rglob("*")]
        }

    mtimes_before = get_planning_mtimes()
    writer_jobs = [
        job for job in all_jobs().values() if job.__module__ == Dashboard.__module__
    ]
    writer_jobs = [
        job
        for job in writer_jobs
        if list(inspect.signature(job).parameters)[2:] == ["output_dir"]
    ]
    map_concurrently(
        spark, lambda job: job(spark, messy_shop, results.root), writer_jobs
    )
    overview = (
        dashboard_panels(spark, messy_shop, results.root, results.root)
        .where("category_filter = 'All'")
        .first()
    )

    assert len(writer_jobs) == 4 and get_planning_mtimes() == mtimes_before
    summary = results.load_record("summary", schemas.SUMMARY).first()
    assert (overview.risk_skus, overview.reorder_skus) == (
        sum(summary[6:10]),
        summary.stockout_risk_skus,
    )
    assert (overview.selected_sku, overview.timeline_weeks, overview.revenue) == (
        "P000",
        36,
        summary.revenue,
    )


def test_external_plan_requires_all_files_but_not_optional_risk_columns(
    spark, tmp_path
):
    folder = shops.write_inputs(
        tmp_path / "in", sales_transactions=[make_sale("A", 0, 2), make_sale("A", 5)]
    )
    plan_dir = tmp_path
    (plan_dir / "risk_scores.csv").write_text(
        "sales_at_risk,note,sku_id,stockout_risk\n5,x,B,0.1\n2.5,y,A,0.9\n"
    )
    (plan_dir / "forecast.csv").write_text(
        "sku_id,forecast_week,forecast_units\nA,2020-12-20,0.5\n"
    )
    (plan_dir / "summary.json").write_text('{"revenue": 30}')
    with pytest.raises(InputError, match="holds no metrics.json"):
        dashboard_panels(spark, folder, str(plan_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

    (plan_dir / "metrics.json").write_text('{"model_wape": 12.5}')
    assert dashboard_panels(spark, folder, str(plan_dir)).collect() == [
        ("All", 2, None, 3, 7.5, "A", 7, 3.5, 30, 12.5, 2)
    ]
    assert Dashboard(ResultFolder(spark, str(plan_dir))).worklist().collect() == [
        (1, "A", 0.9, 2.5),
        (2, "B", 0.1, 5),
    ]


def test_sku_timeline_is_sorted_by_week(spark, messy_shop):
    expected = query_subset(
        messy_shop, "demand_timeline", "sku_id = 'P005' ORDER BY week"
    ).to_pylist()
    assert [
        row.asDict() for row in demand_timeline(spark, messy_shop, "P005").collect()
    ] == expected


@pytest.mark.parametrize(
    ("skus", "last_week", "complaint"),
    [("AA", 9, "more than once"), ("A", 8, "at least 10 weeks")],
)
def test_invalid_inputs_are_rejected_before_writing_output(
    spark, tmp_path, skus, last_week, complaint
):
    sales = [make_sale("A", 0), make_sale("A", last_week)]
    folder = shops.write_inputs(
        tmp_path / "in", sales_transactions=sales, sku_master=map(product, skus)
    )
    with pytest.raises(InputError, match=complaint):
        full_planning_run(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_runs_job_and_saves_result(spark, messy_shop, tmp_path, capsys):
    assert (
        cli.main(
            [
                "top_sellers",
                "--input",
                messy_shop,
                "--output",
                str(tmp_path),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert "P000" in capsys.readouterr().out
    assert spark.read.csv(str(tmp_path / "top_sellers"), header=True).count() == 10


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert cli.main(["top_sellers", "--input", str(tmp_path)]) == 1
    assert "holds none of sales_transactions.parquet" in capsys.readouterr().err
