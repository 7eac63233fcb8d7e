"""Test that Python overhead, task size and shuffle cost stay bounded on large tables. All test data is synthetic."""

import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import RandomForestRegressor

from shelfcast.config import ForestSettings
from shelfcast.models import assortment, category_forests, examples
from shelfcast.models.forest import DemandForest
from shelfcast.models.validation import score_holdout
from shelfcast.operators import cleaning, features, grouping, ranking
from shelfcast.plans import analysis, demand, ingest, planning, quality, refresh, stock
from shelfcast.plans.dashboard import Dashboard
from shelfcast.plans.inputs import Inputs
from shelfcast.sources.schemas import SALES, TEXT, build_schema
from shelfcast.sources.tables import ResultFolder
from shelfcast.streaming import episodes, jobs
from shelfcast.streaming.runner import FileStreamSource
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_episode_detection_uses_state_store_without_pandas_udf(
    spark, messy_shop, capsys
):
    plan = get_query_plan(
        episodes.changed_episodes(
            FileStreamSource(spark, messy_shop, "stock_history").open()
        ),
        capsys,
    )
    assert "StateStoreSave" in plan and "InPandas" not in plan


def examples_in(forest):
    return max(
        tree.rootNode().impurityStats().rawCount()
        for tree in forest.groves[0]._java_obj.trees()
    )


def test_weighted_examples_preserve_row_count_and_label_sum(spark):
    df = spark.range(1000).selectExpr(
        "id AS quantity", "id % 10 AS near", "7 AS constant"
    )
    weighted_df = examples.build_weighted_examples(
        df, "quantity", {"near": [0.0, 9.0], "constant": [7.0, 8.0]}
    )
    assert sorted(map(tuple, weighted_df.collect())) == [
        (497, 500, 0, 7),
        (502, 500, 9, 7),
    ]


def test_category_forests_train_on_weighted_examples_for_large_input(
    spark, monkeypatch
):
    monkeypatch.setattr(category_forests, "MERGE_FROM_ROWS", 1000)
    series = {
        f"{category}{n}": [units] * 20
        for category, units in (("A", 5), ("B", 70))
        for n in range(50)
    }
    train_df = features.build_training_set(shops.make_demand_history(spark, **series))
    train_df = train_df.withColumn("category", train_df.sku_id.substr(1, 1))
    model = category_forests.CategoryForests.fit(
        train_df, ForestSettings(trees=3, max_depth=2, groves=1)
    )
    predictions_df = model.predict(train_df).select(
        "category", "training_rows", "predicted"
    )
    assert set(map(tuple, predictions_df.collect())) == {("A", 550, 5), ("B", 550, 70)}
    assert max(map(examples_in, model.forests.values())) < 55


@pytest.fixture
def small_tasks(monkeypatch):
    """Treat every table as large and target 100 rows per task."""
    for name, value in {
        "SMALL_BYTES": 0,
        "ROWS_PER_TASK": 100,
        "SAMPLED_PER_TASK": 100,
    }.items():
        monkeypatch.setattr(grouping, name, value)


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory):
    """Write the messy dataset with added skew: 300 copies of one sale and 300 readings for one store-SKU pair."""
    tables = shops.make_messy_tables(12, 1200)
    tables["sales_transactions"] = [
        *tables["sales_transactions"],
        *[shops.make_sale("P000", 3)] * 300,
    ]
    readings = [
        shops.make_stock_reading(10**7 + n, "P000", n % 50, n % 7 - 1)
        for n in range(300)
    ]
    tables["stock_history"] = [*tables["stock_history"], *readings]
    return shops.write_inputs(tmp_path_factory.mktemp("busy"), **tables)


def test_sales_backlog_is_shuffled_only_for_joins(
    cluster_like, busy_shop, small_tasks, monkeypatch, capsys
):
    df_class = type(cluster_like.range(0))
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df, original_write=df_class.write.fget: df.explain()
            or original_write(df)
        ),
    )
    assert_same_rows(
        jobs.stream_merged_sales(cluster_like, busy_shop),
        run_sql_definition(busy_shop, "stream_merged_sales"),
    )
    plans = capsys.readouterr().out
    assert (
        "Exchange hashpartitioning(customer_id" in plans
        and "Exchange hashpartitioning(sold_at" not in plans
    )


def test_turnover_reuses_shuffle_for_window_and_sku_master_join(
    cluster_like, busy_shop, small_tasks, capsys
):
    turnover_df = stock.inventory_turnover(cluster_like, busy_shop)
    plan = get_query_plan(turnover_df, capsys)
    assert plan[: plan.index("Union")].count("Exchange") == 2 and "_salt" not in plan
    assert_same_rows(turnover_df, run_sql_definition(busy_shop, "inventory_turnover"))


def test_merged_sales_reuses_join_shuffle_for_deduplication(
    cluster_like, busy_shop, small_tasks, monkeypatch
):
    monkeypatch.setattr(ResultFolder, "save", lambda self, name, df: df)
    merged_df = demand.merged_sales(cluster_like, busy_shop)
    assert (
        "Exchange hashpartitioning(sold_at"
        not in merged_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(merged_df, run_sql_definition(busy_shop, "merged_sales"))


def test_forest_learns_seasonality_from_weighted_examples_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfcast.models.forest.MERGE_FROM_ROWS", 1000)
    series = {
        f"P{n}": [(10, 50, 20)[(week + n) % 3] for week in range(40)] for n in range(90)
    }
    history = shops.make_demand_history(spark, **series)
    settings = ForestSettings(trees=9, max_depth=5, groves=1)
    train_df = features.build_training_set(history)
    forest, repartitioned_forest = (
        DemandForest.fit(df, settings)
        for df in (train_df, train_df.repartition(5, "month"))
    )
    scored_df = score_holdout(history, forest.predict)
    assert max(abs(row.predicted - row.actual) for row in scored_df.collect()) < 3
    assert_same_rows(score_holdout(history, repartitioned_forest.predict), scored_df)
    assert examples_in(forest) < 90 * 31 / 10


def test_merged_sales_files_are_sorted_by_sku_for_downstream_aggregation(
    cluster_like, busy_shop, tmp_path
):
    demand.merged_sales(cluster_like, busy_shop, str(tmp_path))
    sku_ids_per_file = [
        pq.read_table(path)["sku_id"].drop_null().to_pylist()
        for path in tmp_path.glob("merged_sales/part-*")
    ]
    assert sku_ids_per_file and all(
        sku_ids == sorted(sku_ids) for sku_ids in sku_ids_per_file
    )


def test_dashboard_does_not_reread_csv_files_after_loading(spark, tmp_path):
    (tmp_path / "risk_scores.csv").write_text("sku_id,category\nA,Toys\nB,\n")
    (tmp_path / "forecast.csv").write_text(
        "sku_id,forecast_week,forecast_units\nA,2021-06-06,2\nB,2021-06-06,3\n"
    )
    dashboard = Dashboard(ResultFolder(spark, str(tmp_path)))
    dashboard.load_once()
    uncategorized_df = dashboard.forecast("Unknown")
    assert not any(file.endswith(".csv") for file in uncategorized_df.inputFiles())
    assert [(row.sku_id, row.forecast_units) for row in uncategorized_df.collect()] == [
        ("B", 3)
    ]


def shuffle_partition_counts(column, plan):
    """Return the partition count of each explicit hash repartition whose first key is the given column."""
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            rf"hashpartitioning\({column}#.*?(\d+)\), REPARTITION_BY_NUM", plan
        )
    ]


def test_cube_scales_receipt_partitions_with_sales_volume(
    spark, busy_shop, small_tasks, capsys
):
    cube_df = analysis.category_channel_cube(spark, busy_shop)
    assert (
        min(shuffle_partition_counts("receipt_id", get_query_plan(cube_df, capsys)))
        >= 15
    )
    assert_same_rows(cube_df, run_sql_definition(busy_shop, "category_channel_cube"))


def test_weekly_demand_table_is_written_without_shuffle(spark, tmp_path, capsys):
    table = refresh.WeeklyDemandStore(ResultFolder(spark, str(tmp_path))).table
    df = shops.create_df(
        spark, refresh.DEMAND_SCHEMA, [("A", shops.day(days), 1) for days in (0, 70)]
    )
    assert "Exchange" not in get_query_plan(table._arranged(df), capsys)
    table.replace(df, 0)
    assert len(table.partitions()) == 2
    assert_same_rows(table.read(), df)


def test_reconciliation_counts_duplicates_in_small_partitions(
    spark, busy_shop, small_tasks, capsys
):
    buckets_df = quality.demand_reconciliation(spark, busy_shop)
    assert (
        min(shuffle_partition_counts("sold_at", get_query_plan(buckets_df, capsys)))
        >= 15
    )
    assert_same_rows(buckets_df, run_sql_definition(busy_shop, "demand_reconciliation"))


def test_feed_quality_counts_duplicates_in_small_partitions(
    spark, busy_shop, small_tasks, monkeypatch, capsys
):
    monkeypatch.setattr(
        ranking,
        "measured",
        lambda df, original_measured=ranking.measured: df.explain()
        or original_measured(df),
    )
    assert_same_rows(
        quality.store_feed_quality(spark, busy_shop),
        run_sql_definition(busy_shop, "store_feed_quality"),
    )
    assert min(shuffle_partition_counts("sold_at", capsys.readouterr().out)) >= 15


def test_stock_ageing_sorts_within_partitions_without_extra_shuffle(
    spark, busy_shop, small_tasks, capsys
):
    ageing_df = stock.stock_ageing(spark, busy_shop)
    plan = get_query_plan(ageing_df, capsys)
    assert (
        shuffle_partition_counts("sku_id", plan)
        and plan[: plan.index("Union")].count("Exchange") == 1
    )
    assert_same_rows(ageing_df, run_sql_definition(busy_shop, "stock_ageing"))


def test_store_ranges_are_unchanged_with_small_partitions(
    spark, busy_shop, request, capsys
):
    def compute_store_ranges():
        inputs = Inputs(spark, busy_shop)
        return assortment.store_ranges(
            inputs.sales, inputs.products, inputs.stores, inputs.weeks.tail(9)
        )

    expected_df = compute_store_ranges()
    request.getfixturevalue("small_tasks")
    assert (
        min(
            shuffle_partition_counts(
                "sold_at", get_query_plan(compute_store_ranges(), capsys)
            )
        )
        >= 15
    )
    assert_same_rows(compute_store_ranges(), expected_df)


@pytest.mark.parametrize("lines", [1000, 4000])
def test_clean_sales_bounds_partition_size_regardless_of_volume_and_skew(
    spark, small_tasks, lines
):
    raw_df = shops.create_df(
        spark,
        SALES,
        [shops.make_sale("A", 0, receipt_id=min(n, lines)) for n in range(2 * lines)],
    )
    partition_sizes = (
        cleaning.clean_sales(raw_df)
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == lines + 1 and partition_sizes.max() <= 100
    assert len(cleaning.plan_sales_partitioning(raw_df).hot) == 1


def test_large_batch_is_deduplicated_in_small_partitions(
    spark, busy_shop, small_tasks, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df, original_write=df_class.write.fget: df.explain()
            or original_write(df)
        ),
    )
    assert_same_rows(
        jobs.stream_weekly_units(spark, busy_shop),
        run_sql_definition(busy_shop, "stream_weekly_units"),
    )
    assert min(shuffle_partition_counts("sold_at", capsys.readouterr().out)) >= 12


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    df_class, plans = type(spark.range(0)), []

    def spy_write(df, original_write=df_class.write.fget):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    return plans


def test_load_exports_does_not_broadcast(spark, tmp_path, written_plans):
    (tmp_path / "mixed.csv").write_bytes(
        b'sku_id,sku_name\r\nA,"two\nlines"\n\nB,one\n'
    )
    loaded_df = ingest.load_exports(
        spark, str(tmp_path), schema=build_schema(sku_id=TEXT, sku_name=TEXT)
    )
    assert sorted((row.sku_id, row.sku_name) for row in loaded_df.collect()) == [
        ("A", "two\nlines"),
        ("B", "one"),
    ]
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)


def test_weighted_examples_are_passed_to_estimator_as_dense_vectors(spark, monkeypatch):
    vectors = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        vectors.extend(row.features for row in df.collect())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    train_df = features.build_training_set(
        shops.make_demand_history(spark, A=[0] * 15 + [4] * 15)
    )
    DemandForest.fit(
        train_df, ForestSettings(trees=2, max_depth=2, groves=1), merge_rows=True
    )
    assert {type(vector) for vector in vectors} == {DenseVector}


def test_planning_run_aggregates_weekly_units_once_and_compresses_large_tables(
    spark, messy_shop, tmp_path, monkeypatch
):
    input_row_counts = []
    original_weekly_units = planning.demand.weekly_units

    def spy_weekly_units(sales, **options):
        input_row_counts.append(sales.count())
        return original_weekly_units(sales, **options)

    monkeypatch.setattr(planning.demand, "weekly_units", spy_weekly_units)
    settings = ForestSettings(trees=2, max_depth=2, groves=1)
    summary = planning.full_planning_run(
        spark, messy_shop, str(tmp_path), settings=settings
    ).first()
    assert input_row_counts.count(summary.transactions) == 1
    for table_name in ("merged_sales", "weekly_demand"):
        assert {
            path.suffixes[-2] for path in tmp_path.glob(f"{table_name}/part-*")
        } == {".zstd"}
        assert_same_rows(
            spark.read.parquet(str(tmp_path / table_name)),
            run_sql_definition(messy_shop, table_name),
        )


def test_files_with_schema_drift_are_loaded_without_broadcast(
    spark, tmp_path, written_plans
):
    (tmp_path / "new.csv").write_bytes(b"sku_id,sku_name\nA,pot\n")
    (tmp_path / "old.csv").write_bytes(b'sku_name,sku_id\r12" pan,B\r')
    loaded_df = ingest.load_drifting_files(
        spark, str(tmp_path), schema=build_schema(sku_id=TEXT, sku_name=TEXT)
    )
    assert sorted(map(tuple, loaded_df.collect())) == [("A", "pot"), ("B", '12" pan')]
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)


@pytest.mark.parametrize("lines", [1000, 3000])
def test_feed_quality_scales_ranking_partitions_with_distinct_delays(
    cluster_like, small_tasks, tmp_path, lines
):
    sold_at = datetime(2021, 3, 1, 9)
    timestamps = [
        {"sold_at": sold_at, "posted_at": sold_at + timedelta(seconds=n)}
        for n in range(lines)
    ]
    sales = [
        shops.make_sale("A", 0, receipt_id=n, **timestamps[n]) for n in range(lines)
    ]
    quality_df = quality.store_feed_quality(
        cluster_like, shops.write_inputs(tmp_path, sales_transactions=sales)
    )
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(_part#\d+, (\d+)\)", plan)) == {
        str(lines // 100)
    }
    assert [
        (row.raw_rows, row.median_delay_seconds) for row in quality_df.collect()
    ] == [(lines, (lines - 1) / 2)]
    assert cluster_like.conf.get("spark.sql.shuffle.partitions") == "3"


def test_stock_ageing_sorts_readings_once(spark, busy_shop, small_tasks, capsys):
    assert (
        get_query_plan(stock.stock_ageing(spark, busy_shop), capsys).count("Sort [")
        == 1
    )


def test_assortment_scoring_scales_partitions_with_candidate_count(
    spark, small_tasks, capsys
):
    key_exprs = "concat('S', id % 20) AS store_id", "concat('P', id) AS sku_id"
    ranges_df = spark.range(100).selectExpr(
        *key_exprs, "1L AS lines", "false AS sold_later"
    )
    gaps_df = assortment.recommend_assortment_gaps(
        ranges_df, assortment.RangeSettings(rank=2, passes=1)
    )
    assert set(
        shuffle_partition_counts("_left_part", get_query_plan(gaps_df, capsys))
    ) == {20}
    assert [row.candidate_count for row in gaps_df.collect()] == [95] * 20 * 50


def test_clean_sales_bounds_partition_size_with_null_receipt_ids(spark, small_tasks):
    sales = [
        shops.make_sale(f"P{n}", 0, receipt_id=None, discount_pct=signed_zero)
        for n in range(2000)
        for signed_zero in (0.0, -0.0)
    ]
    cleaned_df = cleaning.clean_sales(shops.create_df(spark, SALES, sales))
    partition_sizes = (
        cleaned_df.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == 2000 and partition_sizes.max() <= 100
