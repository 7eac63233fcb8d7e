"""Tests that physical plans avoid unnecessary scans and shuffles."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import enrichment, features
from shelfcast.plans import dashboard, estimates, reports
from shelfcast.plans.inputs import Inputs
from shelfcast.sources.tables import ResultFolder


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def find_sales_scans(plan):
    return [node for node in plan.split("\n\n") if "sales_transactions" in node]


def test_risk_reads_only_last_eight_weeks(spark, messy_shop, capsys):
    (scan,) = find_sales_scans(get_query_plan(Inputs(spark, messy_shop).risk(), capsys))
    assert "GreaterThanOrEqual(sold_at,2021-04-05T00:00)" in scan


def test_demand_table_does_not_shuffle_zero_filled_weeks(
    cluster_like, messy_shop, capsys
):
    tree = get_query_plan(
        features.build_demand_table(Inputs(cluster_like, messy_shop).history()), capsys
    ).split("\n\n")[0]
    assert tree.index("Generate") < tree.index("Exchange")
    assert tree.count("Exchange") == 4 and "Window" not in tree


def test_single_product_charts_push_down_sku_filter(spark, messy_shop, capsys):
    for chart_df in (
        dashboard.demand_timeline(spark, messy_shop, "P000"),
        reports.best_seller_outlook(spark, messy_shop),
    ):
        scans = find_sales_scans(get_query_plan(chart_df, capsys))
        assert scans and all("EqualTo(sku_id,P000)" in scan for scan in scans)


def test_dashboard_prunes_unused_columns(spark, messy_shop, capsys):
    (scan,) = find_sales_scans(
        get_query_plan(dashboard.revenue_trend(spark, messy_shop), capsys)
    )
    assert (
        re.search(r"ReadSchema: (.*)", scan).group(1)
        == "struct<sold_at:timestamp_ntz,total_value:decimal(18,2)>"
    )


def test_customer_sketches_are_built_before_shuffle(
    spark, messy_shop, capsys, monkeypatch
):
    monkeypatch.setattr(ResultFolder, "save", lambda self, name, df: df)
    tree = get_query_plan(
        estimates.approx_customer_reach(spark, messy_shop), capsys
    ).split("\n\n")[0]
    sketch_subtree = tree[tree.rindex("ObjectHashAggregate") :]
    assert not re.search(r"- (Exchange|HashAggregate)", sketch_subtree)


def test_enrichment_without_broadcast_scans_sales_once(
    cluster_like, messy_shop, capsys
):
    inputs = Inputs(cluster_like, messy_shop)
    enriched_df = enrichment.enrich_sales(
        inputs.sales, inputs.products, inputs.stores, inputs.customers, inputs.raw_sales
    )
    assert len(find_sales_scans(get_query_plan(enriched_df, capsys))) == 1


def test_scalability_check_rejects_cross_join_and_unpartitioned_window(
    spark, scalable_plans_only
):
    df = spark.range(9)
    for unscalable_df in (
        df.join(df.toDF("other")),
        df.select(F.rank().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError, match="does not scale"):
            unscalable_df.collect()
