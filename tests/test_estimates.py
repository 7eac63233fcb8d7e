"""Tests that samples and sketches match exact results within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.definitions import build_sql_query
from shelfcast.operators import sampling, sketches
from shelfcast.plans import estimates
from shelfcast.plans.ingest import development_sample
from shelfcast.plans.inputs import Inputs
from tests.comparison import assert_same_rows, run_sql
from tests.shops import create_df

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


@pytest.fixture(params=["medium_chain", "messy_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_sample_is_exact_size_representative_and_independent_of_partitioning(
    spark, cluster_like, messy_shop, tmp_path
):
    raw_df = Inputs(cluster_like, messy_shop).raw_sales
    sample_df = development_sample(spark, messy_shop, str(tmp_path), size=1500)
    population_counts = Counter(raw_df.collect())
    sample_counts = Counter(sample_df.collect())

    assert sample_counts.total() == 1500 and sample_counts <= population_counts
    ((most_common_row, frequency),) = population_counts.most_common(1)
    assert sample_counts[most_common_row] == pytest.approx(
        frequency * 1500 / population_counts.total(), abs=1
    )
    assert_same_rows(
        sampling.sample_fixed_size(raw_df.repartition(7, "sku_id"), 1500, 42), sample_df
    )
    assert (
        Counter(sampling.sample_fixed_size(raw_df, 1500, 43).collect()) != sample_counts
    )


def test_sample_preserves_month_store_and_sku_distributions(spark, medium_chain):
    raw_df = Inputs(spark, medium_chain).raw_sales
    dimensions = [F.trunc("sold_at", "month").alias("month"), "store_id", "sku_id"]
    population_pdf, sample_pdf = (
        df.select(dimensions).toPandas()
        for df in (raw_df, sampling.sample_fixed_size(raw_df, 20_000, 42))
    )
    for column in population_pdf:
        proportions = [
            pdf[column].value_counts(normalize=True, dropna=False)
            for pdf in (population_pdf, sample_pdf)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.01


@pytest.mark.parametrize("copies", [1, 20])
def test_ranked_candidate_count_stays_close_to_sample_size(spark, monkeypatch, copies):
    candidate_counts = []
    original_running_totals = sampling.running_totals

    def running_totals_spy(df, *args, **kwargs):
        candidate_counts.append(df.count())
        return original_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(sampling, "running_totals", running_totals_spy)
    line_col = F.when(F.col("id") >= 300_000, F.floor(F.col("id") / copies)).alias(
        "line"
    )
    sample_counts = Counter(
        row.line
        for row in sampling.sample_fixed_size(
            spark.range(900_000).select(line_col), 900, 1
        ).collect()
    )
    assert (
        sample_counts.total() == 900
        and sample_counts[None] == 300
        and len(sample_counts) == 601
    )
    assert max(candidate_counts) < 2 * 900


def test_rows_with_hash_collisions_are_sampled_proportionally(spark):
    # The hash function skips nulls, so these two distinct rows collide.
    df = create_df(spark, "a string, b string", [("x", None)] * 30 + [(None, "x")] * 10)
    assert Counter(map(tuple, sampling.sample_fixed_size(df, 20, 1).collect())) == {
        ("x", None): 15,
        (None, "x"): 5,
    }
    assert sampling.sample_fixed_size(df, 41, 1).count() == 40


def test_systematic_sampling_avoids_int64_overflow(spark):
    population_size, sample_size = 10**14, 10**7
    bucket_size = F.lit(population_size // 10)
    hit_counts = spark.range(10).select(
        sampling.count_systematic_sample_hits(
            F.col("id") * bucket_size,
            bucket_size,
            sample_size,
            population_size,
            population_size - 1,
        )
    )
    assert [row[0] for row in hit_counts.collect()] == [sample_size // 10] * 10


def test_customer_reach_is_within_five_percent(spark, shop):
    exact = run_sql(
        shop,
        f"""SELECT grouping(category, month), coalesce(category, 'All'), coalesce(month, 'All'),
                   count(DISTINCT customer_id)
            FROM (SELECT *, strftime(sold_at, '%Y-%m') AS month FROM ({build_sql_query("category_sales")}))
            WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY CUBE (category, month)""",
    )
    expected = {row[:3]: row[3] for row in zip(*exact.to_pydict().values())}
    reach = {
        row[:3]: row.customers
        for row in estimates.approx_customer_reach(spark, shop).collect()
    }
    assert reach == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, shop):
    exact = run_sql(
        shop,
        f"""SELECT coalesce(category, 'Unknown'), measure, list(value ORDER BY value) FROM (
              SELECT category, 'line_value' AS measure, CAST(total_value AS DOUBLE) AS value
              FROM (SELECT DISTINCT * FROM sales_transactions) JOIN sku_master USING (sku_id) WHERE value IS NOT NULL
              UNION ALL
              SELECT category, 'weekly_units', quantity FROM ({build_sql_query("weekly_demand")}) WHERE quantity > 0
            ) GROUP BY 1, 2""",
    )
    values_by_group = {
        row[:2]: np.array(row[2]) for row in zip(*exact.to_pydict().values())
    }
    summaries = {
        row[:2]: row for row in estimates.approx_demand_quantiles(spark, shop).collect()
    }
    assert summaries.keys() == values_by_group.keys()
    for key, values in values_by_group.items():
        assert summaries[key].value_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == summaries[key][name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )


def assert_heavy_hitter_estimates(sales):
    valid_sales = sales.where("quantity > 0").dropna(subset=["sold_at", "sku_id"])
    month = F.date_format("sold_at", "yyyy-MM").alias("month")
    exact = valid_sales.groupBy(month, "sku_id").agg(F.sum("quantity").alias("units"))
    exact = exact.toPandas().assign(
        whole=lambda pdf: pdf.groupby("month").units.transform("sum")
    )
    merged = exact.merge(
        sketches.find_heavy_hitter_skus(sales).toPandas(),
        how="outer",
        on=["month", "sku_id"],
    )
    heavy_hitters = merged.dropna(subset="estimated_units")

    assert merged[merged.units >= 0.002 * merged.whole].estimated_units.notna().all()
    assert (heavy_hitters.units >= 0.001 * heavy_hitters.whole).all()
    assert (heavy_hitters.month_units == heavy_hitters.whole).all()
    assert (
        (heavy_hitters.estimated_units - heavy_hitters.units).abs()
        <= 0.001 * heavy_hitters.whole
    ).all()


def test_heavy_hitters_with_low_sku_cardinality(spark, shop):
    assert_heavy_hitter_estimates(Inputs(spark, shop).raw_sales)


def test_heavy_hitters_with_far_more_skus_than_counters(spark):
    row_id = F.col("id")
    sku = F.when(row_id % 4 == 0, F.floor(F.sqrt(row_id % 250_000))).otherwise(
        row_id + 1000
    )
    quantity = F.when(row_id == 1, 50_000).otherwise(row_id % 3 + 1)
    sales = spark.range(500_000, numPartitions=4).select(
        F.lit("2021-01-05").cast("timestamp_ntz").alias("sold_at"),
        sku.cast("string").alias("sku_id"),
        quantity.alias("quantity"),
    )
    assert_heavy_hitter_estimates(sales)
