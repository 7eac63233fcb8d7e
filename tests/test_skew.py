"""Tests that joins and rankings produce exact results and balanced partitions under key skew."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import joins, ranking
from tests.comparison import assert_same_rows

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def wide(cluster_like):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1100)
    return spark.range(NUM_ROWS).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("amount")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(wide, how):
    fact_df = create_skewed_df(wide)
    dim_df = wide.range(1000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("amount")
    )
    joined_df = joins.join_dimension(fact_df, dim_df, "key", "_master", how=how)

    expected_df = fact_df.join(
        dim_df.withColumnRenamed("amount", "amount_master"), "key", how
    )
    assert_same_rows(
        joined_df, expected_df.select("id", "key", "amount", "amount_master")
    )
    partition_assignments = joined_df.withColumn(
        "task", F.spark_partition_id()
    ).toPandas()
    assert partition_assignments.task.value_counts(normalize=True).max() < 2.5 / 16


def test_find_hot_keys_returns_only_keys_exceeding_partition_size(wide):
    assert {
        row[0] for row in joins.find_hot_keys(create_skewed_df(wide), "key").collect()
    } == {7, None}


def test_fits_broadcast_respects_session_threshold(spark, wide):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**9))
    assert not joins.fits_broadcast(wide.range(1000))


@pytest.mark.parametrize("by", [(), ("key",)])
def test_running_totals_match_window_functions(wide, by):
    df = create_skewed_df(wide)
    order = [F.desc("amount"), "id"]
    window = Window.partitionBy(*by)
    expected_df = df.withColumns(
        {
            "position": F.row_number().over(window.orderBy(*order)).cast("long"),
            "running_total": F.sum("amount").over(window.orderBy(*order)),
            "group_total": F.sum("amount").over(window),
        }
    )
    assert_same_rows(
        ranking.running_totals(df, [-F.col("amount"), "id"], F.col("amount"), by),
        expected_df,
    )
    assert_same_rows(
        ranking.with_row_numbers(df, order, by),
        expected_df.drop("running_total", "group_total"),
    )


@pytest.mark.parametrize("by", [(), ("key",)])
def test_running_totals_shuffle_rows_once_into_balanced_partitions(wide, by, capsys):
    totals_df = ranking.running_totals(
        create_skewed_df(wide), ["id"], F.col("amount"), by
    )
    totals_df.explain("formatted")
    assert len(re.findall(r"Exchange\nInput .*\bid#", capsys.readouterr().out)) == 1
    partition_assignments = totals_df.withColumn(
        "task", F.spark_partition_id()
    ).toPandas()
    assert partition_assignments.task.value_counts(normalize=True).max() < 3 / 16


def test_top_n_applies_large_limit_per_group(wide):
    top_rows = (
        ranking.select_top_n(create_skewed_df(wide), ["id"], 2000, "place", by=["key"])
        .where("key = 7")
        .collect()
    )
    assert (
        sorted((row.place, row.id) for row in top_rows)[:3] == [(1, 0), (2, 3), (3, 6)]
        and len(top_rows) == 2000
    )


def test_final_running_total_of_doubles_exactly_equals_group_total(wide):
    totals_df = ranking.running_totals(wide.range(NUM_ROWS), ["id"], F.sqrt("id"))
    last_row = totals_df.where(F.col("position") == NUM_ROWS).first()
    assert last_row.running_total == last_row.group_total


def test_results_are_deterministic_after_shuffle_output_loss(wide):
    joined_df = joins.join_dimension(
        create_skewed_df(wide), wide.range(1000).toDF("key"), "key"
    )
    ranked_df = ranking.running_totals(
        joined_df, [-F.col("amount"), "id"], F.col("amount")
    )
    rows_before = ranked_df.collect()
    spark_env = wide._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(ranked_df.collect()) == set(rows_before)


def test_top_n_ranks_rows_in_sort_order(wide):
    top_rows = (
        ranking.select_top_n(
            create_skewed_df(wide), [-F.col("amount"), "id"], 25, "place"
        )
        .orderBy("place")
        .collect()
    )
    expected = sorted(
        create_skewed_df(wide).collect(), key=lambda row: (-row.amount, row.id)
    )[:25]
    assert [(row.place, row.id) for row in top_rows] == [
        (rank, row.id) for rank, row in enumerate(expected, start=1)
    ]
