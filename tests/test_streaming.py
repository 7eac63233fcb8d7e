"""Streaming results are independent of arrival order, micro-batch size and restarts."""

import os
import time
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameReader

from shelfcast.sources import files
from shelfcast.sources.incremental import AppendTable, SeenRows
from shelfcast.sources.schemas import QUARANTINE
from shelfcast.streaming import jobs
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition
from tests.shops import product, make_sale

STREAMS = {
    jobs.stream_sales_files: "sales_file_lines",
    jobs.stream_merged_sales: "sales_transactions",
    jobs.stream_weekly_units: "sales_transactions",
    jobs.stream_sales_kpis: "sales_transactions",
    jobs.stream_reorder_alerts: "sales_transactions",
    jobs.stream_stock_levels: "stock_history",
    jobs.stream_stockout_episodes: "stock_history",
    jobs.stream_return_matches: "sales_transactions",
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_matches_batch_result_after_backfills_and_restarts(
    spark, messy_shop, tmp_path, despite_stops, stream
):
    tables = shops.make_messy_tables()
    source = STREAMS[stream]
    first_rows, second_rows, backfill_rows = (
        tables[source][start::3] for start in range(3)
    )
    input_dir = shops.write_inputs(tmp_path / "in", **(tables | {source: first_rows}))
    output_dir = tmp_path / "out"
    shops.append_input_file(input_dir, source, second_rows)

    stream(spark, input_dir, str(output_dir), files_per_batch=1)
    shops.append_input_file(input_dir, source, backfill_rows)
    month_ago = time.time() - timedelta(days=30).total_seconds()
    os.utime(f"{input_dir}/{source}.parquet/part-2.parquet", (month_ago, month_ago))
    result_df = despite_stops(lambda: stream(spark, input_dir, str(output_dir)))

    assert_same_rows(result_df, run_sql_definition(messy_shop, stream.__name__))
    assert (output_dir / stream.__name__ / "progress" / "commits" / "2").exists()
    if source == "sales_file_lines":
        quarantine = AppendTable(
            spark, str(output_dir / stream.__name__ / "quarantine"), QUARANTINE
        )
        assert quarantine.read().count() == len(
            run_sql_definition(messy_shop, "ingest_sales_files")["fault"].drop_null()
        )


def test_reorder_alert_clears_when_demand_leaves_lookback_window(spark, tmp_path):
    input_dir = shops.write_inputs(
        tmp_path / "in",
        sales_transactions=[make_sale("A", 0, 16)],
        sku_master=[product("A")],
        inventory_snapshot=[{"sku_id": "A", "stock_on_hand": 4}],
    )

    def ingest_and_get_alerts(*sales):
        shops.append_input_file(input_dir, "sales_transactions", sales)
        return [
            tuple(row)
            for row in jobs.stream_reorder_alerts(
                spark, input_dir, str(tmp_path / "out")
            ).collect()
        ]

    assert ingest_and_get_alerts(make_sale("other", 7)) == [
        ("A", shops.FIRST_SUNDAY + timedelta(weeks=7), 4, 2, 2, 0.5)
    ]
    assert ingest_and_get_alerts(make_sale("other", 8), make_sale("A", 0, 99)) == []


def test_per_batch_io_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    num_weeks, files_per_week = 4, 6
    for week in range(num_weeks):
        for quantity in range(files_per_week):
            shops.append_input_file(
                tmp_path / "in",
                "sales_transactions",
                [make_sale("A", week, quantity), make_sale("A", week, 0)],
            )
    accessed_paths, io_snapshots = [], []

    def track_paths(func):
        def wrapper(owner, *paths):
            accessed_paths.extend(paths)
            return func(owner, *paths)

        return wrapper

    def first_seen_spy(dedup_store, df, batch, original=SeenRows.first_seen):
        io_snapshots.append(
            (len(accessed_paths), set((tmp_path / "out").rglob("part-*.parquet")))
        )
        return original(dedup_store, df, batch)

    monkeypatch.setattr(files, "_locate", track_paths(files._locate))
    monkeypatch.setattr(
        DataFrameReader, "parquet", track_paths(DataFrameReader.parquet)
    )
    monkeypatch.setattr(files, "list_names", pytest.fail)
    monkeypatch.setattr(SeenRows, "first_seen", first_seen_spy)
    result_df = jobs.stream_weekly_units(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
    )

    assert [(row.line_count, row.units) for row in result_df.collect()] == [
        (6, 15)
    ] * num_weeks
    io_per_batch = [
        (after[0] - before[0], len(after[1] - before[1]))
        for before, after in pairwise(io_snapshots)
    ]
    assert (
        max(accessed for accessed, _ in io_per_batch) <= 40
        and max(written for _, written in io_per_batch) <= 4
    )
    assert len(io_snapshots[-1][1]) <= 6 * num_weeks + 3
