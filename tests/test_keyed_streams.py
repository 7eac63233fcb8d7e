"""Test that keyed streams update results for late data and limit each micro-batch's I/O to its own keys.

All test data is synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.operators import returns
from shelfcast.sources.changes import ChangeTable
from shelfcast.sources.schemas import LONG, build_schema
from shelfcast.streaming import jobs
from tests import shops
from tests.shops import day, make_stock_reading, make_sale

pytestmark = pytest.mark.usefixtures("scalable_plans_only")

NOON = datetime(2021, 6, 9, 12)


def line(customer_id, quantity, receipt_id=None, **time_offset):
    return make_sale(
        "A",
        0,
        quantity,
        customer_id=customer_id,
        receipt_id=receipt_id,
        sold_at=NOON + timedelta(**time_offset),
    )


def list_parquet_files(directories):
    return {
        path
        for directory in directories
        for path in Path(directory.removeprefix("file:")).rglob("part-*.parquet")
    }


def test_late_readings_create_split_merge_move_and_delete_episodes(
    cluster_like, tmp_path
):
    entry_ids = iter(range(100))

    def ingest_and_get_episodes(*extra_readings, **stock_by_sku):
        readings = [
            make_stock_reading(next(entry_ids), sku, *daily_stock)
            for sku in stock_by_sku
            for daily_stock in stock_by_sku[sku].items()
        ]
        shops.append_input_file(
            tmp_path / "in", "stock_history", [*extra_readings, *readings]
        )
        episodes_df = jobs.stream_stockout_episodes(
            cluster_like, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return sorted(row[1:] for row in episodes_df.collect())

    one_stockout = {0: 5, 2: 0, 8: 3}
    initial_episodes = ingest_and_get_episodes(
        create={0: 5, 8: 3},
        split=one_stockout,
        merge={**one_stockout, 9: -1},
        move=one_stockout,
        erase=one_stockout,
        stale=one_stockout,
    )
    assert initial_episodes == [
        ("erase", day(2), day(8), 6, 0),
        ("merge", day(2), day(8), 6, 0),
        ("merge", day(9), None, None, -1),
        *[(sku, day(2), day(8), 6, 0) for sku in ("move", "split", "stale")],
    ]
    ignored_readings = make_stock_reading(-1, "stale", 2, 7), make_stock_reading(
        999, "stale", 4, None
    )
    assert ingest_and_get_episodes(
        *ignored_readings,
        create={3: -2},
        split={4: 1, 6: 0},
        merge={8: 0},
        move={1: 0},
        erase={2: 9},
    ) == [
        ("create", day(3), day(8), 5, -2),
        ("merge", day(2), None, None, -1),
        ("move", day(1), day(8), 7, 0),
        ("split", day(2), day(4), 2, 0),
        ("split", day(6), day(8), 2, 0),
        ("stale", day(2), day(8), 6, 0),
    ]


@pytest.mark.parametrize(
    "returns_first", [False, True], ids=["purchases_first", "returns_first"]
)
def test_returns_match_purchases_regardless_of_arrival_order(
    cluster_like, tmp_path, returns_first
):
    purchase_rows = [
        *[
            line("edge", 1, 1, days=-90),
            line("expired", 1, 2, days=-90, microseconds=-1),
        ],
        *[line("tie", 1, receipt_id, days=-3) for receipt_id in (3, None, 4)],
        *[line("unnumbered", 1, None, days=-3), line("unnumbered", 1, 5, days=-4)],
        *[
            line("hidden", 1, 6, days=-1),
            line("hidden", 1, 7, hours=-2),
            line("hidden", 1, 8, hours=2),
        ],
        *[
            line("instant", 1, 9),
            line("later", 1, 10, seconds=1),
            line("later", 0, 11, days=-1),
        ],
    ]
    return_rows = [
        line(customer_id, -2)
        for customer_id in {
            None,
            *(purchase["customer_id"] for purchase in purchase_rows),
        }
    ] * 2
    for batch in (
        (return_rows, purchase_rows) if returns_first else (purchase_rows, return_rows)
    ):
        shops.append_input_file(tmp_path, "sales_transactions", batch)
    result_df = jobs.stream_return_matches(
        cluster_like, str(tmp_path), files_per_batch=1
    ).orderBy("customer_id")
    assert result_df.select(
        "customer_id", "status", "purchase_receipt_id"
    ).collect() == [
        (None, "untraceable", None),
        ("edge", "matched", 1),
        ("expired", "unmatched", None),
        ("hidden", "matched", 7),
        ("instant", "matched", 9),
        ("later", "unmatched", None),
        ("tie", "matched", 4),
        ("unnumbered", "matched", None),
    ]


def test_return_matching_avoids_join_explosion_on_skewed_customer_key(spark):
    sales_df = spark.range(400_000).selectExpr(
        "if(id < 0, NULL, 'guest') AS customer_id",
        "'bag' AS sku_id",
        "TIMESTAMP_NTZ '2021-01-01' + make_dt_interval(0, 0, 0, id * 7) AS sold_at",
        "id AS receipt_id",
        "1 - id % 2 * 2 AS quantity",
    )
    matched_df = returns.match_returns(
        returns.select_returns(sales_df), returns.select_purchases(sales_df)
    )
    assert matched_df.groupBy(
        F.col("receipt_id") - F.col("purchase_receipt_id")
    ).count().collect() == [(1, 200_000)]


def make_source_history(source, num_periods):
    if source == "stock_history":
        return [
            make_stock_reading(i, f"P{i}", i // 100, i % 2)
            for i in range(100 * num_periods)
        ]
    return [
        make_sale(f"P{i}", -(i // 100), customer_id=f"C{i}")
        for i in range(100 * num_periods)
    ]


@pytest.mark.parametrize(
    "stream, source, latest",
    [
        (
            jobs.stream_stock_levels,
            "stock_history",
            make_stock_reading(10**6, "P1", 500, 0),
        ),
        (
            jobs.stream_stockout_episodes,
            "stock_history",
            make_stock_reading(10**6, "P1", 500, 0),
        ),
        (
            jobs.stream_sales_kpis,
            "sales_transactions",
            make_sale("P1", 2, customer_id="new"),
        ),
        (
            jobs.stream_return_matches,
            "sales_transactions",
            make_sale("P1", 2, -1, customer_id="C1"),
        ),
    ],
    ids=["levels", "episodes", "kpis", "returns"],
)
def test_single_row_batch_reads_and_writes_small_fraction_of_history(
    cluster_like, tmp_path, monkeypatch, stream, source, latest
):
    def get_changelog_size(version):
        return sum(
            path.stat().st_size for path in output_dir.rglob(f"{version}.changelog")
        )

    def spy_read(reader, *directories, original_read=DataFrameReader.parquet):
        io_row_counts.extend(
            pq.read_metadata(path).num_rows for path in list_parquet_files(directories)
        )
        return original_read(reader, *directories)

    def spy_write(writer, directory, *options, original_write=DataFrameWriter.parquet):
        existing_files = list_parquet_files([directory])
        original_write(writer, directory, *options)
        io_row_counts.extend(
            pq.read_metadata(path).num_rows
            for path in list_parquet_files([directory]) - existing_files
        )

    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    history = make_source_history(source, 40)
    io_row_counts = []
    # A large batch's rows are compacted by the next batch, so measure the third batch.
    for batch in (history, history[:1]):
        shops.append_input_file(input_dir, source, batch)
    rows_before = stream(
        cluster_like, str(input_dir), str(output_dir), files_per_batch=1
    ).collect()
    shops.append_input_file(input_dir, source, [latest])
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", spy_read)
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        patch.setattr(
            ChangeTable,
            "read",
            lambda table, original_read=ChangeTable.read: patch.undo()
            or original_read(table),
        )
        rows_after = stream(cluster_like, str(input_dir), str(output_dir)).collect()

    assert set(rows_after) - set(rows_before)
    assert 0 < sum(io_row_counts) < len(history) / 20
    assert get_changelog_size(3) <= get_changelog_size(1) / 20


def test_change_table_keeps_max_row_per_key_and_compacts_runs(
    spark, tmp_path, despite_stops
):
    schema = build_schema(key=LONG, value=LONG)
    rng = random.Random(1)
    expected = {}
    table = ChangeTable(spark, str(tmp_path / "table"), schema, ["key"])
    for batch_id, batch_size in enumerate([300, 5, 5, 0, 5, 5, 5, 5, 5, 5]):
        rows = [
            (rng.choice([None, *range(200)]), rng.randrange(1000))
            for _ in range(batch_size)
        ]
        for _ in range(2):
            despite_stops(
                lambda rows=rows, batch_id=batch_id: table.upsert(
                    shops.create_df(spark, schema, rows), batch_id
                )
            )
        for key, value in rows:
            expected[key] = max(value, expected.get(key, 0))

    assert (
        len(table.read().collect()) == len(expected)
        and dict(table.read().collect()) == expected
    )
    assert (
        dict(spark.read.parquet(table.path).groupBy("key").max("value").collect())
        == expected
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    table.upsert(shops.create_df(spark, schema, []), 10)
    assert len(table.superseded()) <= 1
    with pytest.raises(InputError, match="does not end at the batch before 12"):
        table.upsert(shops.create_df(spark, schema, []), 12)


def test_change_table_lists_superseded_runs_across_restarts_without_deleting_them(
    spark, tmp_path
):
    schema = build_schema(key=LONG, value=LONG)
    for batch_id in range(5):
        table = ChangeTable(spark, str(tmp_path / "table"), schema, ["key"])
        table.upsert(shops.create_df(spark, schema, [(batch_id, 0)]), batch_id)
    assert len(list_parquet_files(table.superseded())) == 4
    assert not list_parquet_files(table.superseded()) & {
        Path(file.removeprefix("file:")) for file in table.read().inputFiles()
    }
