"""Test that incremental tables and refresh jobs neither lose nor duplicate rows when interrupted or rerun."""

import re
import shutil
from datetime import date, timedelta

import pytest

from shelfcast.errors import InputError
from shelfcast.plans import refresh
from shelfcast.sources import files
from shelfcast.sources.incremental import (
    AppendTable,
    KeyedTable,
    SeenRows,
    partition_by_month,
)
from shelfcast.sources.schemas import DATE, LONG, RISK, SALES_FIELDS, TEXT, build_schema
from shelfcast.sources.tables import ResultFolder
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition, run_sql
from tests.shops import create_df, product, make_sale

TOTALS_SCHEMA = build_schema(day=DATE, key=TEXT, units=LONG)
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path / "totals"),
        TOTALS_SCHEMA,
        partition_by_month("day"),
        keys=("day", "key"),
    )
    keyed_table.add(
        create_df(
            spark,
            TOTALS_SCHEMA,
            [(JANUARY, "a", 1), (FEBRUARY, "a", 2), (FEBRUARY, "b", 3)],
        ),
        0,
    )
    return keyed_table


def content(table):
    return sorted(map(tuple, table.read().collect()))


def list_data_files(directory):
    return set(directory.rglob("part-*"))


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    january_files = list_data_files(tmp_path / "totals" / "part=2024-01")
    table.upsert(
        create_df(spark, TOTALS_SCHEMA, [(FEBRUARY, "b", 30), (FEBRUARY, "c", 4)]), 1
    )
    assert content(table) == [
        (JANUARY, "a", 1),
        (FEBRUARY, "a", 2),
        (FEBRUARY, "b", 30),
        (FEBRUARY, "c", 4),
    ]
    assert january_files and january_files <= list_data_files(tmp_path)


def test_batch_interrupted_during_partition_overwrite_is_applied_exactly_once(
    spark, table, tmp_path, monkeypatch
):
    original_write_bytes = files.write_bytes
    batch_df = create_df(spark, TOTALS_SCHEMA, [(FEBRUARY, "b", 10)])

    def drop_partition_and_fail(session, path, manifest):
        if b"staged" not in manifest:
            shutil.rmtree(tmp_path / "totals" / "part=2024-02")
            raise InterruptedError
        original_write_bytes(session, path, manifest)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", drop_partition_and_fail)
        table.add(batch_df, 1)
    table.add(batch_df, 1)
    assert content(table) == [
        (JANUARY, "a", 1),
        (FEBRUARY, "a", 2),
        (FEBRUARY, "b", 13),
    ]


def test_append_table_reads_only_committed_batches_and_requested_days(spark, tmp_path):
    append_table = AppendTable(
        spark, str(tmp_path), TOTALS_SCHEMA, partition_by_month("day")
    )
    rows = [
        (JANUARY, "a", 1),
        (FEBRUARY, "b", 2),
        (date(2024, 2, 6), "c", 3),
        (None, "d", 4),
    ]
    append_table.append(create_df(spark, TOTALS_SCHEMA, rows), 0)
    create_df(spark, TOTALS_SCHEMA, [(FEBRUARY, "unfinished", 9)]).write.parquet(
        str(tmp_path / "batch=1" / "part=2024-02")
    )

    assert sorted(row.key for row in append_table.read().collect()) == [
        "a",
        "b",
        "c",
        "d",
    ]
    same_days_df = append_table.read_same_days(
        create_df(spark, TOTALS_SCHEMA, [(FEBRUARY,), (date(2024, 9, 1),), (None,)]),
        append_table.batches(),
    )
    assert sorted(row.key for row in same_days_df.collect()) == ["b", "d"]


def test_deduplication_broadcasts_small_batch_to_prefilter_stored_rows(spark, tmp_path):
    dedup_store = SeenRows(
        spark, str(tmp_path / "seen"), TOTALS_SCHEMA, partition_by_month("day")
    )
    df = create_df(spark, TOTALS_SCHEMA, [(None, "a", 1), (JANUARY, None, 2)])
    assert [
        dedup_store.first_seen(df.limit(num_rows), batch_id).count()
        for batch_id, num_rows in enumerate([1, 2, 2])
    ] == [1, 1, 0]
    plan = (
        dedup_store._unknown(df, dedup_store._manifest.read()["counts"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)


def test_deduplication_store_rejects_out_of_sequence_batch(spark, tmp_path):
    with pytest.raises(InputError, match="does not end at the batch before 3"):
        SeenRows(
            spark, str(tmp_path / "seen"), TOTALS_SCHEMA, partition_by_month("day")
        ).first_seen(create_df(spark, TOTALS_SCHEMA, []), 3)


def test_merge_sales_deliveries_stores_each_row_exactly_once(
    spark, messy_shop, tmp_path, despite_stops
):
    tables = shops.make_messy_tables()
    delivered_lines = tables.pop("sales_file_lines")
    initial_lines = [line for line in delivered_lines if line["file_name"] < "b"]
    input_dir = shops.write_inputs(
        tmp_path / "in", **tables, sales_file_lines=initial_lines
    )
    output_dir = tmp_path / "out"

    despite_stops(
        lambda: refresh.merge_sales_deliveries(spark, input_dir, str(output_dir))
    )
    shops.append_input_file(
        input_dir,
        "sales_file_lines",
        [line for line in delivered_lines if line not in initial_lines],
    )
    refresh.merge_sales_deliveries(spark, input_dir, str(output_dir))
    files_before_rerun = list_data_files(output_dir)
    ledger_df = refresh.merge_sales_deliveries(spark, input_dir, str(output_dir))

    assert list_data_files(output_dir) == files_before_rerun
    assert_same_rows(
        ledger_df, run_sql_definition(messy_shop, "merge_sales_deliveries")
    )
    history = refresh.SalesHistory(ResultFolder(spark, str(output_dir)))
    parsed = run_sql_definition(messy_shop, "ingest_sales_files")
    columns = ", ".join(SALES_FIELDS.names)
    expected_sql = f"SELECT {columns} FROM sales_transactions UNION SELECT {columns} FROM parsed WHERE fault IS NULL"
    assert_same_rows(
        history.read().drop("file_name"),
        run_sql(messy_shop, expected_sql, parsed=parsed),
    )
    assert history.quarantine.read().count() == len(parsed["fault"].drop_null())


def assert_demand_is_current(demand_df, input_dir):
    assert_same_rows(
        demand_df.drop("last_load"),
        run_sql_definition(input_dir, "refresh_weekly_demand").drop_columns(
            "last_load"
        ),
    )


def test_weekly_demand_refresh_recovers_from_interruptions_and_loads_late_sales(
    spark, tmp_path, despite_stops
):
    def get_posted_at(week):
        return make_sale("A", week)["posted_at"]

    sales = [make_sale("A", week, week) for week in range(10, 31)] + [
        make_sale("B", 12, 7, posted_at=get_posted_at(29))
    ]
    input_dir = shops.write_inputs(
        tmp_path / "in", sales_transactions=sales, sku_master=map(product, "ABC")
    )
    output_dir = tmp_path / "out"

    def run_refresh():
        return refresh.refresh_weekly_demand(spark, input_dir, str(output_dir))

    assert_same_rows(
        despite_stops(run_refresh),
        run_sql_definition(input_dir, "refresh_weekly_demand"),
    )
    files_before_rerun = list_data_files(output_dir)
    run_refresh()
    assert list_data_files(output_dir) == files_before_rerun

    # Two sales posted later on the day of the last load: one before the table's date range and one within it.
    late_posted_at = get_posted_at(30) + timedelta(seconds=1)
    late_sales = [
        make_sale("unlisted", 7, posted_at=late_posted_at),
        make_sale("C", 20, 5, posted_at=late_posted_at),
    ]
    shops.append_input_file(input_dir, "sales_transactions", late_sales * 2)
    demand_df = run_refresh()
    assert_demand_is_current(demand_df, input_dir)
    assert [
        (row.sku_id, row.quantity)
        for row in demand_df.filter("last_load = 3").collect()
    ] == [("C", 5)]

    shops.append_input_file(input_dir, "sales_transactions", [make_sale("B", 45)])
    assert_demand_is_current(run_refresh(), input_dir)


def test_weekly_demand_refresh_applies_backfills_corrections_and_sku_master_updates(
    spark, tmp_path
):
    sales = [make_sale("A", week, 10) for week in range(6)]
    input_dir = shops.write_inputs(
        tmp_path / "in", sales_transactions=sales, sku_master=[product("A")]
    )

    def refresh_and_sum_units():
        demand_df = refresh.refresh_weekly_demand(
            spark, input_dir, str(tmp_path / "out")
        )
        assert_demand_is_current(demand_df, input_dir)
        return sum(row.quantity for row in demand_df.collect())

    assert refresh_and_sum_units() == 60
    # Append a sale with the same posted_at as the latest row, backfills posted much earlier, and a duplicate.
    shops.append_input_file(
        input_dir,
        "sales_transactions",
        [make_sale("A", 5, 500), make_sale("A", 1, 7), make_sale("B", 2, 3), sales[3]],
    )
    assert refresh_and_sum_units() == 567
    shops.append_input_file(input_dir, "sku_master", [product("B")])
    assert refresh_and_sum_units() == 570
    (tmp_path / "in" / "sales_transactions.parquet" / "part-0.parquet").unlink()
    assert refresh_and_sum_units() == 520


def test_risk_refresh_applies_same_day_sales_and_inventory_updates(spark, tmp_path):
    inventory = [
        {"sku_id": "A", "stock_on_hand": 6},
        {"sku_id": "B", "stock_on_hand": 1},
    ]
    sales = [make_sale("A", week) for week in range(9)]
    input_dir = shops.write_inputs(
        tmp_path / "in",
        sales_transactions=sales,
        sku_master=[product("A")],
        inventory_snapshot=inventory,
    )

    def refresh_and_get_changes():
        changes_df = refresh.refresh_risk_actions(spark, input_dir, str(tmp_path))
        assert_same_rows(
            ResultFolder(spark, str(tmp_path)).load("current_risk", RISK),
            run_sql_definition(input_dir, "risk_scores"),
        )
        return [row[:3] for row in changes_df.collect()]

    assert refresh_and_get_changes() == []
    shops.append_input_file(input_dir, "sales_transactions", [make_sale("A", 8, 500)])
    assert refresh_and_get_changes() == [("A", "Healthy", "Reorder Now")]
    shops.append_input_file(
        input_dir, "inventory_snapshot", [{"sku_id": "A", "stock_on_hand": 400}]
    )
    (tmp_path / "in" / "inventory_snapshot.parquet" / "part-0.parquet").unlink()
    assert refresh_and_get_changes() == [("A", "Reorder Now", "Healthy")]


def test_risk_refresh_is_idempotent(spark, small_chain, tmp_path, despite_stops):
    def run_refresh():
        return refresh.refresh_risk_actions(spark, small_chain, str(tmp_path))

    despite_stops(run_refresh)
    files_before_rerun = list_data_files(tmp_path)
    changes_df = run_refresh()

    assert list_data_files(tmp_path) == files_before_rerun
    assert not changes_df.isEmpty()
    assert_same_rows(
        changes_df, run_sql_definition(small_chain, "refresh_risk_actions")
    )
    assert_same_rows(
        ResultFolder(spark, str(tmp_path)).load("current_risk", RISK),
        run_sql_definition(small_chain, "risk_scores"),
    )


def test_refresh_rejects_null_posted_at(spark, tmp_path):
    input_dir = shops.write_inputs(
        tmp_path, sales_transactions=[make_sale("A", 0, posted_at=None)]
    )
    with pytest.raises(InputError, match="needs posted_at"):
        refresh.refresh_weekly_demand(spark, input_dir)
