"""Tests that a temporary_tables scope deletes its own intermediate tables on exit, and no others."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.scratch import measured, get_scratch_root, temporary_tables
from shelfcast.sources.tables import ResultFolder
from shelfcast.streaming.jobs import stream_weekly_units
from tests import shops


def is_there(table):
    return files.exists(table.sparkSession, table.inputFiles()[0])


def test_scope_deletes_only_its_own_tables(spark):
    df = spark.range(3, numPartitions=1)
    existing_df = measured(df)
    with temporary_tables(spark), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(measured, df).result()
        result_df = ResultFolder(spark).save("result", df)
        with temporary_tables(spark):
            inner_df = measured(df)
        outer_dfs = [measured(df), *run_concurrently(spark, lambda: measured(df))]
        assert all(map(is_there, outer_dfs)) and not is_there(inner_df)
    assert not any(map(is_there, outer_dfs))
    assert all(map(is_there, (existing_df, other_thread_df, result_df, measured(df))))


def test_scope_deletes_tables_on_exception(spark):
    with pytest.raises(InterruptedError), temporary_tables(spark):
        table = measured(spark.range(1))
        raise InterruptedError
    assert not is_there(table)


def test_streaming_micro_batches_clean_up_temporary_tables(spark, tmp_path):
    def list_temp_dirs():
        return {
            name
            for name in files.list_names(spark, get_scratch_root(spark))
            if name.startswith("tables-")
        }

    for quantity in (1, 2):
        shops.append_input_file(
            tmp_path / "in", "sales_transactions", [shops.make_sale("A", 0, quantity)]
        )
    dirs_before = list_temp_dirs()
    weekly_df = stream_weekly_units(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
    )
    assert weekly_df.first().units == 3 and list_temp_dirs() == dirs_before
