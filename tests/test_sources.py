"""Tests for reading extracts and writing results. The corrupt values are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfcast.config import NULL_TOKENS
from shelfcast.errors import InputError, SetupError
from shelfcast.models.storage import save_pipeline
from shelfcast.plans.analysis import category_channel_cube
from shelfcast.plans.demand import clean_sales, prepare_sales
from shelfcast.plans.ingest import (
    ingest_sales_files,
    load_exports,
    load_extracts,
    strict_sales_load,
)
from shelfcast.plans.inputs import Inputs
from shelfcast.sources import schemas, scratch
from shelfcast.sources.extracts import read_csv_extract, read_input
from shelfcast.sources.tables import ResultFolder, read_json_record, write_table
from tests import shops
from tests.comparison import assert_same_rows, run_sql_definition

INVENTORY_SCHEMA = schemas.EXTRACTS["inventory_snapshot"]
NOTES_SCHEMA = schemas.build_schema(id=schemas.TEXT, note=schemas.TEXT)


def write_csv_file(folder, text, name="extract.csv"):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def test_csv_columns_match_by_name_and_extra_columns_pass_through(spark, tmp_path):
    text = "safety_stock,shelf.no,sku_id,reorder_point,stock_on_hand,store_id\r\nNA,07, A ,2.0, 5 ,N/A\r\n"
    df = read_csv_extract(spark, write_csv_file(tmp_path, text), INVENTORY_SCHEMA)
    assert df.columns == [*INVENTORY_SCHEMA.names, "shelf.no"]
    assert tuple(df.first()) == (None, " A ", 5, 2, None, "07")


def test_reads_extract_files_with_different_column_orders(spark, tmp_path):
    write_csv_file(
        tmp_path, ",".join(INVENTORY_SCHEMA.names) + "\nS1,A,1,2,3\n", "a.csv"
    )
    write_csv_file(
        tmp_path,
        "sku_id,store_id,stock_on_hand,reorder_point,safety_stock\nA,S1,1,2,3\n",
        "b.csv",
    )
    assert (
        read_csv_extract(spark, str(tmp_path), INVENTORY_SCHEMA).collect()
        == [("S1", "A", 1, 2, 3)] * 2
    )


def test_extra_sales_columns_affect_deduplication_but_not_analyses(spark, tmp_path):
    line = "2024-01-05,1,S1,A,,1,2,2,web,0,"
    write_csv_file(
        tmp_path,
        f"{shops.HEADER},category\n{line},till 1\n{line},till 2\n",
        "sales_transactions.csv",
    )
    shops.append_input_file(tmp_path, "sku_master", [shops.product("A")])
    assert {row.category for row in clean_sales(spark, str(tmp_path)).collect()} == {
        "till 1",
        "till 2",
    }
    assert {
        row.category for row in category_channel_cube(spark, str(tmp_path)).collect()
    } == {"Pantry", "All"}


def test_csv_types_are_inferred_without_schema(spark, tmp_path):
    df = read_csv_extract(spark, write_csv_file(tmp_path, "sku_id,flag\nA,1\n"))
    assert df.dtypes == [("sku_id", "string"), ("flag", "int")]


@pytest.fixture(params=[40, 2**27], ids=["split", "whole"])
def any_split(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    return session


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "id,note\r\n1,x\r\n2,y\n3,z\r\n\n   \r\n4, w \n5",
            ["x", "y", "z", " w ", None],
        ),
        (
            '\ufeff\n"id",note\n1,"x\r\ny"\r\n\n2,"a\n\n  \nid,note\n""b"",'
            + "\nlong" * 30
            + '"\n3,"\r"\nid,note\n4,""',
            ["x\r\ny", 'a\n\n  \nid,note\n"b",' + "\nlong" * 30, "\r", None, "note"],
        ),
        ("id,note\n1,x\nid,note\n", ["x", "note"]),
        ("id,note\r1,x\r\r2,y", ["x", "y"]),
    ],
    ids=["line_ends", "quoted_breaks", "record_like_the_header", "bare_returns"],
)
def test_parsed_records_are_independent_of_input_splits(
    any_split, tmp_path, text, expected
):
    df = read_csv_extract(any_split, write_csv_file(tmp_path, text), NOTES_SCHEMA)
    assert [row.note for row in sorted(df.collect())] == expected


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ('2,"open', "broken_quoting"),
        ('2,"open\n3,"again', "broken_quoting"),
        ("2,y,z", "surplus_fields"),
    ],
)
def test_malformed_record_raises_error_with_file_name(
    any_split, tmp_path, record, fault
):
    path = write_csv_file(
        tmp_path, "id,note\n" + "1,x\n" * 12 + f"{record}\n" + "4,w\n" * 12
    )
    with pytest.raises(PySparkException, match=f"extract.csv: {fault}"):
        read_csv_extract(any_split, path, NOTES_SCHEMA).count()


def test_large_multiline_csv_is_read_in_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = write_csv_file(
        tmp_path, "id,note\n" + "".join(f'{i},"a\n{i}"\n' for i in range(500))
    )
    rows = (
        read_csv_extract(session, path, NOTES_SCHEMA)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (str(i), f"a\n{i}") for i in range(500)
    )
    assert len({row.task for row in rows}) > 3


def test_one_invalid_file_rejects_entire_export(spark, tmp_path):
    (tmp_path / "split.csv").mkdir()
    exports = {
        "good.csv": 'units,id\n1,"a\nb"\n',
        "split.csv/fine.csv": "id,units\na,1\n",
        "split.csv/torn.csv": 'id,units\n"a"b,1\n',
        "words.csv": "id,units\na,two\n",
        "narrow.csv": "id\na\n",
        "empty.csv": "",
    }
    for name, text in exports.items():
        write_csv_file(tmp_path, text, name)
    schema = schemas.build_schema(id=schemas.TEXT, units=schemas.LONG)
    output = tmp_path / "out"
    rejected_rows = {
        (name, False, None, None) for name in ("split", "words", "narrow", "empty")
    }
    loaded_df = load_exports(spark, str(tmp_path), str(output), schema)
    assert set(loaded_df.collect()) == {("good", True, "a\nb", 1), *rejected_rows}
    assert spark.read.parquet(str(output / "accepted_exports")).collect() == [
        ("good", "a\nb", 1)
    ]
    assert {
        Path(row.file).name: row.fault
        for row in spark.read.parquet(str(output / "faulty_files")).collect()
    } == {
        "torn.csv": "broken_quoting",
        "words.csv": "unreadable_value",
        "narrow.csv": "missing_columns",
        "empty.csv": "missing_columns",
    }


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        *shops.NAMES,
        "\r",
        "a\r",
        "\n",
        "\t",
        " ",
        '"',
        '""',
        '\\"',
        "\0",
        "a\0b",
        "\ufeff",
        "\u2028",
    ]
    df = shops.create_df(
        spark, "first string, last string", [(text, text) for text in texts]
    ).coalesce(1)
    assert_same_rows(ResultFolder(spark, str(tmp_path), "csv").save("texts", df), df)


def test_error_identifies_missing_column_or_file(spark, tmp_path):
    with pytest.raises(
        InputError, match="lacks required columns: reorder_point, safety_stock"
    ):
        read_csv_extract(
            spark,
            write_csv_file(tmp_path, "store_id,sku_id,stock_on_hand\n"),
            INVENTORY_SCHEMA,
        )
    spark.range(1).write.parquet(str(tmp_path / "promotions.parquet"))
    with pytest.raises(InputError, match="lacks required columns: promo_id"):
        read_input(spark, str(tmp_path), "promotions")
    with pytest.raises(
        InputError, match="holds none of sku_master.parquet, sku_master.csv"
    ):
        read_input(spark, str(tmp_path), "sku_master")


def test_pos_export_is_parsed_strictly_for_planning_and_leniently_for_dashboard(
    spark, tmp_path
):
    text = f"{shops.HEADER}\n2024-01-05,1,S1,A,,1,2,2,web,0,\n2024-13-45,2,S1,A,,1,2,2,web,0,\n"
    write_csv_file(tmp_path, text, "sales_sample.csv")
    inputs = Inputs(spark, str(tmp_path))
    assert [(row.sold_at, row.posted_at) for row in inputs.usable_sales.collect()] == [
        (datetime(2024, 1, 5), None)
    ]
    with pytest.raises(PySparkException, match="Cannot read sold_at"):
        inputs.sales.collect()


@pytest.mark.parametrize("table", ["sku_master", "sales_transactions", "promotions"])
def test_csv_round_trip_preserves_result(cluster_like, messy_shop, tmp_path, table):
    df = read_input(cluster_like, messy_shop, table)
    assert_same_rows(
        ResultFolder(cluster_like, str(tmp_path), "csv").save(table, df), df
    )


def test_loaded_extracts_match_source_except_null_tokens(spark, messy_shop, tmp_path):
    exports = ResultFolder(spark, str(tmp_path / "csv"), "csv")
    sources = {}
    for name in schemas.EXTRACTS:
        exports.save(f"{name}.csv", read_input(spark, messy_shop, name))
        sources[name] = (
            read_input(spark, messy_shop, name)
            .replace(list(NULL_TOKENS), None)
            .toArrow()
        )

    column_stats = load_extracts(spark, exports.root, str(tmp_path / "typed")).collect()

    for name, source in sources.items():
        assert_same_rows(read_input(spark, str(tmp_path / "typed"), name), source)
    assert len(column_stats) == sum(map(len, schemas.EXTRACTS.values()))
    for row in column_stats:
        column = sources[row.table_name][row.column_name]
        values = column.drop_null().to_pylist()
        text_length = sum(map(len, values)) if column.type == "string" else None
        assert row[2:] == (
            len(column),
            column.null_count,
            len(set(values)),
            text_length,
        )


def test_save_record_overwrites_single_json_file(spark, tmp_path):
    results = ResultFolder(spark, str(tmp_path))
    for units in (1, 2):
        results.save_record(
            "summary", spark.range(1).select(F.lit(units).alias("units"))
        )
    assert json.loads((tmp_path / "summary.json").read_text()) == {"units": 2}


def test_reads_multiline_json_and_defaults_missing_keys_to_zero(spark, tmp_path):
    (tmp_path / "summary.json").write_text(
        '{\n  "revenue": 12345678901234567890.12,\n  "note": "x",\n  "units": 3\n}'
    )
    row = read_json_record(
        spark, str(tmp_path / "summary.json"), schemas.SUMMARY
    ).first()
    assert (row.revenue, row.units, row.skus, row.capital_locked) == (
        Decimal("12345678901234567890.12"),
        3,
        0,
        0,
    )


def test_error_identifies_missing_result(spark, tmp_path):
    with pytest.raises(InputError, match="holds no risk_scores"):
        ResultFolder(spark, str(tmp_path)).load("risk_scores", schemas.RISK)


def test_ingest_idempotently_routes_each_line_to_one_output(
    spark, messy_shop, tmp_path
):
    for _ in range(2):
        parsed_df = ingest_sales_files(spark, messy_shop, str(tmp_path))
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("delivered_sales", "quarantined_lines")
    )
    assert_same_rows(valid_df, parsed_df.filter("fault IS NULL").drop("fault"))
    invalid_df = Inputs(spark, messy_shop).file_lines.join(
        parsed_df.filter("fault IS NOT NULL"), ["file_name", "line_no"]
    )
    assert_same_rows(quarantined_df, invalid_df.select(schemas.QUARANTINE.names))


def test_rejected_file_loads_no_rows(spark, messy_shop, tmp_path):
    statuses = {
        row.file_name: row
        for row in strict_sales_load(spark, messy_shop, str(tmp_path)).collect()
    }
    row_counts = dict(
        spark.read.parquet(str(tmp_path / "accepted_sales"))
        .groupBy("file_name")
        .count()
        .collect()
    )
    assert not statuses["edited.csv"].accepted and statuses["header_only.csv"].accepted
    assert row_counts == {
        name: statuses[name].loaded_rows
        for name in ("A_overlapping.csv", "b.csv", "b_resent.csv")
    }


def test_raw_sales_files_match_file_lines_table(spark, messy_shop, tmp_path):
    (tmp_path / "sales_files").mkdir()
    for line in shops.make_messy_tables()["sales_file_lines"]:
        with open(
            tmp_path / "sales_files" / line["file_name"],
            "a",
            encoding="utf-8",
            newline="\r\n",
        ) as sales_file:
            print(line["raw_line"], file=sales_file)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    assert_same_rows(
        Inputs(session, str(tmp_path)).file_lines, Inputs(spark, messy_shop).file_lines
    )


def test_prepared_sales_are_reused_until_extract_changes(spark, tmp_path):
    folder = shops.write_inputs(
        tmp_path,
        sales_transactions=shops.make_messy_tables(5, 200)["sales_transactions"],
    )

    def verify_sales_and_get_sources():
        sales_df = Inputs(spark, folder).sales
        assert_same_rows(sales_df, run_sql_definition(folder, "clean_sales"))
        return {Path(file).parent.name for file in sales_df.inputFiles()}

    prepare_sales(spark, folder, folder)
    assert verify_sales_and_get_sources() == {"clean_sales.parquet"}
    shops.append_input_file(folder, "sales_transactions", [shops.make_sale("A", 3)])
    assert verify_sales_and_get_sources() == {"sales_transactions.parquet"}


@pytest.mark.parametrize("kind", ["parquet", "csv", "model"])
def test_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path, kind):
    def save(path):
        if kind == "model":
            save_pipeline(PipelineModel([]), str(path))
        else:
            write_table(spark.range(1), str(path), kind)

    output_dir = tmp_path / "output"
    unrelated_file = tmp_path / "output" / "notes.txt"
    save(output_dir)
    save(output_dir)
    unrelated_file.write_text("mine")
    paths_before = set(output_dir.rglob("*"))
    for existing_path in (output_dir, unrelated_file):
        with pytest.raises(InputError, match="notes.txt"):
            save(existing_path)
    assert (
        set(output_dir.rglob("*")) == paths_before
        and unrelated_file.read_text() == "mine"
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in ResultFolder(spark).root


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
