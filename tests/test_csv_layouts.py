"""Tests for reading CSV files written or edited by other tools. All data, including malformed files, is synthetic."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.config import HEALTHY, REORDER
from shelfcast.errors import InputError
from shelfcast.plans.dashboard import Dashboard
from shelfcast.plans.ingest import load_drifting_files
from shelfcast.sources.extracts import read_csv_extract
from shelfcast.sources.schemas import LONG, TEXT, build_schema
from shelfcast.sources.tables import ResultFolder, read_table

NOTES_SCHEMA = build_schema(id=LONG, note=TEXT, more=TEXT)


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def random_notes(rng, count):
    def random_text():
        return (
            "".join(
                rng.choices(
                    ['"', '"', ",", "\r", "\n", "\r\n", " ", "é", "x"],
                    k=rng.randrange(7),
                )
            )
            or None
        )

    rows = [
        {"id": row_id, "note": random_text(), "more": random_text()}
        for row_id in range(count)
    ]
    return [
        *rows,
        {"id": count, "note": 'over "several",\nsplits\r' * 100, "more": None},
    ]


def to_csv_bytes(rng, rows, columns, line_endings, bare_quotes):
    def format_field(value):
        text = "" if value is None else str(value)
        needs_quoting = set(text) & set(",\r\n") or (
            text.startswith('"') if bare_quotes else '"' in text
        )
        return '"' + text.replace('"', '""') + '"' if needs_quoting else text

    records = [
        columns,
        *(
            [format_field(row[name]) for name in columns]
            for row in rng.sample(rows, len(rows))
        ),
    ]
    return "".join(
        ",".join(record) + rng.choice(line_endings) for record in records
    ).encode()


def test_reads_mixed_layouts_line_endings_and_bare_quotes_across_splits(
    small_splits, tmp_path
):
    rng = random.Random(1)
    input_dir = tmp_path / "an extract"
    rows = random_notes(rng, 250)
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(
        to_csv_bytes(rng, rows, ["id", "note", "more"], ["\n"], False)
    )
    (input_dir / "b.csv").write_bytes(
        to_csv_bytes(rng, rows, ["more", "id", "note"], ["\r"], True)
    )
    (input_dir / "c.csv").write_bytes(
        to_csv_bytes(
            rng, rows, ["note", "id", "more"], ["\r", "\n", "\r\n", "\n\n"], True
        )
    )
    (input_dir / "d.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes(rng, rows, ["note", "more", "id"], ["\r"], True))
    )
    loaded_df = load_drifting_files(small_splits, str(input_dir), schema=NOTES_SCHEMA)
    assert Counter(map(tuple, loaded_df.collect())) == Counter(
        [tuple(row.values()) for row in rows] * 4
    )


def test_schema_drift_nulls_missing_columns_keeps_new_columns_and_overwrites_on_rerun(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "2020.csv").write_text('sku_id,sku_name,brand\nA,12" pan,NA\n')
    load_drifting_files(spark, str(input_dir), output_dir)
    (input_dir / "2021.csv").write_text(
        "Brand,unit_price,sku_id,old.code\nAcme,2.5,B,007\n"
    )
    load_drifting_files(spark, str(input_dir), output_dir)
    (input_dir / "2022.csv").write_text("code,sku_name\nC,pot\n")
    with pytest.raises(InputError, match="2022.csv lacks required columns: sku_id"):
        load_drifting_files(spark, str(input_dir), output_dir)

    stored_rows = (
        spark.read.parquet(f"{output_dir}/sku_master.parquet")
        .orderBy("sku_id")
        .collect()
    )
    assert [
        {name: value for name, value in row.asDict().items() if value}
        for row in stored_rows
    ] == [
        {"sku_id": "A", "sku_name": '12" pan'},
        {"sku_id": "B", "unit_price": 2.5, "Brand_7": "Acme", "old.code": "007"},
    ]


def test_bare_quote_raises_unless_allowed(spark, tmp_path):
    (tmp_path / "menu.csv").write_text('id,note,more\n1,12" pizza,\n')
    with pytest.raises(PySparkException, match="menu.csv: broken_quoting"):
        read_csv_extract(spark, str(tmp_path), NOTES_SCHEMA).collect()
    assert read_csv_extract(
        spark, str(tmp_path), NOTES_SCHEMA, bare_quotes=True
    ).collect() == [(1, '12" pizza', None)]


@pytest.mark.parametrize(
    "header_end, row_end",
    [("\n", "\r\n"), ("\r\n", "\n")],
    ids=["crlf_rows", "lf_rows"],
)
def test_reads_saved_risk_scores_with_mixed_line_endings(
    spark, tmp_path, header_end, row_end
):
    records = [f'A,"",2.0,{REORDER}', f"B,NA,NA,{REORDER}", f"C,,3,{HEALTHY}"]
    csv_text = f"sku_id,sku_name,stock_on_hand,action{header_end}" + "".join(
        record + row_end for record in records
    )
    (tmp_path / "risk_scores.csv").write_bytes(csv_text.encode())
    risk_df = Dashboard(ResultFolder(spark, str(tmp_path))).risk()
    assert risk_df.collect() == [
        ("A", 2, "", REORDER),
        ("B", None, "NA", REORDER),
        ("C", 3, None, HEALTHY),
    ]


def test_large_csv_is_read_in_multiple_partitions(small_splits, tmp_path):
    rng = random.Random(2)
    rows = random_notes(rng, 300)
    (tmp_path / "notes.csv").write_bytes(
        to_csv_bytes(rng, rows, NOTES_SCHEMA.names, ["\n", "\r\n"], False)
    )
    loaded_df = read_table(
        small_splits, str(tmp_path / "notes.csv"), NOTES_SCHEMA, "csv"
    )
    rows_with_partition_id = loaded_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert Counter(row[:3] for row in rows_with_partition_id) == Counter(
        tuple(row.values()) for row in rows
    )
    assert len({row.task for row in rows_with_partition_id}) > 3


def test_read_table_raises_on_unparseable_value(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,note,more\nseven,a,b\n")
    with pytest.raises(PySparkException, match="Cannot read id as bigint: seven"):
        read_table(spark, str(tmp_path), NOTES_SCHEMA, "csv").collect()
