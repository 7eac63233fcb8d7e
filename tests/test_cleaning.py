"""Tests for sales cleaning and raw line parsing. The corrupted values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shelfcast.errors import InputError
from shelfcast.operators import cleaning, lines
from shelfcast.sources.schemas import FILE_LINES, SALES
from tests.shops import HEADER, create_df, make_sale

RAW_SALES_SCHEMA = (
    "sold_at string, total_value string, quantity string, promo_id string"
)


def create_file_lines_df(spark, *raw_lines):
    return create_df(
        spark,
        FILE_LINES,
        [
            ("a.csv", line_no, line)
            for line_no, line in enumerate([HEADER, *raw_lines], start=1)
        ],
    )


def test_deduplicates_before_filling_null_promo_id(spark):
    raw_df = create_df(
        spark,
        SALES,
        [
            make_sale("A", 0),
            make_sale("A", 0),
            make_sale("A", 0, promo_id="NO_PROMO"),
            make_sale("A", 0, -1),
        ],
    )
    cleaned_rows = cleaning.clean_sales(raw_df).collect()
    assert sorted((row.quantity, row.promo_id) for row in cleaned_rows) == [
        (units, "NO_PROMO") for units in (-1, 1, 1)
    ]


def test_parses_dates_before_deduplicating(spark):
    raw_df = create_df(
        spark,
        RAW_SALES_SCHEMA,
        [("2024-01-05", "1", "1"), ("2024-01-05 00:00:00", "1", "1"), (None, "1", "1")],
    )
    assert {row.sold_at for row in cleaning.clean_sales(raw_df).collect()} == {
        datetime(2024, 1, 5),
        None,
    }
    assert cleaning.clean_sales(raw_df).count() == 2


def test_strict_cleaning_raises_on_invalid_date(spark):
    with pytest.raises(PySparkException, match="Cannot read sold_at .*2024-13-45"):
        cleaning.clean_sales(
            create_df(spark, RAW_SALES_SCHEMA, [("2024-13-45", "1", "1")])
        ).collect()


def test_lenient_cleaning_drops_only_rows_with_invalid_date_or_value(spark):
    valid_rows = [("2024-01-05", "2.50", "abc")] * 2
    invalid_rows = [
        ("2024-13-45", "1", "1"),
        ("2024-01-05", "abc", "1"),
        ("2024-01-05", "NaN", "1"),
    ]
    cleaned_rows = cleaning.usable_sales(
        create_df(spark, RAW_SALES_SCHEMA, valid_rows + invalid_rows)
    ).collect()
    assert [row[:3] for row in cleaned_rows] == [
        (datetime(2024, 1, 5), Decimal("2.50"), None)
    ] * 2


def test_require_unique_reports_duplicate_key(spark):
    with pytest.raises(
        InputError, match="sku_master lists a sku_id more than once, for example 'B'"
    ):
        cleaning.require_unique(
            create_df(spark, "sku_id string", [("A",), ("B",), ("B",)]),
            "sku_id",
            "sku_master",
        )


def test_parses_quoted_and_padded_fields(spark):
    raw_line = '2021-01-05T10:00:00, 7 ,"S,1"," P""1 ",NA, 2.0 ,+1.5,-1.005,"",0'
    parsed_row = lines.parse_lines(create_file_lines_df(spark, raw_line)).first()
    expected_fields = (
        datetime(2021, 1, 5, 10),
        7,
        "S,1",
        ' P"1 ',
        None,
        2,
        1.5,
        Decimal("-1.01"),
        None,
        0,
        None,
    )
    assert (parsed_row[3:-1], parsed_row.fault) == (expected_fields, None)


def test_reports_first_matching_parse_error(spark):
    expected_errors = {
        "2020-02-29": None,
        ",,,,,,,,,,": None,
        ",,,,,,,,,,,": "bad_record",
        '2021-02-29,x,S"1': "bad_record",
        "2021-02-29,x": "bad_date",
        "2021-01-05 10:00": "bad_date",
        HEADER: "bad_date",
        "2021-01-05,1.5": "bad_number",
        "2021-01-05,1,,,,1,.5": "bad_number",
        "2021-01-05,1,,,,1,1,inf": "bad_number",
    }
    parsed_rows = lines.parse_lines(
        create_file_lines_df(spark, "", *expected_errors)
    ).collect()
    assert {row.raw_line: row.fault for row in parsed_rows} == expected_errors


def test_lenient_parsing_accepts_fractional_and_invalid_quantities(spark):
    raw_lines = [
        "2021-01-05,x,,,,0.5,,3",
        "2021-01-05,1,,,,abc,,3",
        "2021-01-05,1,,,,1,,NaN",
        "2024-13-45,1,,,,1,,3",
    ]
    parsed_rows = lines.parse_lines_leniently(
        create_file_lines_df(spark, *raw_lines)
    ).collect()
    assert {row.line_no: row.quantity for row in parsed_rows} == {2: 0.5, 3: None}
