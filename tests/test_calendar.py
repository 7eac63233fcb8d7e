"""Tests for the trading calendar."""

from datetime import date, datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.calendar import DayRange, WeekRange, week_ending
from shelfcast.operators.enrichment import with_calendar
from tests.shops import create_df

DAYS = st.dates(date(1900, 1, 1), date(2100, 1, 1))


def test_calendar_columns_use_weeks_ending_on_sunday(spark):
    expected = {
        datetime(2024, 1, 7, 23, 59, 59): (date(2024, 1, 7), 2024, 1, 1, "Sunday"),
        datetime(2024, 1, 8): (date(2024, 1, 14), 2024, 1, 2, "Monday"),
        datetime(2024, 1, 30, 12): (date(2024, 2, 4), 2024, 1, 5, "Tuesday"),
        datetime(2023, 1, 1): (date(2023, 1, 1), 2023, 1, 52, "Sunday"),
        datetime(2020, 12, 31): (date(2021, 1, 3), 2020, 12, 53, "Thursday"),
        None: (None,) * 5,
    }
    sales = create_df(
        spark, "sold_at timestamp_ntz", [(timestamp,) for timestamp in expected]
    )
    rows = with_calendar(
        sales.withColumn("sunday", week_ending(F.col("sold_at")))
    ).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_week_range_spans_first_monday_through_last_sunday(spark):
    weeks = WeekRange(date(2024, 1, 7), 2)
    sold_at = F.col("sold_at")
    expected = {
        datetime(2023, 12, 31, 23, 59, 59, 999_999): (False, -1),
        datetime(2024, 1, 1): (True, 0),
        datetime(2024, 1, 14, 23, 59, 59, 999_999): (True, 1),
        datetime(2024, 1, 15): (False, 2),
    }
    sales = create_df(
        spark, "sold_at timestamp_ntz", [(timestamp,) for timestamp in expected]
    )
    rows = sales.select(
        sold_at, weeks.contains(sold_at), weeks.index_of(sold_at)
    ).collect()
    assert {row[0]: row[1:] for row in rows} == expected


@given(DAYS, st.integers(0, 60))
def test_covering_returns_exactly_the_weeks_of_a_day_range(start_date, num_days):
    days = DayRange(start_date, num_days)
    assert list(WeekRange.covering(days)) == sorted(
        {day + timedelta(days=6 - day.weekday()) for day in days}
    )


@given(st.integers(0, 20), st.integers(0, 20))
def test_drop_last_and_tail_partition_the_week_range(num_weeks, tail_size):
    weeks = WeekRange(date(2024, 1, 7), num_weeks)
    assert [*weeks.drop_last(tail_size), *weeks.tail(tail_size)] == list(weeks)
    assert list(weeks.drop_last(tail_size).union(weeks.tail(tail_size))) == list(weeks)
