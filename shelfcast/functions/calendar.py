"""Trading calendar helpers. Weeks run Monday through Sunday and are identified by their week-ending Sunday."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the Python process's time zone."""
    return F.lit(day.isoformat()).cast("date")


def week_ending(moment: Column) -> Column:
    """Return the Sunday on or after a date or timestamp."""
    return F.next_day(F.date_sub(moment.cast("date"), 1), "SUN")


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(moment.cast("date"), "month")


def month_label(moment: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.date_format(moment.cast("date"), "yyyy-MM")


def weekday_name(moment: Column) -> Column:
    """Return the full English weekday name, such as ``Monday``."""
    return F.date_format(moment.cast("date"), "EEEE")


def in_date_range(moment: Column, first: date, last: date) -> Column:
    """Check whether a timestamp's date is in ``[first, last]``, in a form that allows Parquet predicate pushdown."""
    lower_bound = date_literal(first).cast("timestamp_ntz")
    upper_bound = F.date_add(date_literal(last), 1).cast("timestamp_ntz")
    return (moment >= lower_bound) & (moment < upper_bound)


@dataclass(frozen=True)
class DayRange:
    """A range of ``count`` consecutive days starting at ``first``. Empty by default."""

    first: date = date(1970, 1, 1)
    count: int = 0

    @classmethod
    def between(cls, first: date | None, last: date | None) -> DayRange:
        """Return the inclusive range from ``first`` to ``last``, or an empty range if either is None."""
        return cls(first, (last - first).days + 1) if first and last else cls()

    @property
    def last(self) -> date:
        """The last day in the range."""
        return self.first + timedelta(days=self.count - 1)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(self.count))

    def month_starts(self) -> Column:
        """Return an array with the first day of each month that overlaps the range."""
        if not self.count:
            return F.array().cast("array<date>")
        first_month, last_month = (
            date_literal(day.replace(day=1)) for day in (self.first, self.last)
        )
        return F.sequence(first_month, last_month, F.expr("interval 1 month"))


@dataclass(frozen=True)
class WeekRange:
    """A range of ``count`` consecutive trading weeks, where week 0 ends on the Sunday ``first``. Empty by default."""

    first: date = date(1970, 1, 4)
    count: int = 0

    @classmethod
    def covering(cls, days: DayRange) -> WeekRange:
        """Return the weeks that overlap ``days``, including partial weeks."""
        if not days.count:
            return cls()
        first_sunday = days.first + timedelta(days=6 - days.first.weekday())
        return cls(first_sunday, (days.first.weekday() + days.count - 1) // 7 + 1)

    @property
    def last(self) -> date:
        """The week-ending date of the last week."""
        return self.sunday(self.count - 1)

    def __iter__(self) -> Iterator[date]:
        return (self.sunday(index) for index in range(self.count))

    def sunday(self, index: int) -> date:
        """Return the week-ending date for ``index``, which may be outside the range."""
        return self.first + timedelta(weeks=index)

    def position(self, week_end_date: date) -> int:
        """Return the index of the week ending on ``week_end_date``."""
        return (week_end_date - self.first).days // 7

    def tail(self, n_weeks: int) -> WeekRange:
        """Return the last ``n_weeks`` weeks, or the whole range if it is shorter."""
        return self.drop_first(max(self.count - n_weeks, 0))

    def drop_first(self, n_weeks: int) -> WeekRange:
        """Return the range without its first ``n_weeks`` weeks."""
        return WeekRange(self.sunday(n_weeks), max(self.count - n_weeks, 0))

    def drop_last(self, n_weeks: int) -> WeekRange:
        """Return the range without its last ``n_weeks`` weeks."""
        return WeekRange(self.first, max(self.count - n_weeks, 0))

    def extend(self, n_weeks: int) -> WeekRange:
        """Return the range with ``n_weeks`` weeks appended. An empty range has no end date, so it stays empty."""
        return WeekRange(self.first, self.count + n_weeks if self.count else 0)

    def union(self, other: WeekRange) -> WeekRange:
        """Return the smallest range that covers both ranges."""
        bounds = [
            sunday
            for span in (self, other)
            if span.count
            for sunday in (span.first, span.last)
        ]
        return WeekRange.covering(
            DayRange.between(min(bounds, default=None), max(bounds, default=None))
        )

    def contains(self, moment: Column) -> Column:
        """Check whether a date or timestamp falls within the range."""
        return in_date_range(moment, self.first - timedelta(days=6), self.last)

    def index_of(self, moment: Column) -> Column:
        """Return the week index of a date or timestamp."""
        return F.floor(
            (F.datediff(moment.cast("date"), date_literal(self.first)) + 6) / 7
        ).cast("int")

    def sunday_at(self, index: Column) -> Column:
        """Return the week-ending date for a column of week indexes."""
        return F.date_add(date_literal(self.first), index * 7)

    def indexes(self, span: WeekRange | None = None) -> Column:
        """Return an array of the week indexes of ``span`` (default: all weeks), relative to this range."""
        span = span or self
        if not span.count:
            return F.array().cast("array<int>")
        return F.sequence(
            F.lit(self.position(span.first)), F.lit(self.position(span.last))
        )
