"""Changepoint detection: segment each product's weekly demand into constant levels by penalised least squares.

Dynamic programming finds the optimal segmentation of every prefix of the series. A candidate start for the last segment
is pruned once its cost exceeds the minimum by more than one penalty, as it can never become optimal (PELT; Killick,
Fearnhead and Eckley, 2012). Each task vectorises the computation across thousands of series.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.demand import DemandHistory
from shelfcast.workers import ship_library_to_executors

MIN_SEGMENT_WEEKS = 4

# The penalty for each additional segment is this factor * max(series variance, 1) * log(series length).
PENALTY_FACTOR = 3

# Relative tolerance within which segmentation costs count as equal.
COST_TOLERANCE = 1e-9

# Approximate number of weeks, summed over all series, that a task processes per batch.
MAX_WEEKS_PER_BATCH = 50_000


def segment_demand(
    history: DemandHistory,
    min_weeks: int = MIN_SEGMENT_WEEKS,
    penalty_factor: float = PENALTY_FACTOR,
) -> DataFrame:
    """Return each product's optimal segmentation, one row per segment, with its mean and the previous segment's."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield _segment_batch(
                    batch.slice(start, batch_size), min_weeks, penalty_factor
                )

    ship_library_to_executors(history.rows.sparkSession)
    weeks = history.weeks
    batch_size = MAX_WEEKS_PER_BATCH // max(history.weeks.count, 1) + 1
    series = history.rows.select("sku_id", "units").filter(F.lit(weeks.count > 0))
    segments = series.mapInArrow(
        segment_partition,
        "sku_id string, start int, weeks int, mean double, previous double",
    )
    return segments.select(
        "sku_id",
        weeks.sunday_at(F.col("start")).alias("first_week"),
        weeks.sunday_at(F.col("start") + F.col("weeks") - 1).alias("last_week"),
        "weeks",
        F.col("mean").alias("mean_units"),
        F.col("previous").alias("previous_mean_units"),
    )


def find_segment_starts(
    series: np.ndarray, min_weeks: int, penalty_factor: float
) -> np.ndarray:
    """Return a boolean mask of the optimal segment start weeks, given a matrix with one series per row.

    The cost is the sum of squared deviations from the segment means, plus a penalty for each segment after the first.
    Ties are broken by the earliest start of the last segment, then of the second-last, and so on.
    """
    num_weeks = series.shape[1]
    variance = series.var(axis=1)
    penalty = penalty_factor * np.maximum(variance, 1) * math.log(num_weeks)
    starts = np.zeros(series.shape, bool)
    starts[:, 0] = True
    # Skip series whose total squared deviation is at most one penalty, which is common for slow-moving products.
    splittable = variance * num_weeks > penalty
    if num_weeks >= 2 * min_weeks and splittable.any():
        costs = _SegmentCosts.of(series[splittable])
        starts[splittable] = _backtrack_segment_starts(
            costs,
            _compute_entry_costs(costs, penalty[splittable], min_weeks),
            min_weeks,
        )
    return starts


@dataclass(frozen=True)
class _SegmentCosts:
    """Prefix sums of the series and of their squares, which give the cost of any segment in constant time."""

    sums: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, series: np.ndarray) -> "_SegmentCosts":
        # Centre on the rounded mean: integers near zero keep the sums exact for as long as possible.
        centred = np.pad(
            series - series.mean(axis=1, keepdims=True).round(), ((0, 0), (1, 0))
        )
        return cls(centred.cumsum(axis=1), (centred**2).cumsum(axis=1))

    def between(
        self, row: np.ndarray, start: np.ndarray, stop: np.ndarray | int
    ) -> np.ndarray:
        total = self.sums[row, stop] - self.sums[row, start]
        return (
            self.squares[row, stop]
            - self.squares[row, start]
            - total**2 / np.maximum(stop - start, 1)
        )


def _compute_entry_costs(
    costs: _SegmentCosts, penalty: np.ndarray, min_weeks: int
) -> np.ndarray:
    """Return each series' minimum cost before a segment starting at each week, or infinity where none can start."""
    num_series, num_boundaries = costs.sums.shape
    entry_costs = np.full((num_series, num_boundaries), np.inf)
    entry_costs[:, 0] = 0
    row = start = expiry = np.empty(0, np.int64)
    for stop in range(min_weeks, num_boundaries):
        feasible_rows = np.flatnonzero(np.isfinite(entry_costs[:, stop - min_weeks]))
        is_active = expiry > stop
        row = np.append(row[is_active], feasible_rows)
        start = np.append(
            start[is_active], np.full_like(feasible_rows, stop - min_weeks)
        )
        expiry = np.append(
            expiry[is_active], np.full_like(feasible_rows, num_boundaries)
        )
        candidate_costs = entry_costs[row, start] + costs.between(row, start, stop)
        min_costs = np.full(num_series, np.inf)
        np.minimum.at(min_costs, row, candidate_costs)
        entry_costs[:, stop] = min_costs + penalty
        # Defer pruning a candidate until a segment from the start that dominates it reaches the minimum length.
        np.minimum(
            expiry,
            stop + min_weeks,
            out=expiry,
            where=candidate_costs > entry_costs[row, stop],
        )
    return entry_costs


def _backtrack_segment_starts(
    costs: _SegmentCosts, entry_costs: np.ndarray, min_weeks: int
) -> np.ndarray:
    """Backtrack from the end, choosing the earliest start that keeps the total cost within tolerance of the optimum."""
    num_series = len(entry_costs)
    num_weeks = entry_costs.shape[1] - 1
    starts = np.zeros((num_series, num_weeks), bool)
    week = np.arange(num_weeks)
    row = np.arange(num_series)[:, None]
    stop = np.full((num_series, 1), num_weeks)
    slack = None
    while len(row):
        candidate_costs = np.where(
            week <= stop - min_weeks,
            entry_costs[row, week] + costs.between(row, week, stop),
            np.inf,
        )
        min_costs = candidate_costs.min(axis=1, keepdims=True)
        remaining_slack = (
            COST_TOLERANCE * np.abs(min_costs) if slack is None else slack
        ) - (candidate_costs - min_costs)
        best_start = (remaining_slack >= 0).argmax(axis=1, keepdims=True)
        starts[row, best_start] = True
        unfinished = best_start[:, 0] > 0
        row = row[unfinished]
        stop = best_start[unfinished]
        slack = np.take_along_axis(remaining_slack, best_start, axis=1)[unfinished]
    return starts


def _segment_batch(
    batch: pa.RecordBatch, min_weeks: int, penalty_factor: float
) -> pa.RecordBatch:
    series = batch["units"].flatten().to_numpy().reshape(len(batch), -1)
    start_offsets = np.flatnonzero(
        find_segment_starts(series, min_weeks, penalty_factor)
    )
    row, start = np.divmod(start_offsets, series.shape[1])
    weeks = np.diff(start_offsets, append=series.size)
    mean = np.add.reduceat(series.ravel(), start_offsets) / weeks
    return pa.record_batch(
        {
            "sku_id": batch["sku_id"].take(row),
            "start": start.astype(np.int32),
            "weeks": weeks.astype(np.int32),
            "mean": mean,
            "previous": pa.array(np.roll(mean, 1), mask=start == 0),
        }
    )
