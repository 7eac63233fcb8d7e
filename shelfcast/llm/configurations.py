"""Bin packing over a length histogram by solving and rounding the configuration linear program (LP).

A *configuration* specifies how many items of each length are packed into one sequence. The LP minimizes the fractional
number of sequences that cover the histogram. There are too many configurations to enumerate, so it is solved by
multiplicative weights (Garg and Könemann, 1998): each length has a dual price, a knapsack solver finds the
highest-value configurations, and using one lowers its lengths' prices according to the fraction of demand it covers.

Any price vector also gives a lower bound: the total value of the demand divided by the maximum value of one sequence.
The solver stops once its solution is close enough to that bound. Runtime depends on the number of distinct lengths,
not on the number of items.
"""

import logging
import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# (length, item count) pairs.
Configuration = tuple[tuple[int, int], ...]

# The solver stops once its solution is provably within this relative gap, or one sequence, of the optimum.
OPTIMALITY_GAP = 0.001

# Step size for the next covering pass, as a multiple of the remaining gap.
STEP_PER_GAP = 2
INITIAL_PARTS = 2

# Initial prices are slightly superlinear in length because long items are harder to pack.
INITIAL_EXPONENT = 1.05

# Do not start another pass with more parts than this across all lengths, as it would take over a minute.
MAX_PARTS = 2**18

_EPSILON = 1e-12

_log = logging.getLogger(__name__)


class Solution(NamedTuple):
    """Fractional ``sequences`` that cover the demand exactly, and a lower bound on any packing's sequence count."""

    sequences: Counter[Configuration]
    lower_bound: float

    def is_within(self, gap: float) -> bool:
        """Return whether the solution is within the relative ``gap``, or one sequence, of the lower bound."""
        return self.sequences.total() - self.lower_bound <= max(
            gap * self.lower_bound, 1
        )


def plan_sequences(
    demand: np.ndarray, gap: float = OPTIMALITY_GAP
) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly ``demand[length]`` items of each length.

    The capacity is the last index of ``demand``. The fractional solution is rounded down, then its largest remainders
    are rounded up if that saves sequences; best-fit packs the remaining items. If the solver does not converge to
    ``gap``, the lower bound it reached is logged, and the plan is guaranteed to be no worse than best-fit alone.
    """
    solution = solve_fractional(demand, gap)
    floor_plan, remaining = round_down(solution.sequences, demand)
    plan = min(
        best_fit(*round_up(solution.sequences, floor_plan, remaining)),
        best_fit(floor_plan, remaining),
        key=Counter.total,
    )
    if not solution.is_within(gap):
        plan = min(plan, best_fit(Counter(), demand.tolist()), key=Counter.total)
        _log.warning(
            "Packed into %d sequences; at least %d are needed.",
            plan.total(),
            solution.lower_bound,
        )
    return plan


def solve_fractional(demand: np.ndarray, gap: float = OPTIMALITY_GAP) -> Solution:
    """Solve the LP by repeating covering passes until the best solution is within ``gap`` of the best lower bound.

    Each pass is warm-started from the previous pass's mean prices and uses twice as many parts, up to ``MAX_PARTS``.
    """
    lengths = np.arange(len(demand))
    prices = np.where(demand > 0, lengths**INITIAL_EXPONENT, 0)
    parts = INITIAL_PARTS
    step = STEP_PER_GAP * gap
    best_plan = None
    lower_bound = demand @ (lengths / lengths[-1])
    while True:
        candidate, prices = _cover_demand(demand, prices, parts, step)
        best_plan = (
            candidate.sequences
            if best_plan is None
            else min(best_plan, candidate.sequences, key=Counter.total)
        )
        lower_bound = max(lower_bound, candidate.lower_bound)
        parts = 2 * parts
        solution = Solution(best_plan, lower_bound)
        if solution.is_within(gap) or parts * np.count_nonzero(demand) > MAX_PARTS:
            return solution
        step = STEP_PER_GAP * (best_plan.total() / lower_bound - 1)


def _cover_demand(
    demand: np.ndarray, initial_prices: np.ndarray, parts: int, step: float
) -> tuple[Solution, np.ndarray]:
    """Run one covering pass and return its solution and each length's mean price, normalized by sequence value.

    Each update covers at most ``1 / parts`` of a length's demand. Covering one such part multiplies that length's
    price by ``exp(-step)``, so under-covered lengths become relatively more expensive.
    """
    prices = initial_prices.copy()
    mean_prices = np.zeros(len(demand))
    required = demand.tolist()
    remaining = demand.tolist()
    sequences, lower_bound = Counter(), 0.0
    while prices.any():
        prices /= prices.max()
        knapsack = Knapsack(prices)
        lower_bound = max(lower_bound, demand @ prices / knapsack.best[-1])
        for config, value in knapsack.nearly_best(math.exp(-step / 2)):
            n_sequences = min(
                min(remaining[length], required[length] / parts) / count
                for length, count in config
            )
            sequences[config] += n_sequences
            for length, count in config:
                covered_fraction = n_sequences * count / required[length]
                mean_prices[length] += covered_fraction * prices[length] / value
                remaining[length] -= n_sequences * count
                has_demand = remaining[length] > _EPSILON * required[length]
                prices[length] = (
                    max(
                        prices[length] * math.exp(-step * parts * covered_fraction),
                        _EPSILON,
                    )
                    * has_demand
                )
    if mean_prices.any():
        lower_bound = max(
            lower_bound, demand @ mean_prices / Knapsack(mean_prices).best[-1]
        )
    return Solution(sequences, lower_bound), mean_prices


class Knapsack:
    """Unbounded knapsack solver using dynamic programming. ``best`` holds the maximum value for each capacity.

    Lengths priced at 0 are excluded. If the caller lowers the prices afterwards, the table entries become upper bounds.
    """

    def __init__(self, prices: np.ndarray):
        self.prices = prices
        self.best = np.zeros(len(prices))
        # Skip dominated lengths, where shorter items reach at least the same value in the same capacity.
        while length := int((prices > self.best).argmax()):
            value = prices[length]
            while length < len(prices):
                np.maximum(
                    self.best[length:],
                    self.best[:-length] + value,
                    out=self.best[length:],
                )
                length, value = 2 * length, 2 * value

    def fill(self, capacity: int) -> list[int]:
        """Return the item lengths to pack into ``capacity``. The result is optimal if no price has decreased."""
        lengths = []
        while (
            self.best[capacity]
            and (candidate_prices := self.prices[capacity:0:-1]).any()
        ):
            remaining_capacity = int(
                (
                    (candidate_prices + self.best[:capacity]) * (candidate_prices > 0)
                ).argmax()
            )
            lengths.append(capacity - remaining_capacity)
            capacity = remaining_capacity
        return lengths

    def nearly_best(self, share: float) -> Iterator[tuple[Configuration, float]]:
        """Yield (configuration, value) pairs that still reach ``share`` of the table's optimum as prices decrease.

        This reuses one table for many configurations, deriving from it the best one that contains each length.
        """
        capacity = len(self.best) - 1
        min_value = self.best[-1] * share * (1 - _EPSILON)
        for length in np.flatnonzero(
            (self.prices > 0) & (self.prices + self.best[::-1] >= min_value)
        )[::-1].tolist():
            while (
                self.prices[length]
                and self.prices[length] + self.best[capacity - length] >= min_value
            ):
                lengths = [length, *self.fill(capacity - length)]
                if (value := self.prices[lengths].sum()) < min_value:
                    break
                yield tuple(sorted(Counter(lengths).items(), reverse=True)), value


def round_down(
    solution: Counter[Configuration], demand: np.ndarray
) -> tuple[Counter[Configuration], list[int]]:
    """Round a fractional solution down and return the integer plan and the remaining demand."""
    plan, remaining = Counter(), demand.tolist()
    for config, n_sequences in solution.items():
        plan[config] = min(
            int(round(n_sequences, 6)),
            *(remaining[length] // count for length, count in config),
        )
        for length, count in config:
            remaining[length] -= plan[config] * count
    return +plan, remaining


def round_up(
    solution: Counter[Configuration], whole: Counter[Configuration], left: list[int]
) -> tuple[Counter[Configuration], list[int]]:
    """Round up the remainders from :func:`round_down`, largest first, wherever enough demand remains."""
    plan, left = whole.copy(), list(left)
    for config, _ in (solution - whole).most_common():
        if all(left[length] >= count for length, count in config):
            plan[config] += 1
            for length, count in config:
                left[length] -= count
    return plan, left


def best_fit(plan: Counter[Configuration], left: list[int]) -> Counter[Configuration]:
    """Pack the remaining items into the plan using best-fit decreasing, adding new sequences as needed."""
    capacity = len(left) - 1
    bins = sorted(
        (capacity - filled(config), config, n_sequences)
        for config, n_sequences in plan.items()
    )
    bins.append((capacity, (), sum(left)))
    for length in range(capacity, 0, -1):
        n_pending = left[length]
        while n_pending:
            free_space, config, n_sequences = bins.pop(bisect_left(bins, (length,)))
            items_per_sequence = min(free_space // length, n_pending)
            n_updated = min(n_sequences, n_pending // items_per_sequence)
            insort(
                bins,
                (
                    free_space - items_per_sequence * length,
                    (*config, (length, items_per_sequence)),
                    n_updated,
                ),
            )
            if n_updated < n_sequences:
                insort(bins, (free_space, config, n_sequences - n_updated))
            n_pending -= n_updated * items_per_sequence
    packed = Counter()
    for _, config, n_sequences in bins:
        packed[config] += n_sequences if config else 0
    return +packed


def filled(config: Configuration) -> int:
    """Return the number of tokens in a sequence with this configuration."""
    return sum(length * count for length, count in config)
