"""Bin packing over a histogram of item lengths, minimizing the number of bins.

A *configuration* is a multiset of lengths that fits in one bin. The configuration linear program
(Gilmore and Gomory, 1961) chooses how often to use each configuration to cover the demand for every
length. It is solved with multiplicative weights (Garg and Könemann, 1998): each length has a
price, a knapsack solver finds the highest-value configuration, a fractional amount of it is added
to the solution, and the prices of its lengths decay. Runtime depends on the bin capacity, not on
the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from math import exp
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]


class DecaySchedule(NamedTuple):
    """Price decay parameters for the multiplicative weights solver.

    Covering the full demand for a length divides its price by ``exp(decay)``. Each update covers at
    most a ``step`` fraction of that demand. The knapsack table is rebuilt once the best value has
    dropped by a ``staleness`` fraction.
    """

    decay: float
    step: float
    staleness: float


# Slow decay works well when the lengths can fill every bin. The steeper schedules are tried only
# while the relative gap to the lower bound exceeds GAP_TOLERANCE.
DECAY_SCHEDULES = (
    DecaySchedule(0.1, 0.05, 0.01),
    DecaySchedule(2, 0.05, 0.1),
    DecaySchedule(20, 0.01, 0.2),
)
GAP_TOLERANCE = 0.003
# Initial prices are slightly superlinear in length, which reserves short items for filling gaps.
PRICE_EXPONENT = 1.02
NUM_ROUNDS = 3
ROUNDING_FRACTION = 0.8


def plan_bins(counts: np.ndarray) -> Counter[Configuration]:
    """Return the bin count per configuration, packing exactly ``counts[n]`` items of length n.

    The bin capacity is ``len(counts) - 1``. Each iteration solves the LP relaxation for the
    remaining items and rounds most of the solution. The partial plan from each iteration is
    completed with best-fit decreasing, and the candidate with the fewest bins is returned.
    """
    plan = Counter()
    remaining = counts.copy()
    candidate_plans = []
    while remaining.any() and len(candidate_plans) < NUM_ROUNDS:
        plan += _round_solution(solve_lp_relaxation(remaining), remaining)
        candidate_plans.append(best_fit_decreasing(plan, remaining))
    return min(reversed(candidate_plans), key=Counter.total, default=plan)


def solve_lp_relaxation(counts: np.ndarray) -> Counter[Configuration]:
    """Return fractional bin counts per configuration that cover the demand for every length."""
    lower_bound = counts @ np.arange(len(counts)) / (len(counts) - 1)
    solutions = []
    for schedule in DECAY_SCHEDULES:
        solutions.append(_multiplicative_weights(counts, *schedule))
        if solutions[-1].total() <= (1 + GAP_TOLERANCE) * lower_bound + 1:
            break
    return min(solutions, key=Counter.total)


def _multiplicative_weights(
    counts: np.ndarray, decay: float, step: float, staleness: float
) -> Counter[Configuration]:
    prices = np.where(counts > 0, np.arange(len(counts)) ** PRICE_EXPONENT, -np.inf)
    demand = counts.tolist()
    remaining = counts.tolist()
    solution = Counter()
    while prices.max() > 0:
        dp_table = knapsack_values(prices)
        value = dp_table[-1]
        rebuild_threshold = (1 - staleness) * dp_table[-1]
        while value > rebuild_threshold and (
            configuration := _backtrack_configuration(prices, dp_table)
        ):
            value = sum(prices[length] for length in configuration)
            length_counts = Counter(configuration).items()
            increment = min(
                min(step * demand[n], remaining[n]) / count
                for n, count in length_counts
            )
            solution[configuration] += increment
            for length, count in length_counts:
                remaining[length] -= increment * count
                prices[length] *= exp(-decay * increment * count / demand[length])
                if remaining[length] <= 1e-9 * demand[length]:
                    prices[length] = -np.inf
    return solution


def knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Return the unbounded knapsack DP table: the maximum total price for each capacity."""
    dp_table = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        dp_table[capacity] = max(
            dp_table[capacity - 1],
            (prices[1 : capacity + 1] + dp_table[capacity - 1 :: -1]).max(),
        )
    return dp_table


def _backtrack_configuration(prices: np.ndarray, dp_table: np.ndarray) -> Configuration:
    """Backtrack a high-value configuration, refreshing the visited DP table entries in place."""
    capacity, lengths = len(dp_table) - 1, []
    while capacity:
        values = prices[1 : capacity + 1] + dp_table[capacity - 1 :: -1]
        length = int(values.argmax()) + 1
        dp_table[capacity] = max(values[length - 1], 0)
        if not dp_table[capacity]:
            break
        lengths.append(length)
        capacity -= length
    return tuple(sorted(lengths, reverse=True))


def _round_solution(
    solution: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Round most of ``solution`` to whole bins, subtracting their items from ``remaining`` in place.

    Fractional remainders carry over to the next configuration with similar items. Configurations
    with below-average fill are skipped, and the fraction held back leaves short items to fill them.
    """
    plan, carry = Counter(), 0.0
    mean_fill = (
        sum(sum(items) * num_bins for items, num_bins in solution.items())
        / solution.total()
    )
    for configuration in sorted(solution, reverse=True):
        if sum(configuration) >= round(mean_fill):
            target_bins, carry = divmod(
                carry + ROUNDING_FRACTION * solution[configuration], 1
            )
            length_counts = Counter(configuration).items()
            plan[configuration] = int(
                min(target_bins, *(remaining[n] // count for n, count in length_counts))
            )
            for length, count in length_counts:
                remaining[length] -= plan[configuration] * count
    return plan


def best_fit_decreasing(
    plan: Counter[Configuration], counts: np.ndarray
) -> Counter[Configuration]:
    """Return ``plan`` plus the items in ``counts``, placed longest first in the fullest bin that fits."""
    capacity = len(counts) - 1
    bin_groups = sorted(
        (capacity - sum(items), items, num_bins) for items, num_bins in plan.items()
    )
    bin_groups.append((capacity, (), int(counts.sum())))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, items, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            remaining -= num_filled * items_per_bin
            insort(
                bin_groups,
                (
                    free_space - items_per_bin * length,
                    items + (length,) * items_per_bin,
                    num_filled,
                ),
            )
            if num_filled < num_bins:
                insort(bin_groups, (free_space, items, num_bins - num_filled))
    final_plan = Counter()
    for _, items, num_bins in bin_groups:
        final_plan[items] += num_bins
    del final_plan[()]
    return final_plan
