"""Solve the bin packing configuration linear program (LP) from a histogram of item lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use each one to
cover all items with the fewest sequences. Its size depends only on the sequence length, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]
Cover = dict[Configuration, float]

# Maximum fraction of each length's demand covered in one step.
_STEP_SIZE = 0.5
# Exponential decay applied to a length's weight over the course of covering its full demand.
_LEARNING_RATE = 0.05
_MAX_PASSES = 8
_CONVERGENCE_TOLERANCE = 1e-4
_COVERAGE_TOLERANCE = 1e-6


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences to pack with each configuration.

    ``histogram[n]`` is the number of items of length n. The last index is the sequence capacity.
    """
    return round_cover(solve_fractional_cover(histogram), histogram)


def solve_fractional_cover(histogram: np.ndarray) -> Cover:
    """Approximately solve the LP using the multiplicative weights method.

    Each length's weight starts as its fraction of the sequence capacity. After each covering pass, lengths assigned
    to low-weight configurations are upweighted so that the next pass prioritizes them. Iteration stops early once
    the sequence count is within tolerance of the lower bound, meaning almost no capacity is wasted.
    """
    demand = histogram.astype(float)
    weights = np.linspace(0, 1, len(histogram))
    lower_bound = np.ceil(demand @ weights)
    covers = []
    for _ in range(_MAX_PASSES):
        covers.append(_run_covering_pass(demand, weights))
        if sum(covers[-1].values()) <= (1 + _CONVERGENCE_TOLERANCE) * lower_bound:
            break
        costs = np.zeros(len(demand))
        for configuration, amount in covers[-1].items():
            np.add.at(
                costs, list(configuration), amount / weights[list(configuration)].sum()
            )
        weights = weights * np.sqrt(costs / np.maximum(demand, 1))
    return min(covers, key=lambda cover: sum(cover.values()))


def _run_covering_pass(demand: np.ndarray, weights: np.ndarray) -> Cover:
    """Cover the demand by repeatedly solving a knapsack pricing problem and using the highest-weight configurations.

    Weights decay as demand is covered, which gives higher priority to lengths with less coverage.
    """
    uncovered, cover = demand.copy(), {}
    while (has_demand := uncovered > _COVERAGE_TOLERANCE).any():
        step_limits = np.where(
            has_demand, np.minimum(uncovered, np.maximum(_STEP_SIZE * demand, 1)), 0
        )
        remaining = step_limits.tolist()
        for configuration in _find_best_configurations(
            np.where(has_demand, weights, 0), tolerance=_STEP_SIZE * _LEARNING_RATE
        ):
            amount = min(
                remaining[length] / configuration.count(length)
                for length in set(configuration)
            )
            if amount > 0:
                cover[configuration] = cover.get(configuration, 0) + amount
                for length in configuration:
                    remaining[length] -= amount
        covered = step_limits - remaining
        uncovered -= covered
        weights = weights * np.exp(-_LEARNING_RATE * covered / np.maximum(demand, 1))
    return cover


def solve_knapsack(values: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack problem for every capacity up to the maximum.

    Return the optimal value for each capacity and one item length from its solution, or 0 if there is none.
    """
    max_capacity = len(values) - 1
    best_reversed = np.zeros(max_capacity + 1)
    choices = [0] * (max_capacity + 1)
    masked_values = np.where(values > 0, values, -np.inf)
    masked_values[0] = 0
    for capacity in range(1, max_capacity + 1):
        totals = (
            masked_values[: capacity + 1] + best_reversed[max_capacity - capacity :]
        )
        choices[capacity] = choice = int(totals.argmax())
        best_reversed[max_capacity - capacity] = totals[choice]
    return best_reversed[::-1], choices


def _find_best_configurations(
    values: np.ndarray, tolerance: float
) -> list[Configuration]:
    """Return the best configuration containing each length, if it is within ``tolerance`` of the overall optimum."""
    best_values, choices = solve_knapsack(values)
    best_by_length = np.where(values > 0, values + best_values[::-1], 0)
    configurations = []
    for length in np.argsort(-best_by_length, kind="stable")[
        : (best_by_length >= (1 - tolerance) * best_values[-1]).sum()
    ].tolist():
        lengths = [length]
        free_space = len(values) - 1 - length
        while choices[free_space]:
            lengths.append(choices[free_space])
            free_space -= choices[free_space]
        configurations.append(tuple(sorted(lengths, reverse=True)))
    return configurations


def round_cover(cover: Cover, histogram: np.ndarray) -> Counter[Configuration]:
    """Round configuration counts down, then pack the remaining items using best-fit decreasing."""
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    groups = sorted(
        (capacity - sum(lengths), lengths, int(amount))
        for lengths, amount in cover.items()
        if amount >= 1
    )
    for _, lengths, count in groups:
        for length in lengths:
            remaining[length] -= count

    groups.append((capacity, (), sum(remaining)))
    for length in range(capacity, 0, -1):
        while remaining[length] > 0:
            free_space, lengths, count = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining[length])
            num_filled = min(count, remaining[length] // copies)
            remaining[length] -= num_filled * copies
            insort(
                groups,
                (
                    free_space - copies * length,
                    lengths + (length,) * copies,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, lengths, count - num_filled))

    plan: Counter[Configuration] = Counter()
    for _, lengths, count in groups:
        if lengths:
            plan[tuple(sorted(lengths, reverse=True))] += count
    return plan
