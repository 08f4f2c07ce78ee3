"""Bin packing of sequences from a histogram of chunk lengths, using linear grouping.

Implements the scheme of Fernandez de la Vega and Lueker (1981). Sequences with the same
configuration are planned together, so the cost depends on the capacity, not the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# Maps each configuration (the chunk lengths in one sequence) to the number of sequences using it.
PackingPlan = Counter[tuple[int, ...]]

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 50


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int, max_groups: int
) -> PackingPlan:
    """Plan sequences that contain exactly the given number of chunks of each length.

    Large chunks are rounded up to at most `max_groups` sizes, and the configuration LP is solved
    for those sizes. Actual lengths then fill the slots, and best-fit decreasing packs the rest. The
    best cutoff for "large" depends on the lengths, so several fractions of the capacity are tried.
    """
    plans = (
        _build_plan(length_counts, capacity, max_groups, capacity // divisor)
        for divisor in (8, 4, 3)
    )
    return min(plans, key=Counter.total)


def _build_plan(
    length_counts: Mapping[int, int], capacity: int, max_groups: int, cutoff: int
) -> PackingPlan:
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if cutoff < length < capacity
    }
    plan = fill_configurations(
        solve_configuration_lp(round_up_lengths(large_counts, max_groups), capacity),
        large_counts,
        capacity,
    )
    remaining = Counter(length_counts)
    for lengths, count in plan.items():
        for length in lengths:
            remaining[length] -= count
    return best_fit_decreasing(plan, +remaining, capacity)


def round_up_lengths(length_counts: Mapping[int, int], max_groups: int) -> Counter[int]:
    """Split the sorted chunks into equal-sized groups and round lengths up to the group maximum."""
    rounded = Counter()
    if length_counts:
        lengths = sorted(length_counts, reverse=True)
        cumulative = np.cumsum([length_counts[length] for length in lengths]).tolist()
        group_size = -(-cumulative[-1] // max_groups)
        for start in range(0, cumulative[-1], group_size):
            rounded[lengths[bisect_right(cumulative, start)]] += min(
                group_size, cumulative[-1] - start
            )
    return rounded


def solve_configuration_lp(demand: Mapping[int, int], capacity: int) -> PackingPlan:
    """Solve the LP that minimises the sequence count for a few sizes, and round the solution down.

    Uses the simplex method with column generation: each pivot adds the configuration with the
    highest value at the current dual prices (Gilmore and Gomory, 1961).
    """
    sizes = np.array(sorted(demand, reverse=True), np.int64)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    solution = inverse @ np.array([demand[size] for size in sizes], float)
    # The pivot limit guards against cycling. Every basis is feasible, so stopping loses no chunks.
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        value, entering = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + 1e-6:
            break
        direction = inverse @ entering
        ratios = np.where(
            direction > _TOLERANCE, solution / np.maximum(direction, _TOLERANCE), np.inf
        )
        leaving = ratios.argmin()
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        solution -= ratios[leaving] * direction
        basis[leaving], inverse[leaving], solution[leaving] = (
            entering,
            pivot,
            ratios[leaving],
        )
    configurations = (tuple(np.repeat(sizes, counts).tolist()) for counts in basis)
    return +Counter(
        dict(zip(configurations, np.floor(solution + 1e-6).astype(int).tolist()))
    )


def fill_configurations(
    configurations: PackingPlan, length_counts: Mapping[int, int], capacity: int
) -> PackingPlan:
    """Fill the rounded slots of each configuration with actual chunk lengths.

    Each slot gets the longest remaining chunk that fits in the slot plus the sequence's free space.
    This recovers most of the space lost to rounding, making the last sequences unnecessary: a
    configuration is abandoned once the remaining chunks would leave it underfilled.
    """
    available = Counter(length_counts)
    lengths = sorted(length_counts)
    plan = Counter()
    for slots, unfilled in sorted(configurations.items(), reverse=True):
        while unfilled:
            selected, free_space = Counter(), capacity - sum(slots)
            for slot in slots:
                free_space += slot
                candidates = reversed(lengths[: bisect_right(lengths, free_space)])
                if length := next(
                    (n for n in candidates if available[n] > selected[n]), 0
                ):
                    selected[length] += 1
                    free_space -= length
            if not selected or free_space >= lengths[0]:
                break
            count = min(
                unfilled,
                *(
                    available[length] // per_sequence
                    for length, per_sequence in selected.items()
                ),
            )
            plan[tuple(selected.elements())] += count
            unfilled -= count
            for length, per_sequence in selected.items():
                available[length] -= per_sequence * count
                if not available[length]:
                    lengths.remove(length)
    return plan


def best_fit_decreasing(
    plan: PackingPlan, length_counts: Mapping[int, int], capacity: int
) -> PackingPlan:
    """Add each chunk, longest first, to the fullest sequence it fits in, or to a new sequence."""
    bins_by_space, free_spaces = defaultdict(list), []

    def add_bins(lengths: tuple[int, ...], count: int) -> None:
        if count:
            space = capacity - sum(lengths)
            if not bins_by_space[space]:
                insort(free_spaces, space)
            bins_by_space[space].append((lengths, count))

    for lengths, count in [*plan.items(), ((), sum(length_counts.values()))]:
        add_bins(lengths, count)
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            space = free_spaces[bisect_left(free_spaces, length)]
            lengths, count = bins_by_space[space].pop()
            if not bins_by_space[space]:
                free_spaces.remove(space)
            per_sequence = min(space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            add_bins(lengths + (length,) * per_sequence, num_filled)
            add_bins(lengths, count - num_filled)
            remaining -= per_sequence * num_filled

    result = Counter()
    for lengths, count in (
        entry
        for space in free_spaces
        if space < capacity
        for entry in bins_by_space[space]
    ):
        result[tuple(sorted(lengths, reverse=True))] += count
    return result


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack problem, returning the best value and the count of each size."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > _TOLERANCE):
        size, price = sizes[item], prices[item]
        while size <= capacity:
            candidates = best_values[:-size] + price
            improved = candidates > best_values[size:] + _TOLERANCE
            best_values[size:][improved], last_item[size:][improved] = (
                candidates[improved],
                item,
            )
            size, price = 2 * size, 2 * price
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return counts @ prices, counts
