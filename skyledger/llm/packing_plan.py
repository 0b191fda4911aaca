"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

1. Sort the large items, split them into groups of equal cardinality, and round each length up to its
   group's maximum. This leaves only a few distinct sizes.
2. Solve a linear program (LP) for the number of bins that use each configuration of these sizes.
3. Replace the rounded sizes with the actual lengths, which frees some capacity.
4. Use best fit to place the small items and the few large items left over from rounding down the LP
   solution.

Identical bins are processed together, so time and memory depend on the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Settings to try, as (fraction of capacity above which an item is large, number of groups). The more
# items count as large, the fewer groups can be used while keeping the LP tractable.
GROUPINGS = ((1 / 4, 384), (1 / 8, 96))
# Relative optimality gap at which the LP solver stops.
TOLERANCE = 1e-4


class BinLayout(NamedTuple):
    """A layout shared by `bins` identical bins, with `items` as (length, copies per bin) pairs."""

    bins: int
    items: tuple[tuple[int, int], ...]


def plan_layouts(
    histogram: dict[int, int],
    capacity: int,
    groupings: Iterable[tuple[float, int]] = GROUPINGS,
) -> list[BinLayout]:
    """Pack a histogram of lengths (1 to `capacity`) with each grouping and return the plan with the fewest bins."""
    plans = (
        _plan_with_grouping(histogram, capacity, *grouping) for grouping in groupings
    )
    return min(plans, key=lambda layouts: sum(layout.bins for layout in layouts))


def _plan_with_grouping(
    histogram: dict[int, int], capacity: int, large_ratio: float, n_groups: int
) -> list[BinLayout]:
    large_items = {
        length: n
        for length, n in histogram.items()
        if capacity * large_ratio < length < capacity
    }
    remaining_items = defaultdict(
        int, {length: n for length, n in histogram.items() if length not in large_items}
    )
    groups = linear_groups(large_items, n_groups)
    demands = [sum(n for _, n in length_counts) for length_counts in groups.values()]
    layouts = [
        layout
        for n_bins, sizes in solve_configurations(list(groups), demands, capacity)
        for layout in _assign_actual_lengths(n_bins, [groups[size] for size in sizes])
    ]
    for length_counts in groups.values():
        for length, n in length_counts:
            remaining_items[length] += n
    return best_fit(layouts, remaining_items, capacity)


def linear_groups(
    histogram: dict[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to the (actual length, count) pairs in its group, longest first.

    No rounding is applied if there are at most `n_groups` distinct lengths.
    """
    if len(histogram) <= n_groups:
        return {
            length: deque([(length, n)])
            for length, n in sorted(histogram.items(), reverse=True)
        }
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups = defaultdict(deque)
    rounded_size = 0
    free_slots = 0
    for length, n in sorted(histogram.items(), reverse=True):
        while n:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            n_assigned = min(n, free_slots)
            groups[rounded_size].append((length, n_assigned))
            n, free_slots = n - n_assigned, free_slots - n_assigned
    return groups


def solve_configurations(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[int, list[int]]]:
    """Solve the configuration LP and return (bin count rounded down, item sizes) pairs.

    Minimises the number of bins needed to meet the demands, using the revised simplex method with
    column generation (Gilmore and Gomory, 1961): the configuration that enters the basis is the optimal
    knapsack solution at the current dual prices.
    """
    if not sizes:
        return []
    sizes = np.array(sizes)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands: they are all equal, which would make most pivots degenerate.
    noise = np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    bin_counts = inverse @ (demands + noise)
    # Every basis is feasible, so hitting the iteration limit may use extra bins but never drops a document.
    for _ in range(100 * len(sizes)):
        value, entering = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if (
            value <= 1 + TOLERANCE
            or bin_counts.sum() <= (1 + TOLERANCE) * (sizes @ demands) / capacity
        ):
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        bin_counts -= step * direction
        inverse -= np.outer(direction, pivot_row)
        bin_counts[leaving], inverse[leaving], basis[leaving] = (
            step,
            pivot_row,
            entering,
        )
    return [
        (int(n), np.repeat(sizes, counts).tolist())
        for n, counts in zip(bin_counts + 0.01, basis)
        if n >= 1
    ]


def best_fit(
    layouts: list[BinLayout], histogram: dict[int, int], capacity: int
) -> list[BinLayout]:
    """Apply best-fit decreasing: add each item, longest first, to the fullest bin it fits in, or open a new bin."""

    def free_space(layout: BinLayout) -> int:
        return capacity - sum(length * copies for length, copies in layout.items)

    sorted_layouts = sorted(layouts, key=free_space)
    for length, n in sorted(histogram.items(), reverse=True):
        while n:
            index = bisect_left(sorted_layouts, length, key=free_space)
            best_layout = (
                sorted_layouts.pop(index)
                if index < len(sorted_layouts)
                else BinLayout(n, ())
            )
            copies = min(n, free_space(best_layout) // length)
            n_bins = min(best_layout.bins, n // copies)
            insort(
                sorted_layouts,
                BinLayout(n_bins, (*best_layout.items, (length, copies))),
                key=free_space,
            )
            if best_layout.items and n_bins < best_layout.bins:
                insort(
                    sorted_layouts,
                    BinLayout(best_layout.bins - n_bins, best_layout.items),
                    key=free_space,
                )
            n -= n_bins * copies
    return sorted_layouts


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack problem and return the maximum value and the count of each size."""
    candidates = np.flatnonzero(prices > 0)
    weights = sizes[candidates]
    values = prices[candidates]
    # Negative capacities wrap around to the second half of the array, where -inf marks them infeasible.
    best_value = np.repeat([0, -np.inf], capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    min_weight = weights.min()
    for start in range(min_weight, capacity + 1, min_weight):
        capacities = np.arange(start, min(start + min_weight, capacity + 1))
        total_values = best_value[capacities[:, None] - weights] + values
        last_item[capacities] = total_values.argmax(axis=1)
        best_value[capacities] = total_values[capacities - start, last_item[capacities]]
    counts = np.zeros(len(sizes), int)
    free_space = capacity
    while free_space >= min_weight:
        counts[candidates[last_item[free_space]]] += 1
        free_space -= weights[last_item[free_space]]
    return best_value[capacity], counts


def _assign_actual_lengths(
    n_bins: int, groups: list[deque[tuple[int, int]]]
) -> list[BinLayout]:
    """Fill `n_bins` bins slot by slot, consuming actual lengths from each slot's group."""
    layouts = [BinLayout(n_bins, ())]
    for length_counts in groups:
        layouts = [
            filled
            for layout in layouts
            for filled in _fill_bin_slot(layout, length_counts)
        ]
    return [layout for layout in layouts if layout.items]


def _fill_bin_slot(
    layout: BinLayout, length_counts: deque[tuple[int, int]]
) -> Iterator[BinLayout]:
    unfilled_bins = layout.bins
    while unfilled_bins and length_counts:
        length, n = length_counts.popleft()
        if n > unfilled_bins:
            length_counts.appendleft((length, n - unfilled_bins))
        yield BinLayout(min(n, unfilled_bins), (*layout.items, (length, 1)))
        unfilled_bins -= min(n, unfilled_bins)
    if unfilled_bins:
        yield BinLayout(unfilled_bins, layout.items)
