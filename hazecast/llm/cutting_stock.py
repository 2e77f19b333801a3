"""Solve the cutting-stock problem on a histogram of sizes by column generation (Gilmore and Gomory, 1961).

A pattern gives the number of items of each size in one bin. The linear program chooses how often to use each pattern,
and a knapsack subproblem over its dual prices generates candidate patterns. The problem size scales with the bin
capacity, not the number of items.
"""

import numpy as np

Plan = list[tuple[np.ndarray, int]]

_EPSILON = 1e-7
_MAX_PRICINGS = 200


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size. `sizes` must be sorted in ascending order.

    Solves the unbounded knapsack problem by dynamic programming over capacity.
    """
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    for subcapacity, n_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        if n_feasible:
            candidate_values = (
                best_values[subcapacity - sizes[:n_feasible]] + dual_prices[:n_feasible]
            )
            if candidate_values[size_idx := candidate_values.argmax()] > 0:
                best_values[subcapacity], best_patterns[subcapacity] = (
                    candidate_values[size_idx],
                    best_patterns[subcapacity - sizes[size_idx]],
                )
                best_patterns[subcapacity, size_idx] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _fill_bin_largest_first(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily fill one bin with the largest available items that still fit."""
    pattern = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while len(
        candidates := np.flatnonzero(
            (available > pattern) & (sizes <= remaining_capacity)
        )
    ):
        size_idx = candidates[-1]
        pattern[size_idx] = min(
            available[size_idx], remaining_capacity // sizes[size_idx]
        )
        remaining_capacity -= pattern[size_idx] * sizes[size_idx]
    return pattern


def _pivot_basis_inverse(
    inverse: np.ndarray, direction: np.ndarray, leaving: int
) -> None:
    """Pivot the basis inverse in place on row `leaving`. `direction` is the inverse times the entering pattern."""
    pivot_row = inverse[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    inverse[leaving] = pivot_row


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an initial basis with one pattern per size, and its inverse.

    Each pattern exhausts the demand for its size, so the patterns are linearly independent.
    """
    patterns = np.eye(len(sizes), dtype=np.int64)
    inverse = np.eye(len(sizes))
    remaining_demand = demand.astype(float)
    is_unassigned = np.ones(len(sizes), bool)
    while is_unassigned.any():
        support = np.flatnonzero(
            pattern := _fill_bin_largest_first(
                sizes, is_unassigned * capacity, capacity
            )
        )
        size_idx = support[(remaining_demand[support] / pattern[support]).argmin()]
        remaining_demand -= pattern * remaining_demand[size_idx] / pattern[size_idx]
        patterns[size_idx], is_unassigned[size_idx] = pattern, False
        _pivot_basis_inverse(inverse, inverse[:, support] @ pattern[support], size_idx)
    return patterns, inverse


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 1e-6
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns, one per row, and their fractional bin counts.

    Uses the revised simplex method with entering columns from `find_best_patterns`. Stops when the total bin count is
    within `tolerance` of a lower bound: the total size divided by the capacity, or the bin count divided by the best
    pattern's value. Every iterate is feasible, so stopping after `_MAX_PRICINGS` rounds at worst uses extra bins.
    """
    patterns, inverse = _build_greedy_basis(sizes, demand, capacity)
    bin_counts = np.maximum(inverse @ demand, 0)
    dual_prices = inverse.sum(axis=0)
    size_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICINGS):
        columns = find_best_patterns(sizes, dual_prices, capacity)
        if bin_counts.sum() <= (1 + tolerance) * max(
            size_bound, bin_counts.sum() / (columns @ dual_prices).max(initial=1)
        ):
            break
        for entering in columns[np.argsort(-(columns @ dual_prices))]:
            if (gain := dual_prices @ entering - 1) > _EPSILON:
                support = np.flatnonzero(entering)
                direction = inverse[:, support] @ entering[support]
                candidate_rows = np.flatnonzero(direction > _EPSILON)
                leaving = candidate_rows[
                    (bin_counts[candidate_rows] / direction[candidate_rows]).argmin()
                ]
                step = bin_counts[leaving] / direction[leaving]
                _pivot_basis_inverse(inverse, direction, leaving)
                bin_counts = np.maximum(bin_counts - step * direction, 0)
                dual_prices = dual_prices - gain * inverse[leaving]
                patterns[leaving], bin_counts[leaving] = entering, step
    return patterns, bin_counts


def _first_fit_decreasing(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    plan, remaining_demand = [], demand.copy()
    while remaining_demand.any():
        pattern = _fill_bin_largest_first(sizes, remaining_demand, capacity)
        plan.append(
            (
                pattern,
                bin_count := int(
                    (remaining_demand[pattern > 0] // pattern[pattern > 0]).min()
                ),
            )
        )
        remaining_demand -= bin_count * pattern
    return plan


def plan_bins(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    """Return patterns with integer bin counts that meet `demand` exactly. `sizes` must be sorted in ascending order.

    Rounds the LP solution down, then packs the remainder (less than one bin per pattern) with first-fit decreasing.
    """
    plan, remaining_demand = [], demand.copy()
    for pattern, fractional_count in zip(*solve_relaxation(sizes, demand, capacity)):
        if bin_count := int(
            min(
                fractional_count + _EPSILON,
                (remaining_demand[pattern > 0] // pattern[pattern > 0]).min(),
            )
        ):
            plan.append((pattern, bin_count))
            remaining_demand -= bin_count * pattern
    return plan + _first_fit_decreasing(sizes, remaining_demand, capacity)
