"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

``demand[n]`` is the number of pieces of length ``n``, and the last index is the capacity. A pattern
has the same layout and describes one sequence. Runtime depends on the capacity, not on the demand.
"""

from __future__ import annotations

import numpy as np

# The simplex stops once it is provably within this fraction of the optimum or within one sequence,
# or has saved less than one sequence in ``MAX_STALLED_ROUNDS`` pricing rounds. The solution meets
# the demand regardless of when it stops.
TOLERANCE = 2e-4
MAX_STALLED_ROUNDS = 16
MAX_PRICING_ROUNDS = 400

_PIVOTS_PER_PRICING = 64
_EPSILON = 1e-7


def plan_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns, one per row, and repeat counts that meet the demand exactly.

    The LP solution is rounded down, and the few remaining pieces are packed greedily.
    """
    patterns, usage = solve_relaxation(demand)
    remaining = demand.astype(np.int64)
    repeats = np.zeros(len(usage), np.int64)
    for i, pattern in enumerate(patterns):
        repeats[i] = min(int(usage[i] + 0.01), _max_pattern_repeats(pattern, remaining))
        remaining -= repeats[i] * pattern
    greedy_patterns, greedy_repeats = _plan_greedy_patterns(remaining)
    patterns = np.vstack([patterns, greedy_patterns])
    repeats = np.append(repeats, greedy_repeats)
    return patterns[repeats > 0], repeats[repeats > 0]


def solve_relaxation(
    demand: np.ndarray, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional usage counts that meet the demand with the fewest sequences.

    Solves the LP relaxation with the revised simplex method on a basis of one pattern per length.
    A knapsack subproblem over the lengths' dual prices finds patterns with negative reduced cost.
    """
    lengths = np.flatnonzero(demand)
    capacity = len(demand) - 1
    # A small perturbation makes each greedy step exhaust exactly one length, and prevents cycling.
    perturbed = demand + (demand > 0) * np.random.default_rng(0).uniform(
        1e-4, 1e-3, len(demand)
    )
    patterns, usage = _plan_greedy_patterns(perturbed)
    basis_inv = np.linalg.inv(patterns[:, lengths].T)
    lower_bound = lengths @ demand[lengths] / capacity
    history = [np.inf] * MAX_STALLED_ROUNDS

    for _ in range(MAX_PRICING_ROUNDS if len(lengths) else 0):
        dual_prices = basis_inv.sum(axis=0)
        candidates = find_best_patterns(lengths, dual_prices, capacity)
        columns = candidates[:, lengths].astype(float)
        # No sequence has a higher dual value than the best pattern (Farley, 1990).
        lower_bound = max(
            lower_bound, usage.sum() / max((columns @ dual_prices).max(), 1.0)
        )
        for _ in range(_PIVOTS_PER_PRICING):
            gains = columns @ dual_prices - 1
            entering = gains.argmax()
            if gains[entering] < _EPSILON:
                break
            leaving = _pivot(basis_inv, usage, columns[entering])
            patterns[leaving] = candidates[entering]
            dual_prices -= gains[entering] * basis_inv[leaving]
        total = usage.sum()
        if (
            total - lower_bound <= max(1.0, tolerance * lower_bound)
            or history[-MAX_STALLED_ROUNDS] - total < 1
        ):
            break
        history.append(total)
    return patterns, usage


def find_best_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length. ``lengths`` must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.zeros(capacity + 1, np.int64)
    n_fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for size in range(lengths[0], capacity + 1):
        values = (
            dual_prices[: n_fitting[size]]
            + best_value[size - lengths[: n_fitting[size]]]
        )
        best_index = values.argmax()
        if values[best_index] > 0:
            best_value[size], last_piece[size] = values[best_index], lengths[best_index]

    patterns = np.zeros((len(lengths), capacity + 1), np.int64)
    pieces, free_space = lengths, capacity - lengths
    while pieces.any():
        patterns[np.arange(len(lengths)), pieces] += pieces > 0
        pieces = last_piece[free_space]
        free_space = free_space - pieces
    return patterns


def _pivot(basis_inv: np.ndarray, usage: np.ndarray, column: np.ndarray) -> int:
    """Pivot a column into the basis in place and return the index of the leaving row."""
    nonzero = np.flatnonzero(column)
    direction = basis_inv[:, nonzero] @ column[nonzero]
    candidate_rows = np.flatnonzero(direction > _EPSILON)
    leaving = candidate_rows[
        (usage[candidate_rows] / direction[candidate_rows]).argmin()
    ]
    step = usage[leaving] / direction[leaving]
    pivot_row = basis_inv[leaving] / direction[leaving]

    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(usage - step * direction, 0, out=usage)
    usage[leaving], basis_inv[leaving] = step, pivot_row
    return leaving


def _plan_greedy_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build patterns greedily from the longest piece, repeating each until a length is exhausted.

    Repeat counts are integers if ``demand`` has an integer dtype.
    """
    remaining = demand.copy()
    is_integer = demand.dtype.kind == "i"
    patterns, repeats = [], []
    while remaining.any():
        pattern = _fill_sequence(
            remaining if is_integer else (remaining > 0) * len(demand)
        )
        lengths = np.flatnonzero(pattern)
        limiting_length = lengths[(remaining[lengths] / pattern[lengths]).argmin()]
        n_repeats = (remaining[limiting_length] / pattern[limiting_length]).astype(
            demand.dtype
        )
        remaining[lengths] -= n_repeats * pattern[lengths]
        if not is_integer:
            remaining[lengths] = np.maximum(remaining[lengths], _EPSILON)
            remaining[limiting_length] = 0
        patterns.append(pattern)
        repeats.append(n_repeats)
    return np.array(patterns, np.int64).reshape(-1, len(demand)), np.array(
        repeats, demand.dtype
    )


def _fill_sequence(available: np.ndarray) -> np.ndarray:
    """Build one pattern greedily, starting with the longest available piece.

    Then add one or two pieces that fill the remaining space exactly, or else the longest that fits.
    """
    pattern = np.zeros(len(available), np.int64)
    free_space = len(available) - 1
    while (remaining := (available - pattern)[: free_space + 1]).any():
        exact_pairs = (remaining > 0) & (
            remaining[::-1] > (np.arange(free_space + 1) * 2 == free_space)
        )
        use_pair = pattern.any() and not remaining[free_space] and exact_pairs.any()
        length = np.flatnonzero(
            exact_pairs[: free_space // 2 + 1] if use_pair else remaining
        )[-1]
        pattern[length] += 1
        free_space -= length
    return pattern


def _max_pattern_repeats(pattern: np.ndarray, available: np.ndarray) -> int:
    lengths = np.flatnonzero(pattern)
    return (available[lengths] // pattern[lengths]).min()
