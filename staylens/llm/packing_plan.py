"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a length histogram.

Sequences with identical contents are processed together, so running time and plan size depend on
the sequence capacity rather than the number of pieces.
"""

import bisect
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 200


class Run(NamedTuple):
    """``count`` sequences with the same ``contents``, given as ``(length, repeats)`` pairs."""

    free: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, repeats: int = 1) -> "Run":
        """Return a run of ``count`` such sequences, each with ``repeats`` more pieces of ``length``."""
        return Run(
            self.free - length * repeats, count, (*self.contents, (length, repeats))
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Run]:
    """Plan sequences that hold exactly the pieces in ``histogram``, which maps lengths to counts."""
    max_small_length = small_share * capacity
    large_counts = {
        length: n
        for length, n in histogram.items()
        if max_small_length < length < capacity
    }
    pieces_by_size = _group_linearly(large_counts, groups)
    sizes = np.array(sorted(pieces_by_size, reverse=True), np.int64)
    demand = np.array(
        [sum(count for _, count in pieces_by_size[size]) for size in sizes], float
    )
    runs = []
    for configuration, count in _optimise_configurations(sizes, demand, capacity):
        filled_runs = [Run(capacity, count)]
        for size in np.repeat(sizes, configuration):
            filled_runs = [
                part
                for run in filled_runs
                for part in _fill_slot(run, pieces_by_size[size])
            ]
        runs += [run for run in filled_runs if run.contents]

    remaining_counts = Counter(
        {length: n for length, n in histogram.items() if length not in large_counts}
    )
    for pieces in pieces_by_size.values():
        for length, count in pieces:
            remaining_counts[length] += count
    return _best_fit_decreasing(runs, remaining_counts, capacity)


def _group_linearly(histogram: Mapping[int, int], num_groups: int) -> dict[int, deque]:
    """Partition the pieces, longest first, into groups of equal cardinality.

    Returns the ``(length, count)`` pairs of the pieces, keyed by the size they are rounded up to.
    """
    cardinality = -(-sum(histogram.values()) // num_groups)
    pieces_by_size = defaultdict(deque)
    free_slots = 0
    rounded_size = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots, rounded_size = cardinality, length
            num_assigned = min(free_slots, count)
            pieces_by_size[rounded_size].append((length, num_assigned))
            free_slots = free_slots - num_assigned
            count = count - num_assigned
    return pieces_by_size


def _optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (a piece count per size) and how often to use each, rounded down.

    Solves the Gilmore-Gomory linear programme by revised simplex with column generation, using a
    knapsack over the dual prices. Every basis is feasible, so stopping early loses no pieces.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands, since equal values would make nearly every pivot degenerate.
    perturbed_demand = (
        demand + np.random.default_rng(0).uniform(1e-6, 2e-6, len(sizes)) * demand.max()
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        solution, prices = _matvec(basis_inv, perturbed_demand), basis_inv.sum(axis=0)
        column_pool = _find_best_configurations(sizes, prices, capacity)
        lower_bound = max(
            solution.sum() / _matvec(column_pool, prices).max(),
            sum(sizes * perturbed_demand) / capacity,
        )
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP) + 0.1:
            break
        for _ in sizes:
            gains = _matvec(column_pool, prices) - 1
            entering = gains.argmax()
            if gains[entering] < _TOLERANCE:
                break
            direction = _matvec(basis_inv, column_pool[entering])
            blocking = np.flatnonzero(direction > _TOLERANCE)
            leaving = blocking[(solution[blocking] / direction[blocking]).argmin()]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            direction[leaving] -= 1
            basis_inv -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - direction * step, 0)
            prices -= gains[entering] * pivot_row
            basis[:, leaving] = column_pool[entering]
    solution = np.floor(_matvec(basis_inv, demand) + 1e-4).astype(np.int64)
    return [
        (basis[:, column], int(solution[column]))
        for column in np.flatnonzero(solution > 0)
    ]


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ vector`` without BLAS, whose threads stall small products on a busy host."""
    return np.einsum("ij,j", matrix, vector)


def _find_best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value configuration containing each size by solving an unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1 - min_size, min_size):
        capacities = np.arange(start, start + min_size)
        feasible_items = np.flatnonzero(sizes <= capacities[-1])
        remaining = capacities[:, None] - sizes[feasible_items]
        candidate_values = np.where(
            remaining >= 0, best_value[remaining] + prices[feasible_items], 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0,
            feasible_items[candidate_values.argmax(axis=1)],
            -1,
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfinished := np.flatnonzero(best_item[capacities] >= 0)):
        added_items = best_item[capacities[unfinished]]
        configurations[unfinished, added_items] += 1
        capacities[unfinished] -= sizes[added_items]
    return configurations


def _fill_slot(run: Run, pieces: deque) -> Iterator[Run]:
    """Fill one slot in each sequence from a group's queue of pieces, until the queue is empty."""
    num_unfilled = run.count
    while num_unfilled and pieces:
        length, count = pieces.popleft()
        num_assigned = min(num_unfilled, count)
        if num_assigned < count:
            pieces.appendleft((length, count - num_assigned))
        num_unfilled -= num_assigned
        yield run.adding(num_assigned, length)
    if num_unfilled:
        yield run._replace(count=num_unfilled)


def _best_fit_decreasing(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Place each piece, longest first, into the fullest sequence with enough free capacity."""
    runs = sorted(runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect.bisect_left(runs, (length,))
            run = runs.pop(index) if index < len(runs) else Run(capacity, count)
            # A sequence remains the best fit for this length until another piece no longer fits.
            repeats = min(run.free // length, count)
            num_sequences = min(run.count, count // repeats)
            bisect.insort(runs, run.adding(num_sequences, length, repeats))
            if run.contents and num_sequences < run.count:
                bisect.insort(runs, run._replace(count=run.count - num_sequences))
            count -= num_sequences * repeats
    return runs
