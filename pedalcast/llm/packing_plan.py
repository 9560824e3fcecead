"""Compute a bin-packing plan from the length histogram alone, using linear grouping.

Based on Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time" (1981):

1. Large pieces are sorted by length, split into equal-sized groups and rounded up to their group's maximum length.
2. With few distinct sizes left, a linear programme chooses how many times to use each sequence configuration.
3. The actual lengths replace the rounded ones, which frees some capacity.
4. Small pieces, and the few left over from rounding down the LP solution, are placed by best-fit decreasing.

Identically filled sequences are processed as one run, so the cost depends on the capacity, not the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, deque
from typing import NamedTuple

import numpy as np

# The LP solver stops once its relative optimality gap is proven to be within this tolerance.
TOLERANCE = 1e-3
MAX_PIVOTS_PER_SIZE = 30


class Placement(NamedTuple):
    """An assignment of equal-length pieces to a range of sequences.

    The range covers ``sequences`` sequences starting at id ``first``. Every sequence in it holds ``each`` pieces
    of ``length`` tokens, starting at ``offset``.
    """

    length: int
    first: int
    sequences: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_packing(
    histogram: dict[int, int], capacity: int, groups: int, large_share: float
) -> list[Placement]:
    """Return placements for exactly ``histogram[length]`` pieces of each length.

    Pieces longer than ``large_share`` of the capacity are treated as large.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    large_counts = {
        length: count
        for length, count in histogram.items()
        if capacity * large_share < length < capacity
    }
    groups_by_size = group_lengths_linearly(large_counts, groups)
    sizes = np.array(list(groups_by_size), np.int64)
    demand = np.array(
        [sum(count for _, count in group) for group in groups_by_size.values()], float
    )

    plan = _PackingPlan(capacity)
    for configuration, n_sequences in _solve_cutting_stock(sizes, demand, capacity):
        runs = [plan.open(n_sequences)]
        for size in np.repeat(sizes, configuration).tolist():
            runs = [
                sub_run
                for run in runs
                for sub_run in plan.substitute(run, groups_by_size[size])
            ]
        plan.keep(runs)

    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for group in groups_by_size.values():
        for length, count in group:
            remaining[length] += count
    for length in sorted(remaining, reverse=True):
        plan.best_fit(length, remaining[length])
    return plan.placements


def group_lengths_linearly(
    histogram: dict[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to its (length, count) pairs, longest first. Groups with equal rounded sizes are merged."""
    group_size = math.ceil(sum(histogram.values()) / groups)
    groups_by_size: dict[int, deque[tuple[int, int]]] = {}
    rounded_size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            groups_by_size.setdefault(rounded_size, deque()).append(
                (length, n_assigned)
            )
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups_by_size


def _solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations and their integer usage counts, using simplex with knapsack-based column generation."""
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    lower_bound = 0.0
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        solution = inverse @ demand
        dual_prices = inverse.sum(axis=0)
        column = _solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (dual_prices @ column))
        if solution.sum() <= lower_bound * (1 + TOLERANCE):
            break
        direction = inverse @ column
        candidates = np.flatnonzero(direction > 1e-9)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, column
    integer_solution = np.floor(inverse @ demand + 1e-6).astype(np.int64).tolist()
    return [
        (configuration, count)
        for configuration, count in zip(basis, integer_solution)
        if count > 0
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the count of each size that maximises the total price of one sequence (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.argsort(sizes):
        size, price = sizes[item], prices[item]
        if price <= best_value[size]:
            continue
        for _ in range(capacity // size):
            candidate_value = best_value[:-size] + price
            last_item[size:][candidate_value > best_value[size:]] = item
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while last_item[remaining] >= 0:
        counts[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return counts


class _PackingPlan:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self._opened = 0
        self._by_room: list[_SequenceRun] = []

    def open(self, n_sequences: int) -> _SequenceRun:
        self._opened += n_sequences
        return _SequenceRun(self.capacity, self._opened - n_sequences, n_sequences)

    def keep(self, runs: list[_SequenceRun]) -> None:
        for run in runs:
            if run.room and run.sequences:
                insort(self._by_room, run)

    def substitute(
        self, run: _SequenceRun, lengths: deque[tuple[int, int]]
    ) -> list[_SequenceRun]:
        """Place one piece from a group's actual ``lengths`` in each sequence of the run, until the group is empty."""
        sub_runs = []
        while run.sequences and lengths:
            length, count = lengths.popleft()
            if count > run.sequences:
                lengths.appendleft((length, count - run.sequences))
            filled, run = self._place(run, length, min(count, run.sequences), 1)
            sub_runs.append(filled)
        return [*sub_runs, run] if run.sequences else sub_runs

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces of ``length``, each in the fullest sequence that can hold it.

        That sequence remains the best fit until no further piece fits, so pieces can be placed in bulk.
        """
        while count:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                run = self._by_room.pop(best_index)
            else:
                run = self.open(math.ceil(count / (self.capacity // length)))
            per_sequence = min(run.room // length, count)
            n_sequences = min(run.sequences, count // per_sequence)
            self.keep(self._place(run, length, n_sequences, per_sequence))
            count -= n_sequences * per_sequence

    def _place(
        self, run: _SequenceRun, length: int, n_sequences: int, per_sequence: int
    ) -> list[_SequenceRun]:
        """Add pieces to the first ``n_sequences`` of a run. Return those sequences and the remainder as two runs."""
        self.placements.append(
            Placement(
                length, run.first, n_sequences, per_sequence, self.capacity - run.room
            )
        )
        filled = _SequenceRun(run.room - per_sequence * length, run.first, n_sequences)
        return [
            filled,
            _SequenceRun(
                run.room, run.first + n_sequences, run.sequences - n_sequences
            ),
        ]
