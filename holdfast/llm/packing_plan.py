"""Build a bin packing plan from a length histogram (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout so far are processed as one batch. The plan's size and cost
therefore depend on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from holdfast.llm.configurations import solve_configuration_lp


class Placement(NamedTuple):
    """Assignment of ``pieces`` equal-length pieces, starting at ``first_rank``, to sequences.

    Consecutive sequences each hold ``per_sequence`` pieces, contiguous from ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceBatch(NamedTuple):
    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    large_shares: Sequence[float],
) -> list[Placement]:
    """Return placements for all pieces, given the piece count for each length.

    Large pieces are sorted, split into ``num_groups`` equal-sized groups and rounded up to their
    group's maximum length. The optimal mix of configurations for these few sizes is then filled
    with the actual pieces. The remaining pieces are placed by best-fit decreasing.

    Treating more pieces as large optimises more of them but increases rounding loss. Each fraction
    of ``capacity`` in ``large_shares`` is therefore tried as the threshold, and the plan with the
    fewest sequences is returned.
    """
    plans = [
        _build_grouped_plan(histogram, capacity, num_groups, share)
        for share in large_shares
    ]
    return min(plans, key=lambda plan: plan.sequences).placements


def _build_grouped_plan(
    histogram: Mapping[int, int], capacity: int, num_groups: int, large_share: float
) -> "_Plan":
    plan = _Plan(histogram, capacity)
    large_histogram = {
        size: n
        for size, n in histogram.items()
        if large_share * capacity < size < capacity
    }
    if groups := split_into_linear_groups(large_histogram, num_groups):
        sizes = np.array([group[0][0] for group in groups])
        demands = np.array(
            [sum(count for _, count in group) for group in groups], float
        )
        for configuration, num_sequences in solve_configuration_lp(
            sizes, demands, capacity
        ):
            plan.substitute([groups[index] for index in configuration], num_sequences)
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan


def split_into_linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> list[deque[tuple[int, int]]]:
    """Split the pieces, longest first, into equal-sized groups of (length, count) runs."""
    group_size = -(-sum(histogram.values()) // num_groups)
    groups, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                groups.append(deque())
                free_slots = group_size
            run_count = min(count, free_slots)
            groups[-1].append((length, run_count))
            count = count - run_count
            free_slots = free_slots - run_count
    return groups


class _Plan:
    """A partial plan: the placements so far and sequence batches sorted by remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._unplaced = dict(histogram)
        self._batches: list[_SequenceBatch] = []
        self.sequences = 0

    def substitute(
        self, configuration: list[deque[tuple[int, int]]], num_sequences: int
    ) -> None:
        """Open ``num_sequences`` sequences and fill each with the next piece from every group."""
        batches = [self._open(num_sequences)]
        for group in configuration:
            next_batches = []
            for remaining in batches:
                while remaining.count and group:
                    length, count = group.popleft()
                    if count > remaining.count:
                        group.appendleft((length, count - remaining.count))
                    batch, remaining = self._place(
                        remaining, length, min(count, remaining.count), 1
                    )
                    next_batches.append(batch)
                next_batches.append(remaining)
            batches = next_batches
        self._keep(*batches)

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of this length where it leaves the least free capacity."""
        while num_pieces := self._unplaced[length]:
            best_index = bisect_left(self._batches, (length,))
            if best_index < len(self._batches):
                batch = self._batches.pop(best_index)
            else:
                batch = self._open(-(-num_pieces // (self._capacity // length)))
            # A sequence that receives a piece remains the best fit for as long as another fits.
            per_sequence = min(batch.room // length, num_pieces)
            self._keep(
                *self._place(
                    batch,
                    length,
                    min(batch.count, num_pieces // per_sequence),
                    per_sequence,
                )
            )

    def _open(self, count: int) -> _SequenceBatch:
        self.sequences += count
        return _SequenceBatch(self._capacity, self.sequences - count, count)

    def _place(
        self, batch: _SequenceBatch, length: int, count: int, per_sequence: int
    ) -> tuple[_SequenceBatch, _SequenceBatch]:
        """Add pieces to a batch's first ``count`` sequences; return those and the remainder."""
        self._unplaced[length] -= count * per_sequence
        rank = self._unplaced[length]
        offset = self._capacity - batch.room
        self.placements.append(
            Placement(
                length, rank, count * per_sequence, per_sequence, batch.first, offset
            )
        )
        filled = _SequenceBatch(batch.room - per_sequence * length, batch.first, count)
        return filled, _SequenceBatch(
            batch.room, batch.first + count, batch.count - count
        )

    def _keep(self, *batches: _SequenceBatch) -> None:
        for batch in batches:
            if batch.count and batch.room:
                insort(self._batches, batch)
