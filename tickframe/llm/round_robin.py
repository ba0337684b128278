"""Deficit round-robin scheduling (Shreedhar and Varghese, 1995) with random access to any round.

The queues are split recursively into a binary tree, and the two halves of each group share the
slots allocated to that group (its capacity). Both the amount a queue has sent after any number of
rounds and the round of any token then depend only on the queue's ancestor groups. A lookup takes
ten steps for a thousand queues and never replays earlier rounds.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from math import lcm

import numpy as np

from tickframe.llm.arrays import sizes_to_offsets, is_run_start, expand_runs
from tickframe.llm.prefix_sums import Source

# Credit is fixed-point, in units of 2 ** -31 slots, so rounding errors do not accumulate.
CREDIT_BITS = 31
_CREDITS_PER_SLOT = 1 << CREDIT_BITS


def _compute_phases(
    slots: Sequence[int], weights: Sequence[int], first: int, middle: int, end: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the intervals of a group's capacity over which its first half's share is constant.

    ``slots`` and ``weights`` are prefix sums over the queues. A phase ends when a queue is due to
    be exhausted. Each phase is a tuple of its start, the share, and the first half's sent slots and
    deficit at that start.
    """
    start, credit = 0, _CREDITS_PER_SLOT // 2
    for queue in range(first, middle):
        active_weight = weights[end] - weights[queue]
        queue_weight = weights[queue + 1] - weights[queue]
        share = (
            2 * _CREDITS_PER_SLOT * (weights[middle] - weights[queue]) + active_weight
        ) // (2 * active_weight)
        phase_end = (
            slots[queue]
            - slots[first]
            + (slots[queue + 1] - slots[queue]) * active_weight // queue_weight
        )
        if phase_end > start or queue == first:
            yield start, share, *divmod(credit, _CREDITS_PER_SLOT)
        start, credit = phase_end, credit + (phase_end - start) * share


class _TreeLevel:
    """One tree level: groups of ``2 * half`` consecutive queues and their sorted phase table."""

    def __init__(self, slots: Sequence[int], weights: Sequence[int], half: int):
        self.half = half
        num_queues = len(slots) - 1
        origins = []
        table = []
        sent = []
        for first in range(0, num_queues, 2 * half):
            middle = min(first + half, num_queues)
            end = min(first + 2 * half, num_queues)
            sizes = slots[middle] - slots[first], slots[end] - slots[middle]
            # Concatenate the groups' slot ranges, leaving a gap after each.
            origins.append(slots[first] + first)
            for start, share, first_sent, deficit in _compute_phases(
                slots, weights, first, middle, end
            ):
                table.append((origins[-1] + start, share, first_sent, deficit, *sizes))
                sent.append(
                    (origins[-1] + first_sent, origins[-1] + start - first_sent)
                )
        self._origins = np.array(origins)
        self._table = np.array(table, np.int64).T.copy()
        self._sent_by_half = np.array(sent, np.int64).T.copy()

    def first_half(self, queues: np.ndarray, capacity: np.ndarray) -> np.ndarray:
        """Return the slots sent by each group's first half, given its cumulative ``capacity``."""
        position = self._origins[queues // (2 * self.half)] + capacity
        phase = np.searchsorted(self._table[0], position, "right") - 1
        start, share, sent, deficit, first_size, second_size = self._table.take(
            phase, axis=1
        )
        # Compute the credit earned in this phase in high and low parts to avoid 64-bit overflow.
        elapsed = position - start
        sent += (elapsed >> CREDIT_BITS) * share
        sent += ((elapsed & (_CREDITS_PER_SLOT - 1)) * share + deficit) >> CREDIT_BITS
        return np.minimum(np.maximum(sent, capacity - second_size), first_size)

    def room_for(self, queues: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the minimum group capacity at which each queue's half has sent ``slots`` slots."""
        origin = self._origins[queues // (2 * self.half)]
        is_second = queues & self.half > 0
        phases = (
            np.searchsorted(sent, origin + slots) - 1
            for sent in self._sent_by_half[::-1]
        )
        state = self._table.take(np.where(is_second, *phases), axis=1)
        start, share, sent, deficit, first_size, second_size = state
        start -= origin
        # The second half's credit is the complement of the first half's.
        share = np.where(is_second, _CREDITS_PER_SLOT - share, share)
        deficit = np.where(is_second, _CREDITS_PER_SLOT - 1 - deficit, deficit)
        remaining = slots - np.where(is_second, start - sent, sent)
        # Once one half is exhausted, the other gets the full capacity regardless of its credit.
        upper_bound = slots + np.where(is_second, first_size, second_size)
        rate = np.maximum(share, 1)
        high, low = np.divmod(remaining, rate)
        high = np.minimum(high, (upper_bound >> CREDIT_BITS) + 2)
        required = (
            start + (high << CREDIT_BITS) - (deficit - (low << CREDIT_BITS)) // rate
        )
        return np.where(share > 0, np.minimum(required, upper_bound), upper_bound)


class DeficitRoundRobin:
    """A deficit round-robin schedule in which each round fills one sequence.

    For each slot of a group's capacity, the first half is credited with its share: its weight
    divided by the group's, counting only queues that are not yet due to be exhausted. It sends the
    integer part of its deficit, which starts at half a slot, and carries the fraction over to the
    next round. The second half fills the remaining capacity. Queues are sorted in order of
    exhaustion, and an exhausted queue's capacity is redistributed to the others by weight.

    Capacity and credit are measured in slots of ``grain`` tokens. Only a queue's last slot may be
    partial.
    """

    def __init__(
        self,
        sizes: Mapping[Source, int],
        weights: Mapping[Source, float],
        length: int,
        grain: int = 1,
    ):
        if length < 1 or not all(weights.get(source, 0) > 0 for source in sizes):
            raise ValueError(
                "The sequence length and every source's weight must be positive."
            )
        if grain < 1 or length % grain:
            raise ValueError(
                "The grain must be a positive divisor of the sequence length."
            )
        weights = {source: Fraction(weights[source]) for source in sizes}
        slots = {source: (size + grain - 1) // grain for source, size in sizes.items()}
        self.grain = grain
        self.length = length // grain
        self.total = sum(slots.values())
        self.sources = sorted(
            slots, key=lambda source: (slots[source] / weights[source], slots[source])
        )
        self.tokens = np.array([sizes[source] for source in self.sources], np.int64)

        scale = lcm(*(weight.denominator for weight in weights.values()))
        slot_totals = [0, *accumulate(slots[source] for source in self.sources)]
        weight_totals = [
            0,
            *accumulate(int(weights[source] * scale) for source in self.sources),
        ]
        heights = reversed(range(max(len(sizes) - 1, 0).bit_length()))
        self._levels = [
            _TreeLevel(slot_totals, weight_totals, 1 << height) for height in heights
        ]

        # Later turns in the same round shift back to close the gap left by a partial last slot.
        partial_queues = np.flatnonzero(self.tokens % grain)
        turns = self._turn_number(
            partial_queues,
            self.round_of(partial_queues, self.tokens[partial_queues] - 1),
        )
        self._short_turns = np.sort(turns)
        self._left_free = sizes_to_offsets(
            -self.tokens[partial_queues[np.argsort(turns)]] % grain
        )

    def _turn_number(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        return rounds * len(self.sources) + queues

    def _free_before(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        turns = self._turn_number(queues, rounds)
        return self._left_free[np.searchsorted(self._short_turns, turns)]

    def _slots_sent(
        self, queues: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots sent after ``rounds`` rounds by each queue and by all preceding queues."""
        capacity = np.minimum(rounds * self.length, self.total)
        preceding = np.zeros_like(rounds)
        for level in self._levels:
            first_sent = level.first_half(queues, capacity)
            is_second = queues & level.half > 0
            preceding += first_sent * is_second
            capacity = np.where(is_second, capacity - first_sent, first_sent)
        return capacity, preceding

    def turns(self, queues: np.ndarray, rounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each turn's start and end token offsets in its queue and its offset in the round."""
        sent_before, preceding_before = self._slots_sent(queues, rounds)
        sent_after, preceding_after = self._slots_sent(queues, rounds + 1)
        start, end = np.minimum(
            np.array([sent_before, sent_after]) * self.grain, self.tokens[queues]
        )
        unused = self._free_before(queues, rounds) - self._free_before(0, rounds)
        return start, end, (preceding_after - preceding_before) * self.grain - unused

    def round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which each queue sends the token at the given position."""
        capacity = positions // self.grain + 1
        for level in reversed(self._levels):
            capacity = level.room_for(queues, capacity)
        return (capacity - 1) // self.length

    def rounds_serving(self, queues: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        """Return (span index, round) pairs covering at least all rounds that send a span's tokens."""
        first, last = (
            self.round_of(queues, positions)
            for positions in (starts, starts + sizes - 1)
        )
        span_idx, step = expand_runs(np.minimum(last - first + 1, sizes))
        rounds = first[span_idx] + step
        # For queues that send less than one token per round, enumerate tokens instead of rounds.
        is_sparse = (last - first >= sizes)[span_idx]
        rounds[is_sparse] = self.round_of(
            queues[span_idx[is_sparse]], starts[span_idx[is_sparse]] + step[is_sparse]
        )
        is_distinct = is_run_start(span_idx, rounds)
        return span_idx[is_distinct], rounds[is_distinct]
