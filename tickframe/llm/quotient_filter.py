"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built in bulk.

A fingerprint's high bits (the quotient) determine its home slot, and only the low bits (the
remainder) are stored. Remainders with the same quotient form a sorted run that starts at the home
slot, or at the first slot after it not used by earlier runs. Counts greater than one use extra
slots after the remainder. Fingerprints are stored losslessly, so filters of any size merge exactly.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tickframe.llm.arrays import sizes_to_offsets, is_run_start, expand_runs

_MAX_LOAD = 0.95
_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of ``bits``-bit fingerprints, where ``bits`` is between 2 and 63.

    Each slot has three flags: ``occupied`` if it is the home slot of a run, ``run_end`` if it is
    the last slot of a run, and ``counter`` if it holds a counter digit instead of a remainder.
    """

    bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "CountingQuotientFilter":
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(
        cls, filters: Iterable["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge one or more filters into a new filter sized to fit, summing their counts."""
        bit_widths, fingerprints, counts = zip(
            *((cqf.bits, *cqf.items()) for cqf in filters)
        )
        fingerprints = np.concatenate(fingerprints)
        # The stable sort detects each filter's presorted run, so it only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(is_run_start(fingerprints[order]))
        totals = np.add.reduceat(np.concatenate(counts)[order], group_starts)
        return cls._from_sorted(
            fingerprints[order[group_starts]], totals, max(bit_widths)
        )

    @classmethod
    def _from_sorted(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int):
        quotient_bits = min(
            int(len(fingerprints) / _MAX_LOAD + 1).bit_length(), bits - 1
        )
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1
        sizes = 1 + sum(
            (counts - 1) >> shift > 0 for shift in range(0, 63, remainder_bits)
        )
        packed_offsets = sizes_to_offsets(sizes)[:-1]
        starts = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        entry_index, slot_offset = expand_runs(sizes)
        digits = (counts[entry_index] - 1) >> (
            np.maximum(slot_offset - 1, 0) * remainder_bits
        )
        slots = np.zeros((starts + sizes).max(initial=1 << quotient_bits), np.int64)
        occupied, run_end, counter = np.zeros((3, len(slots)), bool)
        slots[starts[entry_index] + slot_offset] = (
            np.where(slot_offset > 0, digits, fingerprints[entry_index]) & mask
        )
        counter[starts[entry_index] + slot_offset] = slot_offset > 0
        occupied[quotients] = True
        run_end[(starts + sizes - 1)[np.roll(is_run_start(quotients), -1)]] = True
        return cls(bits, remainder_bits, slots, occupied, run_end, counter)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        # The n-th occupied home slot corresponds to the n-th run end.
        home_slots = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(home_slots, np.concatenate([[0], ends])[:-1])
        run_index, slot_offset = expand_runs(ends - starts)
        used_slots = starts[run_index] + slot_offset
        values = self.slots[used_slots]
        entry_starts = np.flatnonzero(~self.counter[used_slots])
        _, digit_index = expand_runs(np.diff(entry_starts, append=len(used_slots)))
        partial_counts = np.where(
            digit_index > 0,
            values << (np.maximum(digit_index - 1, 0) * self.remainder_bits),
            1,
        )
        fingerprints = (
            home_slots[run_index[entry_starts]] << self.remainder_bits
            | values[entry_starts]
        )
        return fingerprints, np.add.reduceat(partial_counts, entry_starts)

    def to_bytes(self) -> bytes:
        """Serialize the filter, packing each slot into ``remainder_bits`` bits plus three flags."""
        slot_bytes = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        value_bits = np.unpackbits(
            slot_bytes, axis=1, count=self.remainder_bits, bitorder="little"
        )
        bit_matrix = np.column_stack(
            [self.occupied, self.run_end, self.counter, value_bits]
        )
        header = struct.pack(
            _HEADER_FORMAT, self.bits, self.remainder_bits, len(bit_matrix)
        )
        return header + np.packbits(bit_matrix).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        bits, remainder_bits, num_slots = struct.unpack_from(_HEADER_FORMAT, data)
        packed = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        bit_matrix = np.unpackbits(
            packed, count=num_slots * (3 + remainder_bits)
        ).reshape(num_slots, -1)
        value_bits = np.zeros((num_slots, 64), np.uint8)
        value_bits[:, :remainder_bits] = bit_matrix[:, 3:]
        slots = np.packbits(value_bits, bitorder="little").view("<i8")
        return cls(bits, remainder_bits, slots, *bit_matrix[:, :3].T.astype(bool))
