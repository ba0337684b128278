"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover is a set of residues such that, for any two positions, some common offset smaller
than the period shifts both into the set. The sample of suffixes at those residues is ranked up
front. Two suffixes that match for a full period can then be ordered by comparing two sample ranks,
regardless of the length of their common prefix, so each bucket of suffixes can be sorted
independently. Memory use is limited to the text, the sample ranks, a one- or two-byte bucket id per
suffix, and the sort keys of one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from tickframe.llm.arrays import is_run_start

COVER_PERIOD = 24
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 15)
SUFFIXES_PER_BUCKET = 2**16

_SAMPLES_PER_BUCKET = 64
_STRIDE = 2**16

# For each pair of residues, the smallest offset that shifts both into the cover.
_IN_COVER = np.isin(
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
_COVER_OFFSETS = (_IN_COVER[:, None] & _IN_COVER[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(COVER_PERIOD))


class _PartialOrder:
    """Suffixes sorted into groups of equal keys. ``tied`` indexes those in non-singleton groups."""

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys)
        self.suffixes = suffixes[order]
        self.opens = is_run_start(keys[order])
        self.tied = np.arange(len(suffixes))
        self._drop_settled(self.opens)

    def _drop_settled(self, is_group_start: np.ndarray) -> None:
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]

    def refine(self, keys: np.ndarray) -> None:
        """Split all groups in one pass, using a 32-bit sort key for each tied suffix."""
        keys = np.cumsum(self.opens[self.tied]) << 32 | keys.astype(np.int64)
        order = np.argsort(keys)
        self.suffixes[self.tied] = self.suffixes[self.tied[order]]
        self.opens[self.tied] = is_group_start = is_run_start(keys[order])
        self._drop_settled(is_group_start)


class SuffixSorter:
    """Sorts selected suffixes of a byte string. The input must be smaller than one gigabyte."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        padded = np.concatenate([data, np.zeros(COVER_PERIOD + 8, np.uint8)])
        # View the eight bytes at each position as a big-endian integer, preserving their sort order.
        self._words = np.ndarray(self._size + COVER_PERIOD, ">u8", padded, strides=(1,))
        self._rank_sample()

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _by_first_period(self, suffixes: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(suffixes, self._word(suffixes))
        for depth in range(8, COVER_PERIOD, 4):
            order.refine(self._word(order.suffixes[order.tied] + depth) >> 32)
        return order

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling. Shifts of whole periods stay within the sample."""
        sample = np.add.outer(
            np.arange(0, self._size + 1, COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        order = self._by_first_period(sample[sample < self._size])
        changed = np.arange(len(order.suffixes))
        depth = COVER_PERIOD
        while len(changed):
            group_starts = np.maximum.accumulate(changed * order.opens[changed])
            self._ranks[_sample_index(order.suffixes[changed])] = group_starts + 1
            changed = order.tied
            order.refine(self._rank(order.suffixes[changed] + depth) + depth)
            depth *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return 1-based ranks. Past the end they decrease from 0, so shorter suffixes sort first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - positions)

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Radix sort on the first period, then break ties with a quicksort on the sample ranks."""
        order = self._by_first_period(suffixes)
        rng = np.random.default_rng(0)
        while len(order.tied):
            tied = order.suffixes[order.tied]
            group_starts = np.flatnonzero(order.opens[order.tied])
            group_sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(
                tied[group_starts + rng.integers(group_sizes)], group_sizes
            )
            shifts = _COVER_OFFSETS[tied % COVER_PERIOD, pivots % COVER_PERIOD]
            order.refine(
                np.sign(self._rank(tied + shifts) - self._rank(pivots + shifts)) + 1
            )
        return order.suffixes

    def _splitters(self, mask: np.ndarray, size: int) -> np.ndarray:
        """Estimate the eight-byte lower bound of each bucket after the first by random sampling."""
        num_samples = self._size // size * _SAMPLES_PER_BUCKET
        positions = np.random.default_rng(0).integers(
            max(self._size, 1), size=num_samples
        )
        prefixes = np.sort(self._word(positions[mask[positions]]))
        return np.unique(prefixes[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET])

    def buckets(
        self, mask: np.ndarray, size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the positions set in ``mask``, in buckets of about ``size``.

        Suffixes with the same eight-byte prefix are always in the same bucket.
        """
        splitters = self._splitters(mask, size)
        # Bucket ids start at 1; 0 is reserved for unselected positions.
        bucket_ids = np.zeros(self._size, np.min_scalar_type(len(splitters) + 1))
        for base in range(0, self._size, _STRIDE):
            suffixes = base + np.flatnonzero(mask[base : base + _STRIDE])
            bucket_ids[suffixes] = (
                np.searchsorted(splitters, self._word(suffixes), "right") + 1
            )
        for bucket_id in range(1, len(splitters) + 2):
            yield self._sort(np.flatnonzero(bucket_ids == bucket_id))

    def opens_prefix(self, bucket: np.ndarray, length: int) -> np.ndarray:
        """Flag each suffix whose first ``length`` bytes differ from the previous suffix's."""
        depths = (*range(0, length - 8, 8), length - 8)
        return is_run_start(*(self._word(bucket + depth) for depth in depths))


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // COVER_PERIOD
    return (
        periods * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions - periods * COVER_PERIOD]
    )
