"""Edit similarity of integer sequences, computed by banded alignment.

An alignment matches equal items in order and aligns the rest to gaps. The edit (indel) distance is
the minimum number of gaps, and the similarity is matches / (matches + gaps). This equals Jaccard
similarity for texts whose shared shingles appear in the same order; reordered passages lower it.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

_INITIAL_BAND_WIDTH = 16
_PARITY_BITS_PER_ITEM = 8


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_length] != right[:min_length], True)))


def _banded_distance(left: np.ndarray, right: np.ndarray, band_width: int) -> int:
    """Return the edit distance within a diagonal band, exact if it is at most ``band_width``."""
    lower_diagonals = (band_width + len(left) - len(right)) // 2
    padded = np.concatenate(
        [np.full(lower_diagonals, -1), right, np.full(band_width + 1, -1)]
    )
    matches = np.zeros(band_width + 2, np.int32)
    for row, item in enumerate(left.tolist()):
        row_scores = np.maximum(
            matches[1:], matches[:-1] + (padded[row : row + band_width + 1] == item)
        )
        np.maximum.accumulate(row_scores, out=matches[:-1])
    return len(left) + len(right) - 2 * int(matches[-2])


def is_within_distance(left: np.ndarray, right: np.ndarray, max_distance: int) -> bool:
    """Return whether the edit distance between two sequences is at most ``max_distance``."""
    vocabulary, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    encoded = np.split(codes, [len(left)])
    # Items found in only one sequence are always gaps, and a common prefix or suffix always matches.
    is_shared = np.logical_and(
        *(np.bincount(seq, minlength=len(vocabulary)) for seq in encoded)
    )
    left, right = (seq[is_shared[seq]] for seq in encoded)
    max_distance -= len(codes) - len(left) - len(right)
    if max_distance < abs(len(left) - len(right)):
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]

    band_width = abs(len(left) - len(right)) + _INITIAL_BAND_WIDTH
    while _banded_distance(left, right, min(band_width, max_distance)) > max_distance:
        if band_width >= max_distance:
            return False
        band_width *= 4
    return True


def _parity_bitmaps(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Return a parity bitmap for each sequence of hashes.

    Each gap flips one bit, so the Hamming distance of two bitmaps is a lower bound on edit distance.
    """
    num_bits = 64 * (
        _PARITY_BITS_PER_ITEM * sum(map(len, sequences)) // len(sequences) // 64 + 1
    )
    histograms = (
        np.bincount((seq % num_bits).astype(np.intp), minlength=num_bits)
        for seq in sequences
    )
    return np.array(
        [np.packbits(counts.astype(np.uint8) & 1) for counts in histograms]
    ).view(np.uint64)


def find_spanning_edges(
    sequences: Sequence[np.ndarray], cluster_ids: np.ndarray, min_similarity: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of index pairs connecting the clusters of sufficiently similar sequences.

    A pair is aligned only if it is not already connected and passes the length and parity filters,
    neither of which produces false negatives.
    """
    order = np.argsort([len(seq) for seq in sequences])
    sequences, roots = [sequences[i] for i in order], cluster_ids[order]
    lengths = np.array([len(seq) for seq in sequences])
    parities = _parity_bitmaps(sequences)
    max_gap_ratio = (1 - min_similarity) / (1 + min_similarity)
    for current in range(1, len(sequences)):
        max_distances = (
            (lengths[:current] + lengths[current])
            * max_gap_ratio.numerator
            // max_gap_ratio.denominator
        )
        is_candidate = (roots[:current] != roots[current]) & (
            lengths[current] - lengths[:current] <= max_distances
        )
        candidates = np.flatnonzero(is_candidate)
        lower_bounds = np.bitwise_count(parities[candidates] ^ parities[current]).sum(
            1, np.int64
        )
        passes_parity = lower_bounds <= max_distances[candidates]
        candidates = candidates[passes_parity][np.argsort(lower_bounds[passes_parity])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if is_within_distance(
                sequences[current], sequences[candidate], int(max_distances[candidate])
            ):
                yield order[current], order[candidate]
                min_root, max_root = sorted((roots[current], roots[candidate]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
