"""K-d trees over the letter-count vectors of words.

A single edit adds at most one letter and removes at most one, so the count vectors of words one
edit apart are within an L1 distance of two. Letters are hashed onto 32 axes and counts are capped
at four. Neither step can increase a distance, so there are no false negatives in any alphabet.

Counts are unary-encoded, with one bit for each of "at least 1" to "at least 4". A split on an axis
is then a single bit, the corners of a bounding box are the bitwise AND and OR of its vectors, and
the L1 distance to a box is a popcount.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickframe.llm.arrays import sizes_to_offsets, expand_runs

_AXES, _HIGHEST_COUNT = 32, 4
VECTOR_BITS = _AXES * _HIGHEST_COUNT

_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 512, 2**18


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack 128-bit rows into a uint64 array with two rows: the low halves and the high halves."""
    return np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)


def build_count_vectors(code_points: np.ndarray) -> np.ndarray:
    """Return the unary-encoded letter counts for each row of code points."""
    bin_indices = np.arange(len(code_points))[:, None] * _AXES + code_points % _AXES
    counts = np.bincount(bin_indices.ravel(), minlength=len(code_points) * _AXES)
    return (counts[:, None] > np.arange(_HIGHEST_COUNT)).reshape(-1, VECTOR_BITS)


def _count_excess_letters(vectors: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Count the letters by which packed ``vectors`` exceed ``limits``, summed over all axes."""
    return np.add(*np.bitwise_count(vectors & ~limits))


def _is_within_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, lacking: int
) -> np.ndarray:
    return (_count_excess_letters(queries, high) <= 1) & (
        _count_excess_letters(low, queries) <= lacking
    )


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree.

    Node ``i`` has a bounding box from ``low`` to ``high``, and its children, if any, start at
    ``first_child``. A leaf's point indices are ``members[offsets[i]:offsets[i + 1]]``, and
    ``points`` holds the corresponding vectors.
    """

    low: np.ndarray
    high: np.ndarray
    first_child: np.ndarray
    offsets: np.ndarray
    members: np.ndarray
    points: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, leaf_size: int, cover_space: bool = False
    ) -> "KdTree":
        """Build a tree from the output of ``build_count_vectors``.

        Nodes are split as evenly as possible until they have at most ``leaf_size`` points or only
        identical ones. Bounding boxes are tight unless ``cover_space`` is set, in which case the
        leaves partition the whole space to accommodate unseen points.
        """
        num_bits = vectors.shape[1]
        nodes = [
            (np.arange(len(vectors)), np.zeros(num_bits, bool), np.ones(num_bits, bool))
        ]
        lows = []
        highs = []
        first_children = []
        leaves = []
        for members, low, high in nodes:
            bit_counts = np.count_nonzero(vectors[members], axis=0)
            split_bit = np.argmin(np.abs(2 * bit_counts - len(members)))
            is_leaf = len(members) <= leaf_size or bit_counts[split_bit] in (
                0,
                len(members),
            )
            lows.append(low if cover_space else bit_counts == len(members))
            highs.append(high if cover_space else bit_counts > 0)
            first_children.append(0 if is_leaf else len(nodes))
            leaves.append(members if is_leaf else members[:0])
            if not is_leaf:
                is_right = vectors[members, split_bit]
                split_mask = np.arange(num_bits) == split_bit
                nodes += [
                    (members[~is_right], low, high & ~split_mask),
                    (members[is_right], low | split_mask, high),
                ]
        members = np.concatenate(leaves)
        boxes = _pack_bits(np.array(lows)), _pack_bits(np.array(highs))
        offsets = sizes_to_offsets([len(leaf) for leaf in leaves])
        return cls(
            *boxes,
            np.array(first_children),
            offsets,
            members,
            _pack_bits(vectors[members])
        )

    def holds(self, vectors: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return whether each vector lies inside the bounding box of the corresponding leaf."""
        packed = _pack_bits(vectors)
        return (
            _count_excess_letters(packed, self.high[:, leaves])
            + _count_excess_letters(self.low[:, leaves], packed)
            == 0
        )

    def leaves_in_reach(self, vectors: np.ndarray, lacking: int) -> np.ndarray:
        """Return the matching query and leaf indices of a range search, pruning out-of-range boxes.

        Compared with a point, a query may have one extra letter and up to ``lacking`` missing ones.
        """
        packed = _pack_bits(vectors)
        matches = [np.empty((2, 0), np.intp)]
        queries = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.intp)
        while len(queries):
            box = self.low.take(nodes, 1), self.high.take(nodes, 1)
            in_range = _is_within_bounds(packed.take(queries, 1), *box, lacking)
            queries = queries[in_range]
            nodes = nodes[in_range]
            children = self.first_child[nodes]
            matches.append([queries[children == 0], nodes[children == 0]])
            queries = queries[children > 0]
            children = children[children > 0]
            queries = np.tile(queries, 2)
            nodes = np.concatenate([children, children + 1])
        return np.hstack(matches)

    def points_in_reach(
        self, vectors: np.ndarray, lacking: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching query and point indices of a range search, in bounded-size batches.

        The range is the same as in ``leaves_in_reach``.
        """
        packed = _pack_bits(vectors)
        leaf_sizes = np.diff(self.offsets)
        for batch_start in range(0, len(vectors), _QUERIES_AT_ONCE):
            batch = vectors[batch_start : batch_start + _QUERIES_AT_ONCE]
            batch_queries, leaves = self.leaves_in_reach(batch, lacking)
            sizes = leaf_sizes[leaves]
            boundaries = (
                np.flatnonzero(np.diff(np.cumsum(sizes) // _CANDIDATES_AT_ONCE)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(leaves)]):
                pair_indices, positions = expand_runs(sizes[start:end])
                queries = (batch_queries[start:end] + batch_start)[pair_indices]
                positions += self.offsets[leaves[start:end]][pair_indices]
                points = self.points.take(positions, 1)
                in_range = _is_within_bounds(
                    packed.take(queries, 1), points, points, lacking
                )
                yield queries[in_range], self.members[positions[in_range]]
