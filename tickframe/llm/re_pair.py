"""Re-Pair compression (Larsson and Moffat, 2000) with one grammar shared by many sequences."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

_SEQUENCE_SEPARATOR = -1


class Grammar(NamedTuple):
    """A grammar whose rule ``i`` expands symbol ``num_terminals + i`` to two earlier symbols."""

    rules: list[tuple[int, int]]
    sequences: list[list[int]]


def build_re_pair_grammar(
    sequences: Iterable[Sequence[int]], num_terminals: int
) -> Grammar:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Input symbols must be in ``range(num_terminals)``. Pairs never cross sequence boundaries.
    """
    symbols, boundaries = [_SEQUENCE_SEPARATOR], [0]
    for sequence in sequences:
        symbols += [*sequence, _SEQUENCE_SEPARATOR]
        boundaries.append(len(symbols) - 1)
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols) - 1))
    pair_positions = defaultdict(set)
    heap = []
    rules = []

    def pair_at(pos: int) -> tuple[int, int]:
        return symbols[pos], symbols[next_pos[pos]]

    def index_pairs(starts: Iterable[int]) -> None:
        pairs = {start: pair_at(start) for start in starts}
        for start, pair in pairs.items():
            pair_positions[pair].add(start)
        for pair in set(pairs.values()):
            if _SEQUENCE_SEPARATOR not in pair and len(pair_positions[pair]) > 1:
                heappush(heap, (-len(pair_positions[pair]), pair))

    index_pairs(range(len(symbols) - 1))
    while heap:
        negated_count, pair = heappop(heap)
        # Counts only decrease after a pair is pushed, so stale entries can be reinserted lazily.
        if len(pair_positions[pair]) < -negated_count:
            if len(pair_positions[pair]) > 1:
                heappush(heap, (-len(pair_positions[pair]), pair))
            continue
        changed_positions = []
        for pos in sorted(pair_positions[pair]):
            if pos in pair_positions[pair]:
                for start in (prev_pos[pos], pos, next_pos[pos]):
                    pair_positions[pair_at(start)].discard(start)
                symbols[pos], next_pos[pos] = (
                    num_terminals + len(rules),
                    next_pos[next_pos[pos]],
                )
                prev_pos[next_pos[pos]] = pos
                changed_positions += [prev_pos[pos], pos]
        rules.append(pair)
        index_pairs(changed_positions)

    compressed_sequences = [[] for _ in boundaries[1:]]
    for sequence, pos in zip(compressed_sequences, boundaries):
        while symbols[pos := next_pos[pos]] != _SEQUENCE_SEPARATOR:
            sequence.append(symbols[pos])
    return Grammar(rules, compressed_sequences)
