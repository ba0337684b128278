"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles.

Each shingle is labelled with its occurrence index, so repeated shingles are treated as distinct. A
sketch selects the labelled shingles with the smallest values under one hash function and keeps them
in text order. Two texts get the same sketch only if they share those shingles in the same order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickframe.llm.arrays import hash_rows, is_run_start, mix64, expand_runs
from tickframe.llm.words import Shingles, split_words, word_windows

_POSITION_MASK = np.uint64(2**32 - 1)


def hash_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash each shingle of ``width`` lowercased words."""
    words = split_words(texts)
    vocabulary = (
        pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return word_windows(hashes[words.codes], words.offsets, width)


def split_shingle_sequences(shingles: Shingles) -> list[np.ndarray]:
    """Split the shingle hashes into one array per text."""
    return np.split(shingles.hashes, np.flatnonzero(is_run_start(shingles.texts)))[1:]


def _hash_with_occurrence_index(shingles: Shingles) -> np.ndarray:
    """Hash each shingle together with its number of earlier occurrences in the same text."""
    repeated_indices = np.flatnonzero(shingles.repeated())
    keys = shingles.keys()[repeated_indices]
    order = np.argsort(keys, kind="stable")
    run_lengths = np.diff(np.flatnonzero(is_run_start(keys[order])), append=len(order))
    occurrences = np.zeros(len(shingles.hashes), np.uint64)
    occurrences[repeated_indices[order]] = expand_runs(run_lengths)[1]
    return hash_rows([shingles.hashes, occurrences])


def compute_order_sketches(
    shingles: Shingles, num_sketches: int, sketch_size: int
) -> np.ndarray:
    """Return ``num_sketches`` sketch hashes per text, each covering ``sketch_size`` shingles."""
    hashes = _hash_with_occurrence_index(shingles)
    positions = np.arange(len(shingles.hashes), dtype=np.uint64)
    text_starts = np.flatnonzero(is_run_start(shingles.texts))
    multipliers = mix64(np.arange(1, num_sketches + 1)) | 1
    selected_positions = np.empty(
        (sketch_size, len(text_starts), num_sketches), np.intp
    )
    for sketch_index, multiplier in enumerate(multipliers):
        # Pack the hash into the high 32 bits and the position into the low 32, so min gives argmin.
        sort_keys = hashes * multiplier
        sort_keys &= ~_POSITION_MASK
        sort_keys |= positions
        for min_positions in selected_positions[:, :, sketch_index]:
            min_positions[:] = (
                np.minimum.reduceat(sort_keys, text_starts) & _POSITION_MASK
            )
            sort_keys[min_positions] |= ~_POSITION_MASK
    selected_positions.sort(axis=0)
    return hash_rows([multipliers, *hashes[selected_positions]])
