"""Anchors: short, content-defined substrings that identical byte windows are guaranteed to share.

A window's anchor is its minimum-hash substring of about half the window length, as in winnowing
(Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually share an anchor, forming runs.
"""

import numpy as np

from tickframe.llm.arrays import hash_rows, is_run_start, mix64

# A run of consecutive windows within one text, beginning at byte offset ``start``.
RUN_DTYPE = np.dtype(
    [("anchor", "u8"), ("start", "u4"), ("windows", "u4"), ("text", "u4")]
)

# Number of windows hashed per chunk, sized to keep the working arrays in the CPU cache.
_STRIDE = 2**15


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _words(data: np.ndarray) -> np.ndarray:
    """Return a view of the overlapping 64-bit words starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the full window of ``length`` bytes at each start offset."""
    return hash_rows(_words(data)[starts + offset] for offset in _word_offsets(length))


def _sliding_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's anchor hash, computed as a sliding minimum over doubling spans."""
    anchor_length = length // 16 * 8
    words = _words(data).copy()
    min_hashes = hash_rows(
        words[offset : offset + len(data) - anchor_length + 1]
        for offset in _word_offsets(anchor_length)
    )
    span = 1
    num_candidates = length - anchor_length + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Group the ``length``-byte windows (at least 16) of concatenated texts into runs by anchor."""
    # Also split runs where windows begin to overlap the next text, and where that text starts.
    boundaries = np.union1d(offsets, offsets - length + 1)
    chunks = [np.empty(0, RUN_DTYPE)]
    for base in range(0, len(data) - length + 1, _STRIDE):
        min_hashes = _sliding_min_hashes(
            data[base : base + _STRIDE + length - 1], length
        )
        is_start = is_run_start(min_hashes)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(min_hashes)]))
            ]
            - base
        ] = True
        run_starts = np.flatnonzero(is_start)
        runs = np.empty(len(run_starts), RUN_DTYPE)
        runs["anchor"], runs["start"] = mix64(min_hashes[run_starts]), base + run_starts
        runs["windows"] = np.diff(run_starts, append=len(min_hashes))
        runs["text"] = text_indices = (
            np.searchsorted(offsets, base + run_starts, "right") - 1
        )
        chunks.append(
            runs.compress(base + run_starts + length <= offsets[text_indices + 1])
        )
    return np.concatenate(chunks)
