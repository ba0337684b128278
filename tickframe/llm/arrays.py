"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the text, so batches are processed in slices.
SLICE_BYTES = 2**20

# Multipliers from the SplitMix64 finalizer.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash for each row of unsigned integer columns. Column order matters."""
    state = np.uint64(1)
    for column in columns:
        state = state + column
        state *= _FIRST_MULTIPLIER
        state ^= state >> 32
    return state


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each item of consecutive runs."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers or booleans. An empty run sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and the offsets of its values."""
    _, offsets, data = (column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slices(column: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``target_bytes``, keeping values whole."""
    starts = sizes_to_offsets(pc.binary_length(column).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(column)])
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF. It maps an array of non-null texts to one value each."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in iter_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, result_type)(text)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` into tables of about ``target_bytes``.

    Rows with the same key are never split across tables.
    """
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys, start = batch[key].to_numpy(), 0
        row_bytes = batch.nbytes / max(len(keys), 1)
        while start < len(keys):
            if buffered_bytes >= target_bytes and keys[start] != last_key:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, buffered_bytes = [], 0
            rows_to_fill = max(int((target_bytes - buffered_bytes) / row_bytes), 0)
            last_key = keys[min(start + rows_to_fill, len(keys) - 1)]
            end = int(np.searchsorted(keys, last_key, "right"))
            buffer.append(batch[start:end])
            buffered_bytes = buffered_bytes + (end - start) * row_bytes
            start = end
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
