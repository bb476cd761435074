"""NumPy and Arrow helpers for runs, spans and hashes, for use inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64(), so Python and the JVM produce the same string hashes.
HASH_SEED = 42


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run of integers. An empty run sums to 0."""
    return np.diff(sizes_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below ``limit``."""
    bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the spans."""
    bounds = np.concatenate(
        ([0], np.column_stack(merge_spans(starts, ends)).ravel(), [size])
    )
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of true values."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[0::2], bounds[1::2]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    return keys[order[bounds[:-1]]], run_sums(values[order], bounds)


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the value for each key in ``wanted``, or 0 if missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], 0)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrence_indices(values: np.ndarray | pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes = factorize(values)
    return run_bounds(np.maximum.accumulate(codes))[codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def slice_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Return an iterator over the bytes of each span."""
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, strings, repeat(HASH_SEED)), np.uint64)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each run of ``values``."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def bytes_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string column as a flat byte array and the boundary offsets of its strings."""
    column = pa.chunked_array(column).cast(pa.large_binary()).combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
