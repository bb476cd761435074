"""Depth-limited suffix arrays and longest previous factors (Crochemore and Ilie, 2008)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes.

    Return the sort order and the longest common prefix (LCP) length of each adjacent pair.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    sort_keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(sort_keys).to_numpy().astype(np.int64)
    prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(starts) - 1, depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, capped at ``depth``.

    The LCP never increases with distance in the suffix array, so only the nearest suffix with a
    smaller position on each side needs to be compared.
    """
    order, lcp = suffix_array(data, starts, depth)
    ordered_positions = positions[order]
    previous_lcp = _match_with_previous_smaller(ordered_positions, lcp)
    next_lcp = _match_with_previous_smaller(ordered_positions[::-1], lcp[::-1])[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Find previous smaller values by pointer jumping and return the minimum LCP along each path."""
    previous = np.arange(-1, len(positions) - 1)
    match_lengths = np.concatenate(([0], lcp))
    active = np.flatnonzero(match_lengths)
    while len(active):
        active = active[positions[previous[active]] >= positions[active]]
        skipped = previous[active]
        match_lengths[active] = min_lcp = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[min_lcp > 0]
    return match_lengths
