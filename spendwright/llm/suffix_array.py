"""Longest previous factor (LPF) array for a set of suffixes (Crochemore and Ilie, 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """For each suffix in order, its common prefix with the nearest one before that starts earlier.

    ``common`` holds the common prefix of each suffix with its predecessor, 0 for the first. All
    suffixes jump back over later starts together, and keep the least prefix that they pass.
    """
    previous = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp)
    while len(active := active[positions[previous[active]] > positions[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] > 0]
    return min_lcp


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest match length with an earlier one, capped at ``max_length``.

    ``starts`` must be ascending, each with at least ``max_length`` bytes of ``data`` remaining. In
    suffix order, the best earlier match is the previous or next suffix with a smaller position.
    """
    prefixes = sliding_window_view(data, max_length)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{max_length}").ravel())
    prefixes = prefixes.take(suffix_array, axis=0)
    mismatches = np.ones((len(starts), max_length + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :max_length])
    lcp = mismatches.argmax(axis=1)

    previous_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], np.roll(lcp, -1)[::-1])[
        ::-1
    ]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors
