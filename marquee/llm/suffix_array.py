"""Suffix arrays and longest previous factor (LPF) arrays for the text within a single task.

Suffixes are compared only up to a maximum depth, and factor lengths are capped at that depth. This is sufficient for
deduplication with a minimum match length, and it bounds the work on highly repetitive text.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes at ``starts`` and their longest common prefix (LCP) array.

    Every suffix must be at least ``max_depth`` bytes long. The sort is stable: suffixes whose first ``max_depth`` bytes
    are equal keep their order in ``starts``.
    """
    prefixes = sliding_window_view(data, max_depth)[starts]
    order = np.argsort(prefixes.view(f"S{max_depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), max_depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, in suffix array order, the length of the longest prefix each suffix shares with one that starts earlier.

    The best match is the previous or next smaller value in ``positions`` (Crochemore and Ilie, "Computing Longest
    Previous Factor in Linear Time and Applications", 2008).
    """
    prev_lcp = _lcp_with_previous_smaller(positions, lcp)
    next_lcp = _lcp_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])
    return np.maximum(prev_lcp, next_lcp[::-1])


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding entry that has a smaller position, using binary lifting."""
    sparse_table = [(positions, lcp)]
    while (stride := 1 << len(sparse_table) - 1) < len(positions) and sparse_table[-1][
        1
    ].any():
        sparse_table.append(
            tuple(
                np.minimum(minima, np.roll(minima, stride))
                for minima in sparse_table[-1]
            )
        )
    match_lengths = lcp.copy()
    cursors = np.arange(len(positions)) - 1
    for level, (min_position, min_lcp) in reversed(list(enumerate(sparse_table))):
        active = np.flatnonzero(
            (match_lengths > 0) & (min_position[np.maximum(cursors, 0)] >= positions)
        )
        match_lengths[active] = np.minimum(
            match_lengths[active], min_lcp[cursors[active]]
        )
        cursors[active] -= 1 << level
    return match_lengths
