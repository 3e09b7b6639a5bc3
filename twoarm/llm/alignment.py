"""Banded alignment of two sequences.

Ukkonen, "Algorithms for Approximate String Matching" (1985).
"""

import numpy as np

_UNREACHED = -(2**40)
_INITIAL_STRIDE = 64
_CELLS_PER_STEP = 2**20


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if above ``max_distance``.

    For each edit count in turn, this finds the furthest-reaching row on each diagonal of the
    alignment matrix, within the band of diagonals from which the final cell is still reachable.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_distance:
        return None
    if not len(left) or not len(right):
        return abs(target_diagonal)
    offset = max_distance + 1
    diagonals = np.arange(-offset, offset + 1)
    ends = np.minimum(len(left), len(right) - diagonals)
    furthest = np.where(diagonals == 0, -1, _UNREACHED)
    for edits in range(max_distance + 1):
        low = offset + max(-edits, target_diagonal - (max_distance - edits), -len(left))
        high = (
            offset
            + min(edits, target_diagonal + (max_distance - edits), len(right))
            + 1
        )
        after_edit = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(after_edit, furthest[low - 1 : high - 1]), ends[low:high]
        )
        furthest[low:high] = _extend_matches(
            left, right, rows, diagonals[low:high], ends[low:high]
        )
        if furthest[offset + target_diagonal] == len(left):
            return edits
    return None


def _extend_matches(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Advance along each diagonal while the sequences match, using a growing lookahead window."""
    active = np.flatnonzero(
        left.take(rows, mode="clip") == right.take(rows + diagonals, mode="clip")
    )
    stride = _INITIAL_STRIDE
    while len(active):
        window = rows[active, None] + np.arange(stride)
        right_values = right.take(window + diagonals[active, None], mode="clip")
        is_match = (left.take(window, mode="clip") == right_values) & (
            window < ends[active, None]
        )
        match_lengths = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
        rows[active] += match_lengths
        stride, active = (
            min(4 * stride, 1 + _CELLS_PER_STEP // len(active)),
            active[match_lengths == stride],
        )
    return rows
