"""Align two tokenizations of the same bytes by intersecting their end offsets with galloping search.

See Bentley and Yao, "An almost optimal algorithm for unbounded searching" (1976).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from holdfast.llm.blocks import lengths_to_offsets, owners, expand_ranges

# The search is vectorized across all lists. Longer lists are split into lanes of this many end offsets.
_LANE_LENGTH = 32


class Alignment(NamedTuple):
    """Ordered token indices for both sides: the last tokens of each aligned group, and all overlapping pairs."""

    last_a: np.ndarray
    last_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def galloping_search(
    values: np.ndarray, targets: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """For each target, return the first index at or after ``first`` whose value is at least the target.

    The value at ``last`` must be at least the target. The step size doubles until the target is
    reached, then a binary search narrows down the last step.
    """
    low, high, step = first.copy(), first.copy(), 1
    below_target = np.flatnonzero(values[high] < targets)
    while len(below_target):
        low[below_target] = high[below_target] + 1
        high[below_target] = np.minimum(high[below_target] + step, last[below_target])
        below_target = below_target[values[high[below_target]] < targets[below_target]]
        step = 2 * step
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        too_low = values[middle] < targets[active]
        low[active[too_low]] = middle[too_low] + 1
        high[active[~too_low]] = middle[~too_low]
        active = active[low[active] < high[active]]
    return low


def align(
    a_ends: np.ndarray, a_counts: np.ndarray, b_ends: np.ndarray, b_counts: np.ndarray
) -> Alignment:
    """Align two tokenizations of a batch of strings, given flattened byte end offsets and token counts per string.

    A string's end offsets must be strictly increasing, with the same final offset on both sides. The
    side with fewer tokens is the probe side: each of its offsets is searched for in the other side,
    starting from the previous result. An exact match ends a group, and two consecutive results bound
    the tokens that a probe token overlaps.
    """
    ends = np.concatenate([a_ends, b_ends])
    n_a = len(a_ends)
    a_first = lengths_to_offsets(a_counts)[:-1]
    b_first = n_a + lengths_to_offsets(b_counts)[:-1]
    a_is_probe = a_counts <= b_counts
    counts = np.minimum(a_counts, b_counts)
    other_first = np.where(a_is_probe, b_first, a_first)
    other_last = other_first + np.maximum(a_counts, b_counts) - 1
    probe_idx = expand_ranges(np.where(a_is_probe, a_first, b_first), counts)
    positions = expand_ranges(0, counts)
    string_idx = owners(counts)

    is_lane_start = np.append(positions % _LANE_LENGTH == 0, True)
    cursors = np.flatnonzero(is_lane_start[:-1])
    match_idx = np.empty(len(probe_idx), np.int64)
    search_starts = other_first[string_idx[cursors]]
    while len(cursors):
        match_idx[cursors] = galloping_search(
            ends,
            ends[probe_idx[cursors]],
            search_starts,
            other_last[string_idx[cursors]],
        )
        cursors = cursors[~is_lane_start[cursors + 1]] + 1
        search_starts = match_idx[cursors - 1]

    is_exact = ends[match_idx] == ends[probe_idx]
    overlap_starts = np.where(
        positions == 0, other_first[string_idx], np.roll(match_idx + is_exact, 1)
    )
    overlap_counts = match_idx - overlap_starts + 1

    def split_by_side(
        probe: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(probe, other), np.maximum(probe, other) - n_a

    links = split_by_side(
        np.repeat(probe_idx, overlap_counts),
        expand_ranges(overlap_starts, overlap_counts),
    )
    return Alignment(*split_by_side(probe_idx[is_exact], match_idx[is_exact]), *links)
