"""Suffix array construction by induced sorting (SA-IS), and repeated substring detection within a shard.

See Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.blocks import (
    mark_run_starts,
    lengths_to_offsets,
    owners,
    sum_ranges,
    expand_ranges,
)

_EMPTY = -1

# The minimum number of slots worth vectorizing, and the minimum lookahead of a sweep.
_SHORT_STRETCH, _LEAST_REACH = 96, 1024

# The end-of-shard sentinel and the string separator sort before all 256 byte values.
_SENTINEL, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. Suffixes in a run of equal symbols have the same type."""
    run_starts = np.flatnonzero(mark_run_starts(symbols))
    is_s_type = np.append(np.diff(symbols[run_starts]) > 0, True)
    return np.repeat(is_s_type, np.diff(run_starts, append=len(symbols)))


def _sweep_scalar(
    suffix_array: memoryview,
    heads: memoryview,
    predecessor_buckets: memoryview,
    start: int,
    stop: int,
) -> None:
    for suffix in suffix_array[start:stop]:
        if (bucket := predecessor_buckets[suffix]) != _EMPTY:
            suffix_array[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _sweep(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    induce_mask: np.ndarray,
) -> None:
    """Scan ``suffix_array`` once, appending each predecessor selected by ``induce_mask`` to its bucket.

    Entries up to the next empty slot are final, so they are processed in one vectorized step.
    Periodic text produces very short ranges, which fall back to a scalar loop.
    """
    predecessor_buckets = np.roll(np.where(induce_mask, symbols, _EMPTY), 1)
    predecessor_buckets[0] = _EMPTY
    pos, lookahead = 0, _LEAST_REACH
    while pos < len(suffix_array):
        window = suffix_array[pos : pos + lookahead]
        ready = window[: (window == _EMPTY).argmax() or len(window)]
        if len(ready) < _SHORT_STRETCH:
            _sweep_scalar(
                suffix_array.data,
                heads.data,
                predecessor_buckets.data,
                pos,
                pos + 2 * _SHORT_STRETCH,
            )
            pos = pos + 2 * _SHORT_STRETCH
            lookahead = _LEAST_REACH
            continue
        pos = pos + len(ready)
        lookahead = 2 * len(ready) + _LEAST_REACH
        buckets = predecessor_buckets.take(ready)
        to_induce = (buckets != _EMPTY).nonzero()[0]
        if len(to_induce):
            sort_keys = (buckets.take(to_induce).astype(np.int64) << 32) | to_induce
            sort_keys.sort()
            buckets = sort_keys >> 32
            indices = np.arange(len(sort_keys))
            slots = (
                heads.take(buckets)
                + indices
                - np.maximum.accumulate(indices * mark_run_starts(buckets))
            )
            suffix_array[slots] = ready.take(sort_keys & 0xFFFFFFFF) - 1
            np.add.at(heads, buckets, 1)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the leftmost S-type (LMS) suffixes, given in bucket order."""
    bucket_sizes = np.bincount(symbols)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    s_counts = np.bincount(symbols[is_s_type], minlength=len(bucket_sizes))
    type_counts = np.column_stack([bucket_sizes - s_counts, s_counts]).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), type_counts)

    # Suffix 0 has no predecessor, so it is a safe placeholder for the slots the first sweep skips.
    suffix_array = np.where(is_l_slot, np.int32(_EMPTY), np.int32(0))
    lms_counts = np.bincount(symbols[lms_positions], minlength=len(bucket_sizes))
    suffix_array[expand_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = (
        lms_positions
    )
    _sweep(suffix_array, bucket_offsets[:-1].copy(), symbols, ~is_s_type)
    suffix_array[1:][~is_l_slot[1:]] = _EMPTY
    reversed_array = suffix_array[::-1].copy()
    _sweep(reversed_array, len(suffix_array) - bucket_offsets[1:], symbols, is_s_type)
    return reversed_array[::-1]


def _name_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the zero-based dense rank of each sorted substring."""
    is_new = mark_run_starts(lengths)
    candidates = np.flatnonzero(~is_new)
    candidate_lengths = lengths[candidates]
    mismatches = (
        symbols[expand_ranges(starts[candidates], candidate_lengths)]
        != symbols[expand_ranges(starts[candidates - 1], candidate_lengths)]
    )
    is_new[candidates] = (
        sum_ranges(mismatches, lengths_to_offsets(candidate_lengths)) > 0
    )
    return np.cumsum(is_new) - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be 0 and all others positive."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_index = np.full(len(symbols), _EMPTY, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))

    lms_order = lms_index[
        _induced_sort(
            symbols,
            is_s_type,
            lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
        )
    ]
    lms_order = lms_order[lms_order != _EMPTY]
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    ranks = _name_substrings(symbols, lms_positions[lms_order], lengths[lms_order])
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty(len(ranks), np.int32)
        reduced[lms_order] = ranks
        lms_order = build_suffix_array(reduced)
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def compute_permuted_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their longest common prefix (LCP) length, in text order.

    If both suffixes are preceded by the same symbol, their LCP is one less than at the previous text
    position. Only the remaining pairs are compared, with a step size that grows as pairs are resolved.
    """
    size = len(symbols)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    padded = np.concatenate([symbols, np.zeros_like(symbols)])
    match_ends = np.arange(size, dtype=np.int32)
    pending = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    prefix_length = 0
    while len(pending):
        step = max(2, min(prefix_length, size // len(pending)))
        windows = sliding_window_view(padded[prefix_length:], step)
        mismatches = windows[pending] != windows[predecessors[pending]]
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[pending] = pending + prefix_length + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        prefix_length += step
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(
        size, dtype=np.int32
    )


def _chain_overlapping_strings(
    strings: Sequence[bytes], window_size: int
) -> tuple[list[bytearray], np.ndarray]:
    """Merge strings that overlap by ``window_size - 1`` bytes, so that the overlap is sorted only once.

    Each chain contains exactly the windows of its strings. Also returns each string's start offset,
    assuming one separator after every chain.
    """
    indices_by_prefix = defaultdict(set)
    chains = []
    offset = 0
    for index, string in enumerate(strings):
        if len(string) >= window_size:
            indices_by_prefix[string[: window_size - 1]].add(index)
    starts = np.zeros(len(strings), np.int64)
    for index, string in enumerate(strings):
        if index in (unvisited := indices_by_prefix[string[: window_size - 1]]):
            unvisited.remove(index)
            chain, starts[index] = bytearray(string), offset
            while candidates := indices_by_prefix.get(
                string[len(string) - window_size + 1 :]
            ):
                string = strings[successor := candidates.pop()]
                starts[successor] = offset + len(chain) - window_size + 1
                chain += string[window_size - 1 :]
            chains.append(chain)
            offset += len(chain) + 1
    return chains, starts


def find_repeated_runs(
    strings: Sequence[bytes], occurrence_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of every run of duplicated ``window_size``-byte windows.

    ``occurrence_counts`` gives the number of copies of each string. Windows never cross string boundaries.
    """
    chains, starts = _chain_overlapping_strings(strings, window_size)
    symbols = (
        np.frombuffer(b"\0".join([*chains, b"\0"]), np.uint8).astype(np.int16)
        + _FIRST_BYTE
    )
    symbols[lengths_to_offsets([len(chain) + 1 for chain in chains])[1:] - 1] = (
        _SEPARATOR
    )
    symbols[-1] = _SENTINEL

    is_repeated = np.zeros(len(symbols), bool)
    if chains:
        predecessors, lcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
        is_repeated = lcp >= window_size
        is_repeated[predecessors[is_repeated]] = True

    window_counts = np.array(
        [max(len(string) - window_size + 1, 0) for string in strings], np.int64
    )
    string_indices = owners(window_counts)
    offsets = lengths_to_offsets(window_counts)
    is_duplicate = is_repeated[expand_ranges(starts, window_counts)] | np.repeat(
        occurrence_counts > 1, window_counts
    )
    bounds = np.append(
        np.flatnonzero(mark_run_starts(is_duplicate) | mark_run_starts(string_indices)),
        len(is_duplicate),
    )
    run_starts = bounds[:-1][is_duplicate[bounds[:-1]]]
    run_ends = bounds[1:][is_duplicate[bounds[:-1]]]
    string_indices = string_indices[run_starts]
    return (
        string_indices,
        run_starts - offsets[string_indices],
        run_ends - 1 + window_size - offsets[string_indices],
    )
