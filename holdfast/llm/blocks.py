"""Vectorized array helpers for processing texts in blocks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the working arrays of one block to fit in the CPU cache.
BLOCK_BYTES = 2**18

# Estimated per-row overhead, excluding the text, used when batching rows by size.
ROW_BYTES = 200

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the range index of each element, given the lengths of consecutive ranges."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_ranges(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum consecutive ranges of ``values``. The last offset must be ``len(values)``; empty ranges sum to 0."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_indices])
    sums = np.zeros(len(offsets) - 1, nonempty_sums.dtype)
    sums[nonempty_indices] = nonempty_sums
    return sums


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of every run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight exceeds ``limit`` by at most their last element."""
    starts = np.flatnonzero(mark_run_starts(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge union-find components in place, compressing every path to its component's lowest index."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def strings_from_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the byte strings between successive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def join_string_ranges(
    strings: pa.Array, lengths: np.ndarray, separator: str | bytes
) -> pa.Array:
    """Join the strings within each consecutive range. An empty range produces an empty string."""
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), strings), separator
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches, which Spark sizes by row count, into about ``target_bytes`` of ``column`` each."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy() + 1, target_bytes
        ):
            yield batch[row_slice]


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[list, Iterator[pa.RecordBatch]]]:
    """Stream a (key, batches) pair per group. Rows must be sorted by ``keys``, which must be non-null."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(
            np.any(
                [mark_run_starts(batch[key].to_numpy(False)) for key in keys], axis=0
            )
        )
        return (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )

    return groupby(
        chain.from_iterable(map(split_by_key, batches)),
        lambda run: [run[key][0].as_py() for key in keys],
    )


def batch_key_groups(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[list[dict]]:
    """Batch rows sorted by ``key`` into lists with about ``target_bytes`` of ``text``, never splitting a group."""
    rows = (
        row for batch in split_batches_by_bytes(batches) for row in batch.to_pylist()
    )
    buffer, buffer_bytes = [], 0
    for _, group in groupby(rows, itemgetter(key)):
        group_rows = list(group)
        group_bytes = sum(len(row["text"]) + ROW_BYTES for row in group_rows)
        if buffer and buffer_bytes + group_bytes > target_bytes:
            yield buffer
            buffer, buffer_bytes = [], 0
        buffer += group_rows
        buffer_bytes += group_bytes
    if buffer:
        yield buffer


def build_byte_mask(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern.encode(), bytes([value])) is not None
        for value in range(256)
    )


class ByteRanges(NamedTuple):
    """Byte ranges within a block, such as its words, and the number of ranges per text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class TextBlock:
    """UTF-8 texts concatenated into one buffer, with a newline before and after each."""

    def __init__(self, texts: Sequence[bytes], lower: bool = False) -> None:
        buffer = b"\n".join([b"", *texts, b""])
        self.raw = buffer.lower() if lower else buffer
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

    def marks(self, byte_mask: bytes) -> np.ndarray:
        """Return a boolean array marking the bytes that match ``byte_mask`` (see ``build_byte_mask``)."""
        return np.frombuffer(self.raw.translate(byte_mask), bool)

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall within each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def runs(self, byte_mask: bytes) -> ByteRanges:
        """Return the maximal runs of bytes matching ``byte_mask``, which must exclude the newline."""
        boundaries = np.flatnonzero(mark_run_starts(self.marks(byte_mask)))
        starts = boundaries[1::2]
        return ByteRanges(starts, boundaries[2::2] - starts, self.per_text(starts))

    def words(self, byte_mask: bytes) -> tuple[ByteRanges, pa.Array]:
        """Return the ``runs`` matching ``byte_mask`` and their byte strings."""
        runs = self.runs(byte_mask)
        delimiters = bytes(value for value in range(256) if not byte_mask[value])
        return runs, strings_from_offsets(
            self.raw.translate(None, delimiters), lengths_to_offsets(runs.lengths)
        )

    def hashes(self, runs: ByteRanges) -> np.ndarray:
        """Compute a 64-bit hash of each run, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(7), strides=(1,)
        )
        n_chunks = (runs.lengths + 7) // 8
        offsets = 8 * expand_ranges(0, n_chunks)
        remaining = np.repeat(runs.lengths, n_chunks) - offsets
        chunks = (
            uint64_view[np.repeat(runs.starts, n_chunks) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = np.cumsum(splitmix64(chunks + splitmix64(remaining)))[
            remaining <= 8
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))


def hash_word_windows(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text.

    Takes the word hashes of consecutive texts and the word count of each text. Also returns the
    number of words remaining in the text at each position.
    """
    remaining = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes.copy()
    for step in range(1, width):
        hashes = splitmix64(hashes)
        hashes[:-step] += word_hashes[step:] * (remaining[:-step] > step)
    return hashes, remaining
