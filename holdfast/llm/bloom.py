"""A size-bounded blocked Bloom filter for 64-bit hashes, with false positives but no false negatives.

Each hash sets four bits of one 64-bit slot, so a lookup needs one memory access. See Putze, Sanders
and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHES_PER_SLOT = 4
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12, 18), 24

MATCH_ALL_FILTER = np.array([-1], np.int64)


def build_filter(hashes: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter from a materialized ``hash`` column. The ``max_bytes`` cap only adds false positives."""
    target_slots = 1 << (hashes.count() // _HASHES_PER_SLOT).bit_length()
    slots = np.zeros(min(target_slots, 1 << (max_bytes // 16).bit_length()), np.int64)
    slot_index = F.expr(
        f"int(shiftright(hash, {_SLOT_SHIFT}) & {len(slots) - 1}) AS slot"
    )
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    populated_slots = (
        hashes.groupBy(slot_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
    return slots


def find_first_matching_filter(
    filters: list[np.ndarray], hashes: np.ndarray
) -> np.ndarray:
    """Return the index of the first filter that matches each hash, or ``len(filters)`` if none does."""
    bit_masks = reduce(
        np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS)
    )
    first_match = np.full(len(hashes), len(filters), np.int16)
    for filter_index, slots in reversed(list(enumerate(filters))):
        first_match[
            slots[hashes >> _SLOT_SHIFT & (len(slots) - 1)] & bit_masks == bit_masks
        ] = filter_index
    return first_match
