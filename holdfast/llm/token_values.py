"""Map per-token values, such as log probabilities and loss masks, between tokenizers using ``align_tokens``.

Models with different tokenizers cannot be compared token by token. A group covers the same bytes
on both sides, however, so its summed log probabilities are comparable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.blocks import lengths_to_offsets, owners
from holdfast.llm.corpus import bind_once


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def sum_by_group(values: Column, group_sizes: Column) -> Column:
    """Sum per-token values within each group, given the matching ``a_sizes`` or ``b_sizes``.

    Null values count as 0, and a text without tokens yields an empty array. The result is null if
    either array is null or the number of values differs from the token count.
    """

    @F.arrow_udf("array<double>")
    def sum_groups(values: pa.Array, group_sizes: pa.Array) -> pa.Array:
        n_tokens = np.bincount(
            owners(_list_lengths(group_sizes)),
            group_sizes.flatten().to_numpy(),
            len(group_sizes),
        )
        is_valid = pc.and_(
            group_sizes.is_valid(), pc.equal(pc.list_value_length(values), n_tokens)
        ).fill_null(False)
        flat_sizes = group_sizes.filter(is_valid).flatten().to_numpy()
        flat_values = values.filter(is_valid).flatten().fill_null(0).to_numpy()
        sums = np.bincount(owners(flat_sizes), flat_values, len(flat_sizes)).astype(
            np.float64
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(_list_lengths(group_sizes) * is_valid.to_numpy(False)),
            sums,
            mask=pc.invert(is_valid),
        )

    return sum_groups(values.cast("array<double>"), group_sizes)


def gather_overlapping_values(b_values: Column) -> Column:
    """Return the values of the B tokens that overlap each A token, using ``b_first`` and ``b_last``.

    To transfer a loss mask, take the ``array_min`` of each list so that no masked byte is trained on.
    The result is null if ``b_values`` is null or its length differs from the B token count.
    """

    def slice_overlaps(values: Column) -> Column:
        overlaps = F.zip_with(
            "b_first",
            "b_last",
            lambda first, last: F.slice(values, first + 1, last - first + 1),
        )
        return F.when(F.array_size(values) == F.col("n_b"), overlaps)

    return bind_once(b_values, slice_overlaps)
