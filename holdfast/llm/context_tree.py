"""Context-tree weighting (CTW) over bytes, computed from a corpus's n-gram counts.

Each byte is encoded as eight binary decisions. Each decision, identified by its bit prefix, has its
own tree of byte contexts. Every node holds a Krichevsky-Trofimov (KT) estimate that is weighted
equally with its children, which mixes all context lengths by how well they explain the counts.
See Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic properties" (1995).

The subtrees below the two most recent bytes are independent and are weighted in separate tasks.
Only the nodes above them, 255 for each of at most 257 contexts, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.blocks import lengths_to_offsets, expand_ranges
from holdfast.llm.convnet import sigmoid
from holdfast.llm.corpus import stored

DEPTHS = range(2, 7)

# Pads the initial context of a text and marks its end. This byte never occurs in UTF-8.
_BOUNDARY_BYTE = b"\xff"


def byte_grams(texts: Sequence[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of the lowercased texts and the number of n-grams per text.

    Each byte and each end-of-text marker forms an n-gram with the ``depth`` bytes before it. An n-gram
    is packed into one integer, with the predicted byte highest and the oldest context byte lowest.
    """
    joined = (_BOUNDARY_BYTE * depth).join([b"", *texts, b""]).lower()
    ngrams = np.ndarray(len(joined) - depth, "<i8", joined + bytes(7), strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    lengths = np.array([len(text) + 1 for text in texts])
    padding = np.full(len(texts), depth - 1)
    return (
        np.delete(
            ngrams,
            expand_ranges(lengths_to_offsets(lengths + padding)[1:] - padding, padding),
        ),
        lengths,
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability for the given counts of zeros and ones."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    """Drop the oldest context byte from each node key. A key is the context followed by one decision byte."""
    return keys >> 16 << 8 | keys & 255


class _TreeLevel(NamedTuple):
    """The nodes at one depth, sorted by key. ``below`` is the joint log probability of each node's children."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray

    def parents(self) -> _TreeLevel:
        weighted = np.logaddexp(
            _log_kt_estimate(self.zeros, self.ones), self.below
        ) - math.log(2)
        keys, parent_idx = np.unique(_parent_keys(self.keys), return_inverse=True)
        return _TreeLevel(
            keys,
            *(
                np.bincount(parent_idx, values)
                for values in (self.zeros, self.ones, weighted)
            ),
        )

    def mixture(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's key, KT probability of a one, and posterior weight relative to its children."""
        posterior_weight = sigmoid(_log_kt_estimate(self.zeros, self.ones) - self.below)
        return (
            self.keys,
            (self.ones + 0.5) / (self.zeros + self.ones + 1),
            posterior_weight,
        )


def _build_subtrees(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """For each of the eight bit positions, yield the n-grams' leaf indices and bits, and levels ``depth`` to 2."""
    symbols, contexts = np.divmod(ngrams["key"].to_numpy(), 256**depth)
    counts = ngrams["count"].to_numpy()
    for shift in range(8):
        bits = symbols >> shift & 1
        keys, leaf_idx = np.unique(
            contexts << 8 | (256 + symbols) >> shift + 1, return_inverse=True
        )
        zeros = np.bincount(leaf_idx, counts * (1 - bits))
        ones = np.bincount(leaf_idx, counts * bits)
        levels = [_TreeLevel(keys, zeros, ones, _log_kt_estimate(zeros, ones))]
        for _ in range(depth - 2):
            levels.append(levels[-1].parents())
        yield leaf_idx, bits, levels


def compute_code_lengths(
    counts: DataFrame, depth: int, ngrams_per_shard: int = 50_000
) -> DataFrame:
    """Add a ``bits`` column with the CTW code length to the (``key``, ``count``) rows of ``byte_grams``.

    The code length is the cost of the n-gram's last byte given its context, with the tree fitted on
    all counts. It is finite even for an n-gram with count 0, and is 8 if all counts are 0.
    """
    recent_bytes = F.shiftright("key", 8 * (depth - 2)) % 256**2
    shard = F.pmod(
        F.xxhash64(recent_bytes), F.lit(1 + counts.count() // ngrams_per_shard)
    )
    shards = counts.withColumn("shard", shard).groupBy("shard")

    def aggregate_subtrees(ngrams: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(levels[-1].parents()._asdict())
            for *_, levels in _build_subtrees(ngrams, depth)
        )

    partial_sums = shards.applyInArrow(
        aggregate_subtrees, "keys long, zeros double, ones double, below double"
    )
    totals = (
        partial_sums.groupBy("keys")
        .sum("zeros", "ones", "below")
        .toArrow()
        .sort_by("keys")
    )
    first_level = _TreeLevel(*(column.to_numpy() for column in totals.columns))
    top_levels_bc = counts.sparkSession.sparkContext.broadcast(
        [first_level.mixture(), first_level.parents().mixture()]
    )

    def score_shard(ngrams: pa.Table) -> pa.Table:
        code_lengths = np.zeros(len(ngrams))
        for leaf_idx, bits, levels in _build_subtrees(ngrams, depth):
            (path_keys, prob_one, _), *ancestors = [
                *(level.mixture() for level in levels),
                *top_levels_bc.value,
            ]
            for keys, kt_prob, weight in ancestors:
                path_keys = _parent_keys(path_keys)
                node_idx = np.searchsorted(keys, path_keys)
                prob_one += weight[node_idx] * (kt_prob[node_idx] - prob_one)
            code_lengths -= np.log2(
                np.where(bits, prob_one[leaf_idx], 1 - prob_one[leaf_idx])
            )
        return pa.table(
            {"key": ngrams["key"], "count": ngrams["count"], "bits": code_lengths}
        )

    scored = stored(
        shards.applyInArrow(score_shard, "key long, count long, bits double")
    )
    top_levels_bc.destroy()
    return scored
